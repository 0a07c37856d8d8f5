"""Structured Streaming jobs over Bronze files and current-weather responses."""
