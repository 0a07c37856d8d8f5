"""Readers: lake tables, city-list files, Bronze JSON and the weather API."""
