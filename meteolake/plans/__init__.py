"""Ready-made jobs over a lake folder: each takes ``(spark, lake_dir)`` and returns a DataFrame."""
