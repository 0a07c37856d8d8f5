"""meteolake: a Spark-native weather-forecast lake.

City lists and replayed API responses become Bronze records (raw JSON with lineage
metadata), Bronze becomes the validated, de-duplicated Silver table, and Silver feeds
daily statistics, rankings and regional summaries. Every step is a DataFrame-to-DataFrame
function, so the same code runs on a laptop and on a cluster.

Package layout:

- ``functions``  column expressions (time parsing and formatting, name cleaning, JSON checks)
- ``sources``    readers for tables, city-list files, Bronze JSON and the weather API
- ``sinks``      writers for Bronze files, snapshots and the partitioned Silver table
- ``operators``  the DataFrame transformations, grouped by layer
- ``plans``      ready-made jobs over a lake folder, one function per query
- ``streaming``  incremental and streaming jobs over Bronze and current weather
"""

__version__ = "0.1.0"
