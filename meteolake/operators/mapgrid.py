"""Hourly weather on latitude-longitude grids of several cell sizes, for a zoomable map.

The rows are summed up once per one-degree cell, hour and city. Cells of every size are merged from
those sums, so coarse maps don't read the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_SIZES = (1, 5, 20)
MEANS = {"temp_mean": "temp_celsius", "wind_mean": "wind_speed_m_s", "cloud_mean": "cloud_cover_percent",
         "pop_mean": "precipitation_probability"}


def map_grid(silver: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES) -> DataFrame:
    """Cities and mean weather per cell size, cell and grid hour; cell sizes are whole degrees.

    A cell is named by its south-west corner. Exact repeated rows count once; rows without an hour or
    a place on the globe are left out. Empty cells have no row.
    """
    placed = (silver.where("ingestion_timestamp is not null")
              .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).dropDuplicates())
    sums = [part for name, column in MEANS.items()
            for part in (F.sum(F.col(column).cast("double")).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n"))]
    degrees = placed.groupBy(F.floor("latitude").alias("lat"), F.floor("longitude").alias("lon"),
                             "ingestion_timestamp", "city_name").agg(*sums)
    size = F.col("cell_degrees")
    cells = (degrees.withColumn("cell_degrees", F.explode(F.array(*map(F.lit, cell_sizes))))
             .withColumn("cell_lat", (F.floor(F.col("lat") / size) * size).cast("int"))
             .withColumn("cell_lon", (F.floor(F.col("lon") / size) * size).cast("int")))
    merged = [F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in MEANS]
    return cells.groupBy("cell_degrees", "cell_lat", "cell_lon", "ingestion_timestamp").agg(
        F.count_distinct("city_name").alias("cities"), *merged)


# Reference SQL (DuckDB, session zone UTC, tables as views).

MAP_GRID_SQL = """
SELECT s.size::INT AS cell_degrees, (floor(latitude / s.size) * s.size)::INT AS cell_lat,
       (floor(longitude / s.size) * s.size)::INT AS cell_lon, ingestion_timestamp,
       count(DISTINCT city_name) AS cities, avg(temp_celsius) AS temp_mean, avg(wind_speed_m_s) AS wind_mean,
       avg(cloud_cover_percent) AS cloud_mean, avg(precipitation_probability) AS pop_mean
FROM (SELECT DISTINCT * FROM silver_forecasts), (SELECT unnest([1, 5, 20]) AS size) s
WHERE ingestion_timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""
