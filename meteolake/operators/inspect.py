"""Inspections of the Bronze and Silver layers: files, nulls, partitions, names.

These answer operational questions about the lake: what the Bronze folder holds after
overwrites, which files arrived late, how often fields are missing, where append runs
left repeated rows, and where city names and provider ids disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import (
    hour_of_bronze_path,
    iso_to_timestamp,
    partition_columns,
    utc_date,
)
from meteolake.operators import silver as silver_ops
from meteolake.schemas import PARTITION_COLUMNS, SILVER_COLUMNS, SILVER_TABLE_COLUMNS

LATE_AFTER_HOURS = 24.0
MICROS_PER_HOUR = 3_600_000_000


def bronze_files(bronze: DataFrame) -> DataFrame:
    """One row per written file (path and write time) with its record count and names."""
    return (bronze.groupBy("file_path", "file_written_at")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.col("metadata.city_name")).alias("cities")))


def current_files(bronze: DataFrame) -> DataFrame:
    """Per file path, the latest written file: its records, names and the version count."""
    files = bronze_files(bronze)
    latest = F.max_by(F.struct("file_written_at", "records", "cities"), "file_written_at")
    return (files.groupBy("file_path")
            .agg(latest.alias("_c"), F.count(F.lit(1)).alias("versions"))
            .select("file_path", F.col("_c.file_written_at").alias("file_written_at"),
                    F.col("_c.records").alias("records"), F.col("_c.cities").alias("cities"),
                    "versions"))


def late_files(bronze: DataFrame, after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Files written more than ``after_hours`` after the grid hour their path names."""
    files = bronze.groupBy("file_path", "file_written_at").agg(
        F.count(F.lit(1)).alias("records"))
    hour_ts = hour_of_bronze_path(F.col("file_path"))
    lateness = (F.unix_micros("file_written_at") - F.unix_micros(hour_ts)) / F.lit(MICROS_PER_HOUR)
    return (files.select("file_path", "file_written_at", hour_ts.alias("hour_ts"),
                         lateness.alias("lateness_hours"), "records")
            .filter(F.col("lateness_hours") > after_hours))


def null_profile(bronze: DataFrame) -> DataFrame:
    """Per UTC day of writing and Silver column: rows, and rows where the value is null.

    One pass with one partial aggregate per column, then unpivoted to rows.
    """
    flat = silver_ops.flatten(bronze, keep=["file_written_at"])
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in SILVER_COLUMNS]
    per_day = (flat.groupBy(utc_date("file_written_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("rows"), *counts))
    return per_day.unpivot(["day", "rows"], SILVER_COLUMNS, "column_name", "nulls") \
        .select("day", "column_name", "rows", "nulls")


def ingestion_instants(bronze: DataFrame) -> DataFrame:
    """Distinct non-null ingestion_timestamp texts and the instants they denote."""
    texts = (bronze.select(F.col("metadata.ingestion_timestamp").alias("text"))
             .filter(F.col("text").isNotNull()).distinct())
    return texts.select("text", iso_to_timestamp(F.col("text")).alias("ts"))


def grid_hours(bronze: DataFrame) -> DataFrame:
    """Distinct grid hours (parsed, non-null) of the Bronze records."""
    return (ingestion_instants(bronze).select(F.col("ts").alias("hour_ts"))
            .filter(F.col("hour_ts").isNotNull()).distinct())


def partition_strings(bronze: DataFrame) -> DataFrame:
    """Each distinct grid hour with its zero-padded UTC partition strings."""
    return grid_hours(bronze).withColumns(partition_columns("hour_ts"))


def silver_partition_stats(silver: DataFrame) -> DataFrame:
    """Per Silver partition: rows, distinct rows, distinct keys and repeated rows."""
    per_row = silver.groupBy(*SILVER_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    key = F.struct("city_name", "ingestion_timestamp")
    return (per_row.groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct(key).alias("keys"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def unmapped_countries(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Country codes in Silver that the region table does not know, with usage."""
    rows = silver.dropDuplicates().filter(F.col("country").isNotNull())
    unknown = rows.join(regions.select("country"), "country", "left_anti")
    return (unknown.groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("city_name").alias("cities")))


def city_name_variants(silver: DataFrame) -> DataFrame:
    """Provider city ids requested under two or more exact name spellings."""
    rows = silver.dropDuplicates().filter(F.col("city_id").isNotNull())
    per_name = rows.groupBy("city_id", "city_name").agg(F.count(F.lit(1)).alias("_n"))
    return (per_name.groupBy("city_id")
            .agg(F.array_sort(F.collect_list("city_name")).alias("names"),
                 F.sum("_n").alias("rows"))
            .filter(F.size("names") >= 2))


def name_collisions(silver: DataFrame) -> DataFrame:
    """Exact city names that carry two or more distinct provider city ids."""
    rows = silver.dropDuplicates()
    per_id = rows.groupBy("city_name", "city_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_id.groupBy("city_name")
            .agg(F.array_sort(F.collect_list("city_id")).alias("city_ids"),
                 F.sum("_n").alias("rows"))
            .filter(F.size("city_ids") >= 2))


def distinct_cities_per_day(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct city names with records per grid day (HyperLogLog++)."""
    hour = iso_to_timestamp(F.col("metadata.ingestion_timestamp"))
    rows = bronze.select(F.col("metadata.city_name").alias("city_name"), hour.alias("ts")) \
        .filter(F.col("city_name").isNotNull() & F.col("ts").isNotNull())
    return (rows.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("city_name", relative_sd).alias("cities")))


__all__ = [
    "bronze_files",
    "city_name_variants",
    "current_files",
    "distinct_cities_per_day",
    "grid_hours",
    "ingestion_instants",
    "late_files",
    "name_collisions",
    "null_profile",
    "partition_strings",
    "silver_partition_stats",
    "unmapped_countries",
]


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what each inspection
# returns; the test suite compares the DataFrame results with it.

_FLAT = silver_ops.FLAT_COLUMNS_SQL
_ISO = silver_ops.iso_instant_sql

CURRENT_FILES_SQL = """
WITH f AS (SELECT file_path, file_written_at, count(*) AS records,
                  count(DISTINCT metadata.city_name) AS cities
           FROM bronze_records GROUP BY 1, 2)
SELECT file_path, max(file_written_at) AS file_written_at,
       arg_max(records, file_written_at) AS records, arg_max(cities, file_written_at) AS cities,
       count(*) AS versions
FROM f GROUP BY 1
"""

LATE_FILES_SQL = r"""
WITH f AS (SELECT file_path, file_written_at, count(*) AS records FROM bronze_records GROUP BY 1, 2),
h AS (SELECT *, CASE WHEN regexp_matches(file_path, '^\d{4}/\d{2}/\d{2}/\d{2}/')
                     THEN CAST(strptime(substr(file_path, 1, 13), '%Y/%m/%d/%H') AS TIMESTAMPTZ)
                END AS hour_ts FROM f)
SELECT file_path, file_written_at, hour_ts,
       (epoch_us(file_written_at) - epoch_us(hour_ts)) / 3600000000.0 AS lateness_hours, records
FROM h WHERE (epoch_us(file_written_at) - epoch_us(hour_ts)) / 3600000000.0 > 24
"""

NULL_PROFILE_SQL = (
    "WITH f AS (SELECT CAST(timezone('UTC', file_written_at) AS DATE) AS day, " + _FLAT
    + " FROM bronze_records), c AS (SELECT day, count(*) AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SILVER_COLUMNS)
    + " FROM f GROUP BY day), u AS (UNPIVOT c ON "
    + ", ".join(SILVER_COLUMNS)
    + " INTO NAME column_name VALUE nulls) SELECT day, column_name, rows, nulls FROM u")

INSTANTS_SQL = f"""
SELECT DISTINCT metadata.ingestion_timestamp AS text,
       {_ISO('metadata.ingestion_timestamp')} AS ts
FROM bronze_records WHERE metadata.ingestion_timestamp IS NOT NULL
"""

GRID_HOURS_SQL = f"""
SELECT DISTINCT ts AS hour_ts FROM ({INSTANTS_SQL}) WHERE ts IS NOT NULL
"""

PARTITION_PATH_SQL = f"""
SELECT hour_ts,
       strftime(timezone('UTC', hour_ts), '%Y/%m/%d/%H/weather_data_%Y%m%d_%H%M%S.json') AS path
FROM ({GRID_HOURS_SQL})
"""

PARTITION_STRINGS_SQL = f"""
SELECT hour_ts, strftime(timezone('UTC', hour_ts), '%Y') AS year,
       strftime(timezone('UTC', hour_ts), '%m') AS month,
       strftime(timezone('UTC', hour_ts), '%d') AS day,
       strftime(timezone('UTC', hour_ts), '%H') AS hour
FROM ({GRID_HOURS_SQL})
"""

PRIMARY_CONDITION_SQL = """
SELECT file_path, payload.weather[1].main AS weather_main,
       payload.weather[1].description AS weather_description,
       CAST(len(payload.weather) AS INTEGER) AS conditions
FROM bronze_records
"""

SILVER_PARTITION_STATS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM silver_forecasts GROUP BY ALL)
SELECT year, month, day, hour, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT (city_name, ingestion_timestamp)) AS keys,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM d GROUP BY year, month, day, hour
"""

UNMAPPED_COUNTRIES_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT city_name) AS cities
FROM (SELECT DISTINCT * FROM silver_forecasts) s
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_regions)
GROUP BY country
"""

CITY_NAME_VARIANTS_SQL = """
SELECT city_id, list(DISTINCT city_name ORDER BY city_name) AS names, count(*) AS rows
FROM (SELECT DISTINCT * FROM silver_forecasts) s WHERE city_id IS NOT NULL
GROUP BY city_id HAVING count(DISTINCT city_name) >= 2
"""

NAME_COLLISIONS_SQL = """
SELECT city_name, list(DISTINCT city_id ORDER BY city_id) FILTER (WHERE city_id IS NOT NULL)
         AS city_ids, count(*) AS rows
FROM (SELECT DISTINCT * FROM silver_forecasts) s
GROUP BY city_name HAVING count(DISTINCT city_id) >= 2
"""
