"""Bronze to Silver: flatten, validate, quarantine and de-duplicate.

Each step is a narrow transformation except the de-duplication, which is one
aggregation keyed by (city_name, ingestion_timestamp). It picks its row with ``min`` over
a struct, which is deterministic and combines partially on the map side, so a hot key
collapses before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import iso_to_timestamp, partition_columns
from meteolake.schemas import (
    PARTITION_COLUMNS,
    SILVER_COLUMNS,
    SILVER_FIELDS,
    SILVER_KEY,
    SILVER_TABLE_COLUMNS,
)

# Quality rules of Silver, inclusive bounds. Null and NaN fail a range rule.
TEMP_MIN_C, TEMP_MAX_C = -100.0, 70.0
HUMIDITY_MIN, HUMIDITY_MAX = 0, 100

# Reason codes of rejected rows, in sorted order.
REASON_CITY_NAME_NULL = "city_name_null"
REASON_FORECAST_TIMESTAMP_NULL = "forecast_timestamp_null"
REASON_HUMIDITY = "humidity_out_of_range"
REASON_TEMP = "temp_out_of_range"


def primary_condition(weather) -> tuple[Column, Column]:
    """Main condition and description of the first element of a weather list."""
    w = F.col(weather) if isinstance(weather, str) else weather
    first = F.try_element_at(w, F.lit(1))
    return first.getField("main"), first.getField("description")


def flat_columns(fractions: bool = False) -> list[Column]:
    """The 29 analytical Silver columns as expressions over a Bronze record.

    With ``fractions`` whole-number columns keep the type they were read with.
    """
    main, description = primary_condition("payload.weather")
    cols = []
    for name, path, dtype in SILVER_FIELDS:
        if name in ("ingestion_timestamp", "forecast_timestamp"):
            expr = iso_to_timestamp(F.col(path))
        elif name == "weather_main":
            expr = main
        elif name == "weather_description":
            expr = description
        else:
            expr = F.col(path) if fractions else F.col(path).cast(dtype)
        cols.append(expr.alias(name))
    return cols


def flatten(bronze: DataFrame, keep: list[str | Column] | tuple[str, ...] = (), fractions: bool = False) -> DataFrame:
    """One flat row per Bronze record; ``keep`` carries extra columns such as file lineage."""
    return bronze.select(*keep, *flat_columns(fractions))


def valid_rule() -> Column:
    """True when a flattened row passes every Silver rule; never null."""
    return F.coalesce(
        F.col("city_name").isNotNull()
        & F.col("forecast_timestamp").isNotNull()
        & F.col("temp_celsius").between(TEMP_MIN_C, TEMP_MAX_C)
        & F.col("humidity_percent").between(HUMIDITY_MIN, HUMIDITY_MAX),
        F.lit(False),
    )


def quality_filter(flat: DataFrame) -> DataFrame:
    """Keep rows that pass the Silver rules."""
    return flat.filter(valid_rule())


def rejection_reasons() -> Column:
    """Sorted array of the rules a flattened row breaks; empty when it is valid."""
    def broken(ok: Column, code: str) -> Column:
        return F.when(~F.coalesce(ok, F.lit(False)), F.lit(code))

    return F.array_compact(F.array(
        broken(F.col("city_name").isNotNull(), REASON_CITY_NAME_NULL),
        broken(F.col("forecast_timestamp").isNotNull(), REASON_FORECAST_TIMESTAMP_NULL),
        broken(F.col("humidity_percent").between(HUMIDITY_MIN, HUMIDITY_MAX), REASON_HUMIDITY),
        broken(F.col("temp_celsius").between(TEMP_MIN_C, TEMP_MAX_C), REASON_TEMP),
    ))


def quarantine(flat: DataFrame) -> DataFrame:
    """Rows that fail validation, with the sorted list of broken rules."""
    return (flat.withColumn("reasons", rejection_reasons())
            .filter(F.size("reasons") > 0))


def with_partition_columns(flat: DataFrame) -> DataFrame:
    """Add the zero-padded UTC partition strings of ingestion_timestamp."""
    return flat.withColumns(partition_columns("ingestion_timestamp"))


def _preference_order(columns: list[str]) -> Column:
    """Struct whose minimum is the preferred row of a key.

    The preferred row is the one whose matched forecast lies closest to the grid hour,
    then the earlier forecast, then the smallest remaining values in column order.
    """
    distance = F.abs(F.unix_seconds("ingestion_timestamp") - F.unix_seconds("forecast_timestamp"))
    rest = [c for c in columns if c not in SILVER_KEY]
    return F.struct(distance.alias("_distance"), *[F.col(c) for c in rest])


def dedup_by_key(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key, chosen deterministically; a null key value is one group."""
    key = key or SILVER_KEY
    columns = rows.columns
    rest = [c for c in columns if c not in key]
    best = F.min(_preference_order(columns)).alias("_best")
    picked = rows.groupBy(*key).agg(best)
    return picked.select(*[F.col(c) for c in key], *[F.col("_best." + c).alias(c) for c in rest]) \
        .select(*columns)


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """All Bronze records to the 33-column Silver table, one row per city and grid hour."""
    flat = quality_filter(flatten(bronze))
    return with_partition_columns(dedup_by_key(flat)).select(*SILVER_TABLE_COLUMNS)


def latest_written_by_key(flat_with_written: DataFrame) -> DataFrame:
    """Per Silver key, a row of the latest ``file_written_at``; ties pick deterministically."""
    rest = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    order = F.struct(F.col("file_written_at").alias("written"),
                     F.struct(*[F.col(c) for c in rest]).alias("row"))
    picked = flat_with_written.groupBy(*SILVER_KEY).agg(F.max(order).alias("_w"))
    return picked.select(*[F.col(c) for c in SILVER_KEY],
                         *[F.col("_w.row." + c).alias(c)
                           for c in SILVER_COLUMNS if c not in SILVER_KEY]) \
        .select(*SILVER_COLUMNS)


__all__ = [
    "PARTITION_COLUMNS",
    "SILVER_COLUMNS",
    "bronze_to_silver",
    "dedup_by_key",
    "flatten",
    "latest_written_by_key",
    "primary_condition",
    "quality_filter",
    "quarantine",
    "valid_rule",
    "with_partition_columns",
]


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what the Silver
# steps return; the test suite compares the DataFrame results with it.

def iso_instant_sql(text: str) -> str:
    """SQL parsing ISO-8601 text the way ``iso_to_timestamp`` does."""
    return (f"(CASE WHEN regexp_full_match({text}, "
            r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) END)")


FLAT_COLUMNS_SQL = f"""
metadata.city_name AS city_name, metadata.source.provider AS provider,
metadata.source.endpoint AS endpoint,
{iso_instant_sql('metadata.ingestion_timestamp')} AS ingestion_timestamp,
{iso_instant_sql('metadata.forecast_timestamp')} AS forecast_timestamp,
city.id AS city_id, city.country AS country, city.coord.lat AS latitude,
city.coord.lon AS longitude, city.population AS population,
city.timezone AS timezone_offset_seconds,
payload.main."temp" AS temp_celsius, payload.main.feels_like AS feels_like_celsius,
payload.main.temp_min AS temp_min_celsius, payload.main.temp_max AS temp_max_celsius,
payload.main.pressure AS pressure_hpa, payload.main.humidity AS humidity_percent,
payload.main.sea_level AS sea_level_hpa, payload.main.grnd_level AS ground_level_hpa,
payload.main.dew_point AS dew_point_celsius, payload.wind.speed AS wind_speed_m_s,
payload.wind.deg AS wind_direction_deg, payload.wind.gust AS wind_gust_m_s,
payload.clouds."all" AS cloud_cover_percent, payload.visibility AS visibility_m,
payload.pop AS precipitation_probability,
payload.weather[1].main AS weather_main, payload.weather[1].description AS weather_description,
payload.dt AS forecast_epoch
"""

VALID_SQL = """
(city_name IS NOT NULL AND forecast_timestamp IS NOT NULL
 AND coalesce(temp_celsius BETWEEN -100 AND 70, false)
 AND coalesce(humidity_percent BETWEEN 0 AND 100, false))
"""

FLATTEN_SQL = f"SELECT {FLAT_COLUMNS_SQL} FROM bronze_records"

QUALITY_FILTER_SQL = f"SELECT * FROM ({FLATTEN_SQL}) WHERE {VALID_SQL}"

VALID_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT city_name, ingestion_timestamp
                              FROM ({QUALITY_FILTER_SQL}))) AS valid_rows,
       (SELECT count(*) FROM bronze_records) AS input_rows,
       (SELECT count(*) = 0 FROM bronze_records) AS input_empty
"""

QUARANTINE_SQL = f"""
WITH f AS (SELECT file_path, file_written_at, {FLAT_COLUMNS_SQL} FROM bronze_records),
r AS (SELECT *, list_filter([
        CASE WHEN city_name IS NULL THEN 'city_name_null' END,
        CASE WHEN forecast_timestamp IS NULL THEN 'forecast_timestamp_null' END,
        CASE WHEN NOT coalesce(humidity_percent BETWEEN 0 AND 100, false)
             THEN 'humidity_out_of_range' END,
        CASE WHEN NOT coalesce(temp_celsius BETWEEN -100 AND 70, false)
             THEN 'temp_out_of_range' END], lambda x: x IS NOT NULL) AS reasons FROM f)
SELECT file_path, file_written_at, city_name, ingestion_timestamp, forecast_timestamp,
       temp_celsius, humidity_percent, reasons
FROM r WHERE len(reasons) > 0
"""
