"""Keep Bronze, Silver and daily Gold current as forecast runs come in.

``refresh_lake`` applies the runs that a lake folder doesn't hold yet. It finds the hours whose
last run is new, writes those hours' Bronze files, rebuilds the same hours of Silver from them, and
the days they lie in of Gold. Everything else stays untouched, so a refresh costs what its new runs
cover, whatever the lake holds already.

Each layer is replaced partition by partition in one write. The runs are noted last: a refresh that
stops half-way is repeated whole by the next one, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.times import partition_columns, utc_date
from meteolake.operators import bronze as bronze_ops
from meteolake.operators import responses, runs, timegrid
from meteolake.operators import silver as silver_ops
from meteolake.operators.gold import CITY_WEATHER_SCHEMA, daily_city_weather
from meteolake.plans.ingest import NEAREST_MATCH_SQL, matched_forecasts
from meteolake.schemas import BRONZE_RECORD_SCHEMA, PARTITION_COLUMNS, SILVER_SCHEMA, with_fractions
from meteolake.session import ensure_utc, join_path, work_dir
from meteolake.sinks.bronze import read_bronze_lines, write_bronze_lines
from meteolake.sinks.silver import (
    OVERWRITE_PARTITIONS,
    partition_condition,
    read_parquet_if_any,
    write_silver,
)
from meteolake.sources.tables import read_table

DAY_COLUMNS = PARTITION_COLUMNS[:3]
RUNS_SCHEMA = (T.StructType().add("request_id", "long").add("requested_at", "timestamp")
               .add("first_hour", "long").add("last_hour", "long").add("cities", "long"))


def read_lake_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of a refreshed lake; measurements are doubles, so fractions stay.

    An hour or day that was emptied holds one row without a city name, which is left out here.
    """
    return _silver(spark, root).where("city_name is not null")


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_if_any(spark, join_path(root, "silver"), with_fractions(SILVER_SCHEMA))


def read_lake_gold(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per city of a refreshed lake."""
    gold = read_parquet_if_any(spark, join_path(root, "gold"), CITY_WEATHER_SCHEMA)
    return gold.select(CITY_WEATHER_SCHEMA.names).where("city_name is not null")


def refresh_lake(requests: DataFrame, forecast_responses: DataFrame, root: str) -> int:
    """Carry new forecast runs through the layers under ``root``; returns how many there were.

    A run without a valid date range is never applied; one that kept no city writes nothing but
    is noted. A run that arrives after later ones only gets the hours that those left to it.
    """
    spark = ensure_utc(requests.sparkSession)
    applied = read_parquet_if_any(spark, join_path(root, "runs"), RUNS_SCHEMA)
    ranges = timegrid.hour_range(timegrid.date_range_bounds(requests))
    pending = (requests.select("request_id", "requested_at").join(ranges, "request_id")
               .join(applied, "request_id", "left_anti"))
    kept = responses.last_usable_response(forecast_responses.join(pending, "request_id", "left_semi"))
    new = (pending.join(kept.groupBy("request_id").agg(F.count("*").alias("cities")), "request_id", "left")
           .fillna(0, ["cities"]).checkpoint(eager=True))
    count, first, last = new.agg(F.count("*"), F.min("first_hour"), F.max("last_hour")).first()
    if not count:
        return 0
    overlapping = applied.where((F.col("last_hour") >= first) & (F.col("first_hour") <= last))
    writes = runs.hours_written(new.unionByName(overlapping))
    hours = (runs.last_writers(writes, "hour_ts").join(new.select("request_id"), "request_id", "left_semi")
             .withColumns(partition_columns("hour_ts")).checkpoint(eager=True))
    days = [tuple(d) for d in hours.select(*DAY_COLUMNS).distinct().collect()]  # bounded by the runs' date ranges
    if days:
        _replace_bronze(new, hours, requests, forecast_responses, root)
        _replace_silver(spark, hours, days, root)
        _replace_gold(spark, hours, days, root)
    new.coalesce(1).write.mode("append").parquet(join_path(root, "runs"))
    return count


def _replace_bronze(new: DataFrame, hours: DataFrame, requests: DataFrame, forecast_responses: DataFrame,
                    root: str) -> None:
    """Write the hours' records, each from its last run, with the API's objects unchanged."""
    writing = hours.select("request_id").distinct()
    matched = matched_forecasts(requests.join(writing, "request_id", "left_semi"),
                                forecast_responses.join(writing, "request_id", "left_semi"))
    last = matched.join(hours.select("request_id", "hour_ts"), ["request_id", "hour_ts"], "left_semi")
    write_bronze_lines(bronze_ops.raw_records(last), join_path(root, "bronze"))


def _replace_silver(spark: SparkSession, hours: DataFrame, days: list[tuple], root: str) -> None:
    """Rebuild the hours from their Bronze files.

    The outer join gives an hour without valid records one empty row, so that the same write
    replaces it too.
    """
    bronze = read_bronze_lines(spark, join_path(root, "bronze"), with_fractions(BRONZE_RECORD_SCHEMA))
    flat = silver_ops.flatten(bronze.where(partition_condition(days, DAY_COLUMNS)), PARTITION_COLUMNS, fractions=True)
    rows = hours.select(*PARTITION_COLUMNS).join(silver_ops.quality_filter(flat), PARTITION_COLUMNS, "left")
    write_silver(rows, join_path(root, "silver"), OVERWRITE_PARTITIONS)


def _replace_gold(spark: SparkSession, hours: DataFrame, days: list[tuple], root: str) -> None:
    """Rebuild the days that hold a replaced hour from all of their Silver hours."""
    touched = _silver(spark, root).where(partition_condition(days, DAY_COLUMNS)).where("city_name is not null")
    stats = hours.select(utc_date("hour_ts").alias("day")).distinct().join(daily_city_weather(touched), "day", "left")
    (stats.select(CITY_WEATHER_SCHEMA.names).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(join_path(root, "gold")))


def weather_lake_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a fresh lake from all recorded forecast runs and return its daily weather per city."""
    root = work_dir(ensure_utc(spark), "weather-lake")
    refresh_lake(read_table(spark, lake_dir, "ingest_requests"), read_table(spark, lake_dir, "forecast_responses"), root)
    return read_lake_gold(spark, root)


# Reference SQL (DuckDB, session zone UTC, tables as views): every hour's last run by brute force.

LAST_RUNS_SQL = f"""
SELECT s.hour_ts, max_by(s.request_id, row(r.requested_at, s.request_id)) AS request_id
FROM ({timegrid.HOUR_SPINE_SQL}) s JOIN ingest_requests r USING (request_id)
WHERE s.request_id IN (SELECT request_id FROM ({responses.LAST_RESPONSE_SQL}))
GROUP BY s.hour_ts
"""


def _number_sql(path: str) -> str:
    return (f"CASE WHEN json_type(item, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(item, '{path}') AS DOUBLE) END")


LAKE_REFRESH_SQL = f"""
WITH m AS (SELECT m.* FROM ({NEAREST_MATCH_SQL}) m SEMI JOIN ({LAST_RUNS_SQL}) w USING (hour_ts, request_id)),
i AS (SELECT m.city_name, m.hour_ts, json_extract(f.body, '$.list[' || m.item_pos || ']') AS item
      FROM m JOIN ({responses.LAST_RESPONSE_SQL}) k USING (request_id, city_name)
      JOIN forecast_responses f ON f.response_id = k.response_id),
v AS (SELECT city_name, CAST(timezone('UTC', hour_ts) AS DATE) AS day, {_number_sql('$.main.temp')} AS t,
             {_number_sql('$.main.humidity')} AS h, {_number_sql('$.wind.speed')} AS w,
             {_number_sql('$.clouds.all')} AS c, {_number_sql('$.pop')} AS p FROM i)
SELECT city_name, day, count(*) AS hours, min(t) AS temp_min, max(t) AS temp_max, avg(t) AS temp_mean,
       avg(h) AS humidity_mean, avg(w) AS wind_mean, max(w) AS wind_max, avg(c) AS cloud_mean,
       avg(p) AS pop_mean, max(p) AS pop_max
FROM v WHERE t BETWEEN -100 AND 70 AND h BETWEEN 0 AND 100 GROUP BY city_name, day
"""
