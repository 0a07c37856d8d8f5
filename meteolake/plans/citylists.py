"""From city-list files to Bronze: every requested run in one job.

Names are read from the list files and fetched through a replaceable call. Where several runs
write the same file, the last one is found first, and only its records are built and written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.times import bronze_partition_path
from meteolake.operators import citylists, responses, runs, timegrid
from meteolake.plans.ingest import (
    NEAREST_MATCH_SQL,
    ingestion_reports,
    matched_forecasts,
    write_current_snapshots,
    write_matched_bronze,
)
from meteolake.plans.refresh import LAST_RUNS_SQL
from meteolake.schemas import RESPONSE_SCHEMA
from meteolake.session import ensure_utc, join_path

FORECAST, WEATHER = "forecast", "weather"
NOT_FETCHED = "NotFetched"
FETCHED_COLUMNS = RESPONSE_SCHEMA.names

# (names with request_id, city_pos and city_name; the endpoint) -> one row per response
Fetch = Callable[[DataFrame, str], DataFrame]


def replayed(forecast: DataFrame, current: DataFrame) -> Fetch:
    """A fetch that answers each name of a run with the responses recorded for it.

    A name without any counts as a failed fetch, with ``NotFetched`` as its error. A repeated name
    gets its recorded responses once.
    """
    def fetch(names: DataFrame, endpoint: str) -> DataFrame:
        recorded = (forecast if endpoint == FORECAST else current).select(*FETCHED_COLUMNS)
        wanted = names.groupBy("request_id", "city_name").agg(F.min("city_pos").alias("_pos"))
        return (wanted.join(recorded, ["request_id", "city_name"], "left")
                .withColumn("error", F.when(F.col("response_id").isNull(), NOT_FETCHED).otherwise(F.col("error")))
                .withColumn("city_pos", F.coalesce("city_pos", "_pos")).select(*FETCHED_COLUMNS))
    return fetch


def run_city_lists(requests: DataFrame, list_folder: str, fetch: Fetch, root: str) -> DataFrame:
    """Run all requests from their list files to Bronze files; return the cities each file holds.

    Hourly forecast files lie below ``root/forecast``, snapshots of current weather below
    ``root/weather``. A run that kept no city writes nothing. Next to them, ``reports`` holds the
    requests whose dates form no range, and the failed fetches of each run by status and error class.
    For live data ``fetch`` calls ``sources.weather_api.fetch``; what it returns is stored before
    anything else reads it, so each name is fetched once.

    Returns ``endpoint, path, city_name, request_id, forecast_timestamp, temp_celsius``.
    """
    spark = ensure_utc(requests.sparkSession)
    lines = citylists.read_city_list_files(spark, list_folder, relative=True)
    ranges = timegrid.hour_range(timegrid.date_range_bounds(requests))
    started = requests.join(ranges, "request_id", "left").where(
        (F.col("endpoint") == WEATHER) | F.col("first_hour").isNotNull())
    names = (started.join(citylists.clean_city_lists(lines), "list_name")
             .select("request_id", "endpoint", "city_pos", "city_name").checkpoint(eager=True))
    fetched = {endpoint: fetch(names.where(F.col("endpoint") == endpoint).drop("endpoint"), endpoint)
               .checkpoint(eager=True) for endpoint in (FORECAST, WEATHER)}
    _write_reports(requests, fetched, join_path(root, "reports"))
    forecast = _write_forecasts(requests, started, fetched[FORECAST], join_path(root, FORECAST))
    return forecast.unionByName(_write_snapshots(requests, fetched[WEATHER], join_path(root, WEATHER)))


def _write_forecasts(requests: DataFrame, started: DataFrame, fetched: DataFrame, root: str) -> DataFrame:
    kept = responses.last_usable_response(fetched).groupBy("request_id").agg(F.count("*").alias("cities"))
    last = runs.last_writers(runs.hours_written(started.join(kept, "request_id")), "hour_ts").checkpoint(eager=True)
    writing = last.select("request_id").distinct()
    matched = matched_forecasts(requests.join(writing, "request_id", "left_semi"),
                                fetched.join(writing, "request_id", "left_semi"))
    matched = matched.join(last, ["request_id", "hour_ts"], "left_semi").checkpoint(eager=True)
    write_matched_bronze(requests, matched, root).write.format("noop").mode("overwrite").save()
    return matched.select(F.lit(FORECAST).alias("endpoint"), bronze_partition_path("hour_ts").alias("path"),
                          "city_name", "request_id", "forecast_timestamp", "temp_celsius")


def _write_snapshots(requests: DataFrame, fetched: DataFrame, root: str) -> DataFrame:
    kept = responses.kept_current_responses(requests, fetched).withColumn("path", bronze_partition_path("snapshot_ts"))
    order = requests.select("request_id", "requested_at")
    last = runs.last_writers(kept.select("request_id", "path").distinct().join(order, "request_id"), "path")
    kept = kept.join(last, ["path", "request_id"], "left_semi").checkpoint(eager=True)
    write_current_snapshots(kept, root).write.format("noop").mode("overwrite").save()
    temp = J.field(J.parse_body(F.col("body")), "$.main.temp")
    return kept.select(F.lit(WEATHER).alias("endpoint"), "path", "city_name", "request_id",
                       F.lit(None).cast("timestamp").alias("forecast_timestamp"),
                       F.when(J.is_numeric(temp), J.field(temp, "$", "double")).alias("temp_celsius"))


def _write_reports(requests: DataFrame, fetched: dict[str, DataFrame], root: str) -> None:
    reports = ingestion_reports(requests, fetched[FORECAST])
    current = fetched[WEATHER].where(~responses.current_usable(fetched[WEATHER]))
    error_class = F.substring_index("error", ":", 1).alias("error_class")
    reports["failed_weather_responses"] = (current.groupBy("request_id", "status", error_class)
                                           .agg(F.count("*").alias("responses")))
    for name, report in reports.items():
        report.write.parquet(join_path(root, name))


# Reference SQL (DuckDB, session zone UTC, tables as views). The inner tables take the place of the
# recorded ones: only responses to names that stand in the run's list.

_LISTED_SQL = r"""
listed AS (SELECT r.request_id, regexp_replace(l.line, '^[\s\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{1C}-\x{1F}\x{85}\p{Z}]+$',
                                               '', 'g') AS city_name
           FROM ingest_requests r
           JOIN (SELECT list_name, unnest(string_split(line, chr(13))) AS line FROM city_list_lines) l USING (list_name)),
names AS (SELECT DISTINCT * FROM listed WHERE city_name <> '' AND NOT starts_with(city_name, '#'))
"""


def _fetched_sql(sql: str, table: str) -> str:
    return sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} SEMI JOIN names USING (request_id, city_name))")


_PATH_SQL = "strftime(timezone('UTC', {0}), '%Y/%m/%d/%H/weather_data_%Y%m%d_%H%M%S.json')"

CITY_LISTS_TO_BRONZE_SQL = f"""
WITH {_LISTED_SQL},
w AS ({_fetched_sql(LAST_RUNS_SQL, 'forecast_responses')}),
f AS (SELECT m.* FROM ({_fetched_sql(NEAREST_MATCH_SQL, 'forecast_responses')}) m SEMI JOIN w USING (hour_ts, request_id)),
k AS (SELECT *, {_PATH_SQL.format('snapshot_ts')} AS path
      FROM ({_fetched_sql(responses.KEPT_CURRENT_SQL, 'current_responses')})),
l AS (SELECT path, max_by(request_id, row(requested_at, request_id)) AS request_id
      FROM k JOIN ingest_requests USING (request_id) GROUP BY path)
SELECT 'forecast' AS endpoint, {_PATH_SQL.format('hour_ts')} AS path, city_name, request_id, forecast_timestamp, temp_celsius
FROM f
UNION ALL
SELECT 'weather', path, city_name, request_id, NULL,
       CASE WHEN json_type(body, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END
FROM k SEMI JOIN l USING (path, request_id)
"""
