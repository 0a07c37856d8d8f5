"""Ingestion jobs over a lake folder: city lists, requests, responses and Bronze.

Forecast ingestion replays the recorded API responses: the same code takes responses
fetched live by ``sources.weather_api`` instead. Per request, each surviving city gets
one Bronze record per grid hour, holding the forecast item nearest in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.times import bronze_partition_path
from meteolake.operators import bronze as bronze_ops
from meteolake.operators import citylists, responses, timegrid
from meteolake.session import ensure_utc, join_path, work_dir
from meteolake.sinks.bronze import read_bronze_lines, write_bronze_lines
from meteolake.sinks.files import write_documents
from meteolake.sources.tables import read_table


def _t(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, lake_dir, name)


# City lists -------------------------------------------------------------------------

def city_list_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per city-list file: lines, blank, comment and usable lines, distinct names."""
    return citylists.summarize_city_lists(_t(spark, lake_dir, "city_list_lines"))


def city_list_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ordered city names each list makes a run fetch, repeats kept."""
    return citylists.clean_city_lists(_t(spark, lake_dir, "city_list_lines"))


# Requests and grids -----------------------------------------------------------------

def date_range_bounds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each forecast request's day-first dates as a closed UTC range, flagged valid."""
    return timegrid.date_range_bounds(_t(spark, lake_dir, "ingest_requests"))


def hour_spine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every grid hour of each valid forecast request."""
    return timegrid.hour_spine(timegrid.date_range_bounds(_t(spark, lake_dir, "ingest_requests")))


def city_last_response(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per request and exact city name, the last usable response and the first position."""
    return responses.last_usable_response(_t(spark, lake_dir, "forecast_responses"))


def city_hour_grid(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every grid hour of a request paired with every city that survived fetching."""
    bounds = timegrid.date_range_bounds(_t(spark, lake_dir, "ingest_requests"))
    survivors = responses.last_usable_response(_t(spark, lake_dir, "forecast_responses"))
    return timegrid.city_hour_grid(bounds, survivors)


# Responses and items ----------------------------------------------------------------

def response_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every forecast response classified as usable or failed, with the failure class."""
    return responses.classify_forecast_responses(_t(spark, lake_dir, "forecast_responses"))


def forecast_explode(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The items of each usable forecast response, in list order."""
    items = responses.explode_forecast_items(_t(spark, lake_dir, "forecast_responses"))
    return items.select("response_id", "item_pos", "dt", "temp_celsius", "city_id")


def _usable_items(spark: SparkSession, lake_dir: str) -> DataFrame:
    items = responses.explode_forecast_items(_t(spark, lake_dir, "forecast_responses"))
    return responses.usable_items(items)


def forecast_item_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Items with a usable time, as instants."""
    return _usable_items(spark, lake_dir).select(
        "response_id", "item_pos", "dt", "forecast_timestamp")


def epoch_to_timestamp(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each usable item's epoch seconds as a UTC instant."""
    return _usable_items(spark, lake_dir).select(
        "response_id", "item_pos", "dt", F.col("forecast_timestamp").alias("ts"))


def timestamp_to_iso(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each usable item's time as ISO-8601 text ending in +00:00."""
    from meteolake.functions.times import timestamp_to_iso as to_iso
    return _usable_items(spark, lake_dir).select(
        "response_id", "item_pos", to_iso("forecast_timestamp").alias("iso"))


def request_failure_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per ingestion request, usable fetches and failures by class."""
    return responses.request_failure_report(
        _t(spark, lake_dir, "ingest_requests"), _t(spark, lake_dir, "forecast_responses"),
        _t(spark, lake_dir, "current_responses"))


def request_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per forecast request, the list names that ended with no usable forecast."""
    names = citylists.clean_city_lists(_t(spark, lake_dir, "city_list_lines"))
    survivors = responses.last_usable_response(_t(spark, lake_dir, "forecast_responses"))
    return citylists.request_coverage(_t(spark, lake_dir, "ingest_requests"), names, survivors)


# Forecast to Bronze -----------------------------------------------------------------

def matched_forecasts(requests: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """Per valid request, surviving city and grid hour: the nearest usable item.

    Columns: request_id, city_name, city_pos, response_id, hour_ts, item_pos, dt,
    forecast_timestamp, distance_seconds, temp_celsius, city_id, item, city.

    The responses are parsed once. The kept response of a repeated name is chosen with a
    window over (request_id, city_name), the same partitioning the nearest-time windows
    use, so the whole match costs one shuffle of the usable items.
    """
    bounds = timegrid.date_range_bounds(requests)
    ranges = timegrid.hour_range(bounds)
    items = responses.usable_items(responses.explode_forecast_items(forecast_responses))
    kept = responses.keep_last_response_items(items)
    return timegrid.nearest_item_hours(kept, ranges, ["request_id", "city_name"])


def forecast_to_bronze_rows(requests: DataFrame, forecast_responses: DataFrame) -> DataFrame:
    """One row per surviving city and grid hour of each valid forecast request."""
    return _bronze_rows(matched_forecasts(requests, forecast_responses))


def _bronze_rows(m: DataFrame) -> DataFrame:
    return m.select("request_id", "city_name", "city_pos",
                    F.col("hour_ts").alias("ingestion_timestamp"), "forecast_timestamp",
                    "item_pos", "city_id", "temp_celsius")


def nearest_forecast_join(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every city and grid hour matched to the nearest usable forecast item."""
    m = matched_forecasts(_t(spark, lake_dir, "ingest_requests"),
                          _t(spark, lake_dir, "forecast_responses"))
    return m.select("request_id", "city_name", "hour_ts", "item_pos", "forecast_timestamp",
                    "distance_seconds")


def bronze_envelope(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each matched item wrapped with lineage metadata and its city object."""
    m = matched_forecasts(_t(spark, lake_dir, "ingest_requests"),
                          _t(spark, lake_dir, "forecast_responses"))
    return bronze_ops.envelope(m)


def _record_documents(m: DataFrame) -> DataFrame:
    env = m.select(
        "request_id", "hour_ts", "city_pos",
        bronze_ops.metadata_struct(F.col("city_name"), F.col("hour_ts"),
                                   F.col("forecast_timestamp")).alias("metadata"),
        F.coalesce(F.to_json(F.col("city")), F.lit(bronze_ops.EMPTY_OBJECT)).alias("city"),
        F.to_json(F.col("item")).alias("payload"))
    return env.select("request_id", "hour_ts", "city_pos",
                      bronze_ops.record_json(F.col("metadata"), F.col("city"),
                                             F.col("payload")).alias("json"))


def bronze_hour_batches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each request's records of one grid hour as a single JSON array in city order."""
    docs = _record_documents(matched_forecasts(_t(spark, lake_dir, "ingest_requests"),
                                               _t(spark, lake_dir, "forecast_responses")))
    return bronze_ops.hour_batches(docs)


def write_forecast_bronze(requests: DataFrame, forecast_responses: DataFrame,
                          bronze_root: str) -> DataFrame:
    """Write one JSON array file per request and grid hour under ``YYYY/MM/DD/HH``.

    Requests are written in the order they were made, so when two runs cover the same
    hour the later one replaces the file whole. Returns one row per written file; the
    files are written when that DataFrame is computed.
    """
    return write_matched_bronze(requests, matched_forecasts(requests, forecast_responses), bronze_root)


def write_matched_bronze(requests: DataFrame, matched: DataFrame, bronze_root: str) -> DataFrame:
    """``write_forecast_bronze`` for forecasts that are matched to their grid hours already."""
    batches = bronze_ops.hour_batches(_record_documents(matched))
    requested = requests.select("request_id", "requested_at")
    docs = (batches.join(requested, "request_id")
            .withColumn("path", bronze_partition_path(F.col("hour_ts"))))
    return write_documents(docs, bronze_root, ["requested_at", "request_id"])


def bronze_sink(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write forecast Bronze as hourly JSON files in a fresh folder; report the files."""
    root = join_path(work_dir(spark, "bronze"), "bronze")
    report = write_forecast_bronze(_t(spark, lake_dir, "ingest_requests"),
                                   _t(spark, lake_dir, "forecast_responses"), root)
    return report.checkpoint(eager=True)


def ingestion_reports(requests: DataFrame, forecast_responses: DataFrame) -> dict[str, DataFrame]:
    """What a forecast ingestion leaves out, and why.

    ``rejected_requests``: requests whose dates form no valid range. ``failed_responses``: how
    many responses of each request failed, by failure, HTTP status and error class. Of an error
    only the class before the first colon is kept, so no URL or key gets into a report.
    """
    bounds = timegrid.date_range_bounds(requests)
    failed = responses.with_forecast_checks(forecast_responses).where("not usable")
    return {
        "rejected_requests": (requests.join(bounds.where("not valid").select("request_id"), "request_id")
                              .select("request_id", "start_date", "end_date")),
        "failed_responses": (failed.groupBy("request_id", "failure", "status",
                                            F.substring_index("error", ":", 1).alias("error_class"))
                             .agg(F.count(F.lit(1)).alias("responses")))}


def forecast_to_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Replayed forecast responses to Bronze: hourly files and reports written, rows returned.

    The match is computed once and kept in the shared checkpoint folder for both uses.
    """
    requests = _t(spark, lake_dir, "ingest_requests")
    forecast = _t(spark, lake_dir, "forecast_responses")
    root = work_dir(spark, "bronze")
    for name, report in ingestion_reports(requests, forecast).items():
        report.write.parquet(join_path(root, name))
    matched = matched_forecasts(requests, forecast).checkpoint(eager=True)
    write_matched_bronze(requests, matched, join_path(root, "bronze")).checkpoint(eager=True)
    return _bronze_rows(matched)


# Current weather --------------------------------------------------------------------

def current_to_bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per current-weather request, the kept response of each requested name.

    The snapshots are written, one JSON object per request, under a fresh folder apart
    from forecast Bronze; the kept rows are returned.
    """
    kept = responses.kept_current_responses(_t(spark, lake_dir, "ingest_requests"),
                                            _t(spark, lake_dir, "current_responses"))
    root = join_path(work_dir(spark, "snapshots"), "current")
    kept = kept.checkpoint(eager=True)
    write_current_snapshots(kept, root).checkpoint(eager=True)
    return kept


def snapshot_documents(kept: DataFrame) -> DataFrame:
    """One JSON object per request, requested name to response body, and its path."""
    entries = F.collect_list(F.struct("city_pos", "city_name", "body"))
    per_request = kept.groupBy("request_id").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.count(F.lit(1)).alias("records"),
        F.array_sort(entries).alias("_e"))
    member = F.transform("_e", lambda e: F.concat(
        F.regexp_extract(F.to_json(F.array(e["city_name"])), r"(?s)^\[(.*)\]\z", 1),
        F.lit(":"), e["body"]))
    return per_request.select(
        "request_id", "snapshot_ts", "records",
        bronze_partition_path(F.col("snapshot_ts")).alias("path"),
        F.concat(F.lit("{"), F.array_join(member, ","), F.lit("}")).alias("document"))


def current_snapshot_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per current-weather request, its kept responses as a map keyed by city name."""
    kept = responses.kept_current_responses(_t(spark, lake_dir, "ingest_requests"),
                                            _t(spark, lake_dir, "current_responses"))
    return kept.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("city_name", "body"))).alias("snapshot"))


def write_current_snapshots(kept: DataFrame, snapshot_root: str) -> DataFrame:
    """Write one JSON object file per request under the snapshot's hour folder.

    Requests with no kept response have no rows and so write nothing.
    """
    docs = snapshot_documents(kept)
    return write_documents(docs, snapshot_root, ["snapshot_ts", "request_id"])


def current_snapshot_sink(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write each current-weather snapshot in a fresh folder apart from forecast Bronze."""
    kept = responses.kept_current_responses(_t(spark, lake_dir, "ingest_requests"),
                                            _t(spark, lake_dir, "current_responses"))
    root = join_path(work_dir(spark, "snapshots"), "current")
    report = write_current_snapshots(kept, root).checkpoint(eager=True)
    return report.select("request_id", "path", F.col("records").alias("cities"))


def current_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Usable current-weather responses flattened into observation rows."""
    return responses.current_observations(_t(spark, lake_dir, "current_responses"))



# Reference SQL (DuckDB, session zone UTC, tables as views) stating what the forecast
# ingestion queries return, by brute force: every grid hour against every usable item of
# the kept response. The test suite compares the DataFrame results with it.

_KEPT = responses.LAST_RESPONSE_SQL
_SPINE = timegrid.HOUR_SPINE_SQL
_ITEMS = responses.USABLE_ITEMS_SQL

CITY_HOUR_GRID_SQL = f"""
SELECT k.request_id, k.city_name, s.hour_ts
FROM ({_KEPT}) k JOIN ({_SPINE}) s USING (request_id)
"""

NEAREST_MATCH_SQL = f"""
SELECT k.request_id, k.city_name, k.city_pos, s.hour_ts, i.item_pos, i.forecast_timestamp,
       abs(i.dt - epoch(s.hour_ts)::BIGINT) AS distance_seconds, i.city_id, i.temp_celsius
FROM ({_KEPT}) k JOIN ({_SPINE}) s USING (request_id)
JOIN ({_ITEMS}) i ON i.response_id = k.response_id
QUALIFY row_number() OVER (PARTITION BY k.request_id, k.city_name, s.hour_ts
                           ORDER BY abs(i.dt - epoch(s.hour_ts)::BIGINT), i.item_pos) = 1
"""

NEAREST_FORECAST_JOIN_SQL = f"""
SELECT request_id, city_name, hour_ts, item_pos, forecast_timestamp, distance_seconds
FROM ({NEAREST_MATCH_SQL})
"""

FORECAST_TO_BRONZE_SQL = f"""
SELECT request_id, city_name, city_pos, hour_ts AS ingestion_timestamp, forecast_timestamp,
       item_pos, city_id, temp_celsius
FROM ({NEAREST_MATCH_SQL})
"""

REQUEST_COVERAGE_SQL = f"""
WITH n AS ({citylists.CLEAN_SQL}),
r AS (SELECT request_id, list_name FROM ingest_requests WHERE endpoint = 'forecast'),
k AS ({_KEPT}),
w AS (SELECT r.request_id, n.city_name FROM r LEFT JOIN n USING (list_name))
SELECT w.request_id, count(w.city_name) AS names, count(DISTINCT w.city_name) AS distinct_names,
       coalesce((SELECT count(*) FROM k WHERE k.request_id = w.request_id), 0) AS kept,
       coalesce(list(DISTINCT w.city_name ORDER BY w.city_name)
                FILTER (WHERE w.city_name IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM k WHERE k.request_id = w.request_id
                                    AND k.city_name = w.city_name)), []) AS missing
FROM w GROUP BY w.request_id
"""


def bronze_lines_roundtrip(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast Bronze written as hour-partitioned JSON Lines and read back.

    ``city`` and ``payload`` are written as the API sent them, unknown fields included.
    Returns the records read from disk with their partition strings, typed through the
    declared Bronze schema.
    """
    requests = _t(spark, lake_dir, "ingest_requests")
    forecast = _t(spark, lake_dir, "forecast_responses")
    root = join_path(work_dir(spark, "bronze-lines"), "bronze")
    write_bronze_lines(bronze_ops.raw_records(matched_forecasts(requests, forecast)), root)
    return read_bronze_lines(spark, root)
