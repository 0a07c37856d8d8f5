"""API responses: classify, unnest forecast items, collapse repeated city names.

Bodies are parsed once into VARIANT. Checks on the body's shape, on each item's ``dt``
and on the city object are built-in expressions over that VARIANT, so classification
and unnesting stay inside the JVM. Forecast bodies are never shuffled; the small
current-weather bodies are, to the name that keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import json as J
from meteolake.functions.times import epoch_to_timestamp

# Failure classes of forecast responses, first match wins.
FAIL_TRANSPORT = "transport"
FAIL_HTTP = "http"
FAIL_NOT_JSON = "not_json"
FAIL_BAD_SHAPE = "bad_shape"

# Failure classes of the per-request report.
CLASS_TRANSPORT = "transport"
CLASS_CLIENT = "client"
CLASS_SERVER = "server"
CLASS_BAD_BODY = "bad_body"

HTTP_ERROR_FROM = 400
HTTP_SERVER_ERROR_FROM = 500


def _items(v: Column) -> Column:
    return J.field(v, "$.list", "array<variant>")


def _item_dt(item: Column) -> Column:
    return J.field(item, "$.dt")


def _is_usable_item(item: Column) -> Column:
    dt = _item_dt(item)
    return J.is_numeric(dt) & (J.numeric_as_long(dt) != 0)


def with_forecast_checks(responses: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed body), ``usable``, ``failure`` and ``has_usable_item``.

    A response is usable when its status is below 400, there is no error, the body is a
    JSON object whose ``list``, when present, is an array and whose ``city``, when
    present, is an object, and no item has a ``dt`` that is non-empty text or lies beyond
    any calendar time.
    """
    df = J.with_parsed(responses, "body", "_v")
    v = F.col("_v")
    items = _items(v)
    list_v = J.field(v, "$.list")
    city_v = J.field(v, "$.city")
    list_ok = list_v.isNull() | items.isNotNull()
    city_ok = city_v.isNull() | J.kind(city_v).startswith("OBJECT")
    bad_dt = F.exists(items, lambda x: J.is_nonempty_text(_item_dt(x)) | F.coalesce(
        J.is_numeric(_item_dt(x)) & epoch_to_timestamp(J.numeric_as_long(_item_dt(x))).isNull(), F.lit(False)))
    shape_ok = list_ok & city_ok & ~F.coalesce(bad_dt, F.lit(False))
    is_object = F.coalesce(v.isNotNull() & F.col("body").rlike(r"^\s*\{"), F.lit(False))
    status = F.col("status")
    failure = (F.when(status.isNull(), F.lit(FAIL_TRANSPORT))
               .when(status >= HTTP_ERROR_FROM, F.lit(FAIL_HTTP))
               .when(~is_object, F.lit(FAIL_NOT_JSON))
               .when(~shape_ok, F.lit(FAIL_BAD_SHAPE))
               .when(F.col("error").isNotNull(), F.lit(FAIL_TRANSPORT)))
    has_item = F.coalesce(F.exists(items, _is_usable_item), F.lit(False))
    return (df.withColumn("failure", failure)
            .withColumn("usable", F.col("failure").isNull())
            .withColumn("has_usable_item", F.col("usable") & has_item))


def classify_forecast_responses(responses: DataFrame) -> DataFrame:
    """One row per response: usable or not, and the first failure class that applies."""
    checked = with_forecast_checks(responses)
    return checked.select("response_id", "request_id", "city_name", "status", "usable",
                          "failure")


def explode_forecast_items(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``list`` of each usable response, in list order.

    ``item`` is the raw element as VARIANT, ``city`` the response's city object.
    ``dt`` is the element's number as bigint, null when absent or not a number.
    """
    checked = with_forecast_checks(responses).filter(F.col("usable"))
    exploded = checked.select(
        "response_id", "request_id", "city_name", "city_pos", *carry,
        J.field(F.col("_v"), "$.city").alias("city"),
        F.posexplode(_items(F.col("_v"))).alias("item_pos", "item"))
    return exploded.select(
        "response_id", "request_id", "city_name", "city_pos", *carry,
        F.col("item_pos").cast("bigint").alias("item_pos"),
        J.numeric_as_long(_item_dt(F.col("item"))).alias("dt"),
        J.field(F.col("item"), "$.main.temp", "double").alias("temp_celsius"),
        J.field(F.col("city"), "$.id", "bigint").alias("city_id"),
        "item", "city")


def usable_items(items: DataFrame) -> DataFrame:
    """Items with a usable time (non-null and non-zero ``dt``), with its instant."""
    return (items.filter(F.col("dt").isNotNull() & (F.col("dt") != 0))
            .withColumn("forecast_timestamp", epoch_to_timestamp("dt")))


def last_usable_response(responses: DataFrame) -> DataFrame:
    """Per request and exact city name: the usable response with the highest position.

    Only responses with at least one usable item count. ``city_pos`` is the lowest
    position among them, so a repeated name keeps its first place in the list while the
    last good answer wins. A later failure never removes an earlier success.
    """
    checked = with_forecast_checks(responses).filter(F.col("has_usable_item"))
    return (checked.groupBy("request_id", "city_name")
            .agg(F.min("city_pos").alias("city_pos"),
                 F.max_by("response_id", F.struct("city_pos", "response_id")).alias("response_id")))


def keep_last_response_items(items: DataFrame) -> DataFrame:
    """Usable items of the response each request keeps per exact city name.

    Equivalent to joining ``last_usable_response`` back to the items: only responses with
    a usable item have rows here, the highest position wins, and ``city_pos`` becomes
    the lowest position of the name. Equal positions go to the higher ``response_id``. One window partition holds one name's responses.
    """
    by_name = Window.partitionBy("request_id", "city_name")
    return (items.withColumn("_top", F.max(F.struct("city_pos", "response_id")).over(by_name))
            .withColumn("_first", F.min("city_pos").over(by_name))
            .filter(F.struct("city_pos", "response_id") == F.col("_top"))
            .withColumn("city_pos", F.col("_first"))
            .drop("_top", "_first"))


def current_usable(responses: DataFrame) -> Column:
    """Current-weather response is usable: status below 400, no error, JSON body."""
    return F.coalesce(
        F.col("status").isNotNull() & (F.col("status") < HTTP_ERROR_FROM)
        & F.col("error").isNull() & J.parse_body(F.col("body")).isNotNull(),
        F.lit(False))


def kept_current_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per current-weather request and exact city name, the usable response to keep.

    The kept response is the one with the highest position; ``city_pos`` is the lowest
    position among the name's usable responses. ``snapshot_ts`` is the latest fetch time
    among all of the request's responses, usable or not.
    """
    weather_requests = requests.filter(F.col("endpoint") == "weather").select("request_id")
    rs = responses.join(weather_requests, "request_id", "left_semi")
    snapshot = rs.groupBy("request_id").agg(F.max("fetched_at").alias("snapshot_ts"))
    kept = (rs.filter(current_usable(rs))
            .groupBy("request_id", "city_name")
            .agg(F.min("city_pos").alias("city_pos"),
                 F.max_by("body", F.struct("city_pos", "response_id")).alias("body")))
    return (kept.join(snapshot, "request_id")
            .select("request_id", "city_name", "city_pos", "snapshot_ts", "body"))


def failure_class(endpoint_usable: Column) -> Column:
    """Report class of a response given whether it is usable for its endpoint."""
    status = F.col("status")
    return (F.when(endpoint_usable, F.lit(None).cast("string"))
            .when(status.isNull(), F.lit(CLASS_TRANSPORT))
            .when(status >= HTTP_SERVER_ERROR_FROM, F.lit(CLASS_SERVER))
            .when(status >= HTTP_ERROR_FROM, F.lit(CLASS_CLIENT))
            .otherwise(F.lit(CLASS_BAD_BODY)))


def request_failure_report(requests: DataFrame, forecast: DataFrame,
                           current: DataFrame) -> DataFrame:
    """Per request: responses, usable ones, and failures by class."""
    f = with_forecast_checks(forecast).select(
        "request_id", failure_class(F.col("usable")).alias("cls"))
    c = current.select("request_id", failure_class(current_usable(current)).alias("cls"))
    rs = f.unionByName(c).join(requests.select("request_id", "endpoint"), "request_id")

    def n(cls: str) -> Column:
        return F.count_if(F.col("cls") == cls).alias(cls)

    return (rs.groupBy("request_id", "endpoint")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("cls").isNull()).alias("usable"),
                 n(CLASS_TRANSPORT), n(CLASS_CLIENT), n(CLASS_SERVER), n(CLASS_BAD_BODY)))


def current_observations(responses: DataFrame) -> DataFrame:
    """Usable current-weather responses with a numeric ``dt``, as observation rows."""
    parsed = J.with_parsed(responses, "body", "_v")
    v = F.col("_v")
    dt = J.field(v, "$.dt")
    usable = F.coalesce(
        F.col("status").isNotNull() & (F.col("status") < HTTP_ERROR_FROM)
        & F.col("error").isNull() & v.isNotNull() & F.col("body").rlike(r"^\s*\{")
        & J.is_numeric(dt),
        F.lit(False))
    first_weather = F.try_element_at(J.field(v, "$.weather", "array<variant>"), F.lit(1))
    return parsed.filter(usable).select(
        "response_id", "city_name", "fetched_at",
        epoch_to_timestamp(J.numeric_as_long(dt)).alias("observed_at"),
        F.when(J.is_numeric(J.field(v, "$.main.temp")), J.field(v, "$.main.temp", "double"))
        .alias("temp_celsius"),
        J.field(v, "$.main.humidity", "bigint").alias("humidity_percent"),
        J.field(v, "$.main.pressure", "bigint").alias("pressure_hpa"),
        J.field(v, "$.wind.speed", "double").alias("wind_speed_m_s"),
        J.field(first_weather, "$.main", "string").alias("weather_main"))


# Reference SQL (DuckDB, session zone UTC, tables as views) stating what the response
# queries return; the test suite compares the DataFrame results with it.

_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"

CHECKED_FORECASTS_SQL = f"""
SELECT *,
  CASE WHEN status IS NULL THEN 'transport'
       WHEN status >= 400 THEN 'http'
       WHEN NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
                         AND regexp_matches(body, '^\\s*\\{{'), false) THEN 'not_json'
       WHEN NOT ((json_type(body, '$.list') IS NULL OR json_type(body, '$.list') = 'ARRAY')
                 AND (json_type(body, '$.city') IS NULL OR json_type(body, '$.city') = 'OBJECT')
                 AND NOT coalesce(list_bool_or(list_transform(json_extract(body, '$.list[*]'),
                       lambda x: json_type(x, '$.dt') = 'VARCHAR'
                                 AND json_extract_string(x, '$.dt') <> '')), false))
            THEN 'bad_shape'
       WHEN error IS NOT NULL THEN 'transport' END AS failure
FROM forecast_responses
"""

CLASSIFY_SQL = f"""
SELECT response_id, request_id, city_name, status, failure IS NULL AS usable, failure
FROM ({CHECKED_FORECASTS_SQL})
"""

ITEMS_SQL = f"""
WITH u AS (SELECT response_id, request_id, city_name, city_pos, body,
                  json_extract(body, '$.list[*]') AS items
           FROM ({CHECKED_FORECASTS_SQL}) WHERE failure IS NULL),
e AS (SELECT *, unnest(range(len(items))) AS i FROM u)
SELECT response_id, request_id, city_name, city_pos, i::BIGINT AS item_pos,
       CASE WHEN json_type(items[i + 1], '$.dt') IN {_NUMERIC_JSON}
            THEN trunc(TRY_CAST(json_extract(items[i + 1], '$.dt') AS DOUBLE))::BIGINT END AS dt,
       TRY_CAST(json_extract(items[i + 1], '$.main.temp') AS DOUBLE) AS temp_celsius,
       TRY_CAST(json_extract(body, '$.city.id') AS BIGINT) AS city_id
FROM e
"""

EXPLODE_SQL = f"SELECT response_id, item_pos, dt, temp_celsius, city_id FROM ({ITEMS_SQL})"

USABLE_ITEMS_SQL = f"""
SELECT *, to_timestamp(dt) AS forecast_timestamp FROM ({ITEMS_SQL})
WHERE dt IS NOT NULL AND dt <> 0
"""

ITEM_FILTER_SQL = f"""
SELECT response_id, item_pos, dt, forecast_timestamp FROM ({USABLE_ITEMS_SQL})
"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT response_id, item_pos, dt, forecast_timestamp AS ts FROM ({USABLE_ITEMS_SQL})
"""

TIMESTAMP_TO_ISO_SQL = f"""
SELECT response_id, item_pos,
       strftime(timezone('UTC', forecast_timestamp), '%Y-%m-%dT%H:%M:%S+00:00') AS iso
FROM ({USABLE_ITEMS_SQL})
"""

LAST_RESPONSE_SQL = f"""
SELECT request_id, city_name, min(city_pos) AS city_pos,
       arg_max(response_id, city_pos) AS response_id
FROM ({CHECKED_FORECASTS_SQL})
WHERE failure IS NULL
  AND coalesce(list_bool_or(list_transform(json_extract(body, '$.list[*]'),
        lambda x: json_type(x, '$.dt') IN {_NUMERIC_JSON}
                  AND trunc(TRY_CAST(json_extract(x, '$.dt') AS DOUBLE)) <> 0)), false)
GROUP BY request_id, city_name
"""

CURRENT_USABLE_SQL = """
(status IS NOT NULL AND status < 400 AND error IS NULL AND coalesce(json_valid(body), false))
"""

FAILURE_REPORT_SQL = f"""
WITH f AS (SELECT request_id, failure IS NULL AS usable, status FROM ({CHECKED_FORECASTS_SQL})),
c AS (SELECT request_id, {CURRENT_USABLE_SQL} AS usable, status FROM current_responses),
a AS (SELECT * FROM f UNION ALL SELECT * FROM c),
k AS (SELECT request_id,
             CASE WHEN usable THEN NULL WHEN status IS NULL THEN 'transport'
                  WHEN status >= 500 THEN 'server' WHEN status >= 400 THEN 'client'
                  ELSE 'bad_body' END AS cls FROM a)
SELECT request_id, endpoint, count(*) AS responses, count(*) FILTER (WHERE cls IS NULL) AS usable,
       count(*) FILTER (WHERE cls = 'transport') AS transport,
       count(*) FILTER (WHERE cls = 'client') AS client,
       count(*) FILTER (WHERE cls = 'server') AS server,
       count(*) FILTER (WHERE cls = 'bad_body') AS bad_body
FROM k JOIN ingest_requests USING (request_id) GROUP BY request_id, endpoint
"""

KEPT_CURRENT_SQL = f"""
WITH rs AS (SELECT c.* FROM current_responses c
            WHERE request_id IN (SELECT request_id FROM ingest_requests WHERE endpoint = 'weather')),
snap AS (SELECT request_id, max(fetched_at) AS snapshot_ts FROM rs GROUP BY 1),
k AS (SELECT request_id, city_name, min(city_pos) AS city_pos, arg_max(body, city_pos) AS body
      FROM rs WHERE {CURRENT_USABLE_SQL} GROUP BY 1, 2)
SELECT request_id, city_name, city_pos, snapshot_ts, body FROM k JOIN snap USING (request_id)
"""

SNAPSHOT_MAP_SQL = f"""
SELECT request_id, map_from_entries(list(struct_pack(k := city_name, v := body))) AS snapshot
FROM ({KEPT_CURRENT_SQL}) GROUP BY request_id
"""

OBSERVATIONS_SQL = f"""
SELECT response_id, city_name, fetched_at,
       to_timestamp(trunc(CAST(json_extract(body, '$.dt') AS DOUBLE))::BIGINT) AS observed_at,
       CASE WHEN json_type(body, '$.main.temp') IN {_NUMERIC_JSON}
            THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS temp_celsius,
       TRY_CAST(json_extract(body, '$.main.humidity') AS BIGINT) AS humidity_percent,
       TRY_CAST(json_extract(body, '$.main.pressure') AS BIGINT) AS pressure_hpa,
       TRY_CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed_m_s,
       json_extract_string(body, '$.weather[0].main') AS weather_main
FROM (SELECT * FROM current_responses
      WHERE status IS NOT NULL AND status < 400 AND error IS NULL
        AND coalesce(json_valid(body), false)
        AND regexp_matches(body, '^\\s*\\{{'))
WHERE json_type(body, '$.dt') IN {_NUMERIC_JSON}
"""
