"""Bronze records: the lineage envelope, JSON text and hourly batches.

A Bronze record wraps one matched forecast item with lineage metadata and the
provider's city object. ``city`` and ``payload`` travel as VARIANT from the parsed
response, so fields this code does not know reach Bronze unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.times import timestamp_to_iso

# Lineage constants of forecast Bronze records.
SCHEMA_VERSION = "1.0"
PROVIDER = "OpenWeather"
FORECAST_ENDPOINT = "forecast"
EMPTY_OBJECT = "{}"


def metadata_struct(city_name: Column, ingestion_ts: Column, forecast_ts: Column,
                    endpoint: str = FORECAST_ENDPOINT) -> Column:
    """The ``metadata`` struct of a Bronze record; instants as ISO text with +00:00."""
    return F.struct(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        city_name.alias("city_name"),
        F.struct(F.lit(PROVIDER).alias("provider"), F.lit(endpoint).alias("endpoint"))
        .alias("source"),
        timestamp_to_iso(ingestion_ts).alias("ingestion_timestamp"),
        timestamp_to_iso(forecast_ts).alias("forecast_timestamp"),
    )


def envelope(matched: DataFrame) -> DataFrame:
    """Matched items (``hour_ts``, ``forecast_timestamp``, ``item``, ``city``) as records.

    ``city`` and ``payload`` become JSON text; an absent city object becomes ``{}``.
    """
    return matched.select(
        "request_id",
        metadata_struct(F.col("city_name"), F.col("hour_ts"), F.col("forecast_timestamp"))
        .alias("metadata"),
        F.coalesce(F.to_json(F.col("city")), F.lit(EMPTY_OBJECT)).alias("city"),
        F.to_json(F.col("item")).alias("payload"),
    )


def raw_records(matched: DataFrame) -> DataFrame:
    """Matched items as ``metadata, city, payload`` with the API's objects as VARIANT.

    Written as JSON they keep fields that no schema here knows.
    """
    return matched.select(
        metadata_struct(F.col("city_name"), F.col("hour_ts"), F.col("forecast_timestamp")).alias("metadata"),
        F.coalesce("city", F.parse_json(F.lit(EMPTY_OBJECT))).alias("city"), F.col("item").alias("payload"))


def record_json(metadata: Column, city_json: Column, payload_json: Column) -> Column:
    """One Bronze record as a JSON object, from metadata and two JSON texts."""
    return F.concat(
        F.lit('{"metadata":'), F.to_json(metadata),
        F.lit(',"city":'), F.coalesce(city_json, F.lit("null")),
        F.lit(',"payload":'), F.coalesce(payload_json, F.lit("null")),
        F.lit("}"))


def records_to_json(bronze: DataFrame) -> DataFrame:
    """Every typed Bronze record as JSON text; all-null records are skipped.

    Non-ASCII text is written as is. Null fields are left out.
    """
    present = (F.col("metadata").isNotNull() | F.col("city").isNotNull()
               | F.col("payload").isNotNull())
    return bronze.filter(present).select(
        "file_path",
        F.to_json(F.struct("metadata", "city", "payload")).alias("json"))


def hour_batches(records: DataFrame) -> DataFrame:
    """Per request and grid hour, the hour's records as one JSON array in city order.

    Records need ``request_id``, ``hour_ts``, ``city_pos`` and ``json``. A batch holds one
    record per city of the request's list, so its size is bounded by the list.
    """
    ordered = F.array_sort(F.collect_list(F.struct("city_pos", "json")))
    return (records.groupBy("request_id", "hour_ts")
            .agg(F.count(F.lit(1)).alias("records"), ordered.alias("_recs"))
            .select("request_id", "hour_ts", "records",
                    F.concat(F.lit("["),
                             F.array_join(F.transform("_recs", lambda r: r["json"]), ","),
                             F.lit("]")).alias("document")))
