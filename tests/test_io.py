"""Round trips through files: Silver, Bronze hour files, Bronze JSON reads, streams."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from meteolake.operators import silver as ops
from meteolake.plans import ingest
from meteolake.plans import silver as plans
from meteolake.schemas import BRONZE_TABLE_SCHEMA, SILVER_TABLE_COLUMNS
from meteolake.sources.tables import read_table
from meteolake.staging import SMALL_SPLIT, SPLIT_BYTES


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def _partition_files(path):
    """Data files per partition folder, keyed by the partition values (None for null)."""
    out = {}
    for root, _, files in os.walk(path):
        rel = os.path.relpath(root, path)
        parts = rel.split(os.sep)
        if len(parts) != 4:
            continue
        key = tuple(None if p.split("=", 1)[1] == "__HIVE_DEFAULT_PARTITION__"
                    else p.split("=", 1)[1] for p in parts)
        out[key] = sorted(f for f in files if f.endswith(".parquet"))
    return out


def test_empty_bronze_writes_nothing_and_has_33_columns(spark, scratch_dir):
    empty = spark.createDataFrame([], BRONZE_TABLE_SCHEMA)
    assert plans.run_bronze_to_silver(empty, f"{scratch_dir}/silver") == 0
    assert not os.path.exists(f"{scratch_dir}/silver")
    assert ops.bronze_to_silver(empty).columns == SILVER_TABLE_COLUMNS


def test_bronze_hour_files_replace_whole_hour(spark, lake_small, scratch_dir):
    requests = read_table(spark, lake_small, "ingest_requests")
    forecast = read_table(spark, lake_small, "forecast_responses")
    root = f"{scratch_dir}/bronze"
    report = ingest.write_forecast_bronze(requests, forecast, root).collect()
    assert report
    sample = report[0]
    with open(f"{root}/{sample.path}", encoding="utf-8") as f:
        doc = json.load(f)
    assert isinstance(doc, list) and doc and set(doc[0]) == {"metadata", "city", "payload"}
    latest = {}
    for r in report:
        latest[r.path] = r
    again = ingest.write_forecast_bronze(requests, forecast, root).collect()
    assert sorted(again) == sorted(report)
    files = [os.path.join(d, n) for d, _, ns in os.walk(root) for n in ns]
    assert all(n.endswith(".json") for n in files)
    assert len(files) == len(latest)


def test_merge_into_silver_reads_small_splits(spark, lake_odd, scratch_dir, monkeypatch):
    seen = []

    def recorded(*args):
        seen.append(int(spark.conf.get(SPLIT_BYTES)))
        return new_silver_rows(*args)

    new_silver_rows = plans.new_silver_rows
    monkeypatch.setattr(plans, "new_silver_rows", recorded)
    before = spark.conf.get(SPLIT_BYTES)
    bronze = read_table(spark, lake_odd, "bronze_records")
    plans.run_bronze_to_silver(bronze, f"{scratch_dir}/silver")
    plans.merge_into_silver(spark, bronze, f"{scratch_dir}/silver")
    assert seen == [SMALL_SPLIT] and spark.conf.get(SPLIT_BYTES) == before


def test_bronze_lines_round_trip_keeps_every_record(spark, lake_small):
    back = ingest.bronze_lines_roundtrip(spark, lake_small)
    rows = ingest.forecast_to_bronze(spark, lake_small)
    got = _multiset(back.select(F.col("metadata.city_name").alias("c"),
                                F.col("metadata.forecast_timestamp").alias("f"),
                                F.col("payload.dt").alias("d"), F.col("city.id").alias("i")))
    want = _multiset(rows.select(
        F.col("city_name").alias("c"),
        F.date_format("forecast_timestamp", "yyyy-MM-dd'T'HH:mm:ss+00:00").alias("f"),
        F.unix_seconds("forecast_timestamp").alias("d"), F.col("city_id").alias("i")))
    assert got == want
    assert back.filter(F.col("hour").isNull()).count() == 0
