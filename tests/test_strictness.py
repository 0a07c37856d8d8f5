"""Malformed bodies, unreadable tables and missing shared folders; all input is made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meteolake.functions.times import iso_to_timestamp
from meteolake.operators import responses
from meteolake.plans.ingest import snapshot_documents
from meteolake.session import ensure_utc, is_local
from meteolake.sinks.files import qualified

GOOD = '{"list":[{"dt":1700000000}],"city":{"id":1}}'
RESPONSES = ("response_id long, request_id long, city_pos long, city_name string, fetched_at timestamp, "
             "status int, body string, error string")


def test_only_a_whole_json_object_is_usable(spark):
    ensure_utc(spark)
    bodies = {GOOD: None, GOOD + " <html>": "not_json", GOOD + GOOD: "not_json", GOOD + ',"end"': "not_json",
              '{"a":1,"a":2,"list":[{"dt":1700000000}]}': None, '{"list":[{"dt":17000000000000}]}': "bad_shape"}
    rows = [(i, 1, 0, "X", dt.datetime(2026, 3, 1), 200, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, RESPONSES)
    found = responses.classify_forecast_responses(df).orderBy("response_id").collect()
    assert [r["failure"] for r in found] == list(bodies.values())
    assert [r["response_id"] for r in responses.last_usable_response(df).collect()] == [4]  # ties: the higher id
    usable = df.where(responses.current_usable(df)).collect()
    assert [r["response_id"] for r in usable] == [0, 4, 5]


def test_timestamps_end_where_they_end(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00Z\n",)], "s string")
    assert df.select(iso_to_timestamp("s").alias("t")).first()["t"] is None


def test_snapshot_names_may_hold_any_character(spark):
    kept = spark.createDataFrame([(1, "a\u2028b", 0, dt.datetime(2026, 3, 1), "{}")],
                                 "request_id long, city_name string, city_pos long, snapshot_ts timestamp, body string")
    assert snapshot_documents(kept).first()["document"].endswith('b":{}}')


def test_paths_resolve_against_the_default_file_system():
    assert qualified("/lake/bronze", "file:///") == "/lake/bronze"
    assert qualified("/lake/bronze", "hdfs://name:8020/") == "hdfs://name:8020/lake/bronze"
    assert qualified("s3a://bucket/x", "file:///") == "s3://bucket/x"
    assert qualified("hdfs://other/x", "file:///") == "hdfs://other/x"
    assert is_local("local[4]") and is_local("local") and not is_local("local-cluster[2,1,1024]")
