"""The lake refresh, city lists to Bronze, monitoring jobs, file writing and fetching."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import http.client
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from meteolake.operators import changes
from meteolake.operators.citylists import read_city_list_files
from meteolake.plans import citylists, refresh
from meteolake.schemas import BRONZE_TABLE_SCHEMA, RESPONSE_SCHEMA
from meteolake.sinks.files import write_documents
from meteolake.sources import weather_api
from meteolake.sources.tables import read_table
REQUESTS = "request_id long, requested_at timestamp, endpoint string, list_name string, start_date string, end_date string"
START = dt.datetime(2026, 3, 1)


def run(i, hour, first, last, endpoint="forecast", name="a.txt"):
    return i, START + dt.timedelta(hours=hour), endpoint, name, first, last


def forecast(i, request, city, temp, humidity=50, pos=0):
    """A made-up answer with one item at the start of March 2."""
    item = {"dt": 1772409600, "main": {"temp": temp, "humidity": humidity}, "new_field": {"é": [1.5]}}
    body = json.dumps({"list": [item], "city": {"id": 7, "unknown": True}}, ensure_ascii=False)
    return i, request, pos, city, START + dt.timedelta(hours=request), 200, body, None


@pytest.fixture(scope="module")
def runs(spark):
    """Run 3 takes March 2 over from run 1 and has nothing valid there; run 4 is late, older than run 3."""
    requests = spark.createDataFrame([
        run(1, 1, "1-3-2026", "2-3-2026"), run(2, 2, "31-2-2026", "2-3-2026"), run(3, 5, "2-3-2026", "2-3-2026"),
        run(4, 3, "2-3-2026", "3-3-2026"), run(5, 6, "1-3-2026", "3-3-2026")], REQUESTS)
    answers = spark.createDataFrame([
        forecast(1, 1, "Aville", 4.5, 55.5), forecast(2, 1, "Btown", 6, pos=1), forecast(3, 3, "Aville", 400),
        forecast(4, 4, "Btown", 8), (5, 5, 0, "Aville", START, 500, "down", None)], RESPONSE_SCHEMA)
    return requests, answers


def gold_rows(spark, root):
    return sorted((r["city_name"], r["day"].day, r["hours"], r["temp_mean"], r["humidity_mean"])
                  for r in refresh.read_lake_gold(spark, root).collect())


def changed_at(root, layer):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/{layer}/**/part-*", recursive=True)}


def test_refresh_touches_only_what_new_runs_cover(spark, runs, scratch_dir):
    requests, answers = runs
    root = os.path.join(scratch_dir, "lake")
    assert refresh.refresh_lake(requests.where("request_id < 3"), answers, root) == 1
    first = [("Aville", 1, 24, 4.5, 55.5), ("Aville", 2, 24, 4.5, 55.5), ("Btown", 1, 24, 6.0, 50.0),
             ("Btown", 2, 24, 6.0, 50.0)]
    assert gold_rows(spark, root) == first
    before = {layer: changed_at(root, layer) for layer in ("bronze", "silver", "gold")}

    # Run 3 has no valid record, so the day it replaces is cleared; day 1 keeps its files.
    assert refresh.refresh_lake(requests.where("request_id <= 3"), answers, root) == 1
    assert gold_rows(spark, root) == [first[0], first[2]]
    assert refresh.read_lake_silver(spark, root).where("day = '02'").count() == 0
    for layer, files in before.items():
        kept = {f: t for f, t in files.items() if "day=01" in f or "day=2026-03-01" in f}
        assert kept and kept.items() <= changed_at(root, layer).items()

    # Run 4 was requested before run 3 and gets only the day that run 3 left; run 5 kept no city.
    assert refresh.refresh_lake(requests, answers, root) == 2
    assert gold_rows(spark, root) == [first[0], first[2], ("Btown", 3, 24, 8.0, 50.0)]
    after = {layer: changed_at(root, layer) for layer in before}
    assert refresh.refresh_lake(requests, answers, root) == 0
    assert after == {layer: changed_at(root, layer) for layer in before}

    whole = os.path.join(scratch_dir, "whole")
    refresh.refresh_lake(requests, answers, whole)
    assert gold_rows(spark, whole) == gold_rows(spark, root)
    raw = spark.read.text(f"{root}/bronze").where("value like '%Btown%'").first()["value"]
    assert '"new_field":{"é":[1.5]}' in raw and '"unknown":true' in raw


def test_city_lists_to_bronze(spark, runs, scratch_dir):
    """Later runs replace files, names end at any line end, and what is left out is reported."""
    requests, answers = runs
    requests = requests.union(spark.createDataFrame(
        [run(6, 7, None, None, "weather", "b/c.txt"), run(7, 8, None, None, "weather", "b/c.txt")], REQUESTS))
    current = spark.createDataFrame([
        (1, 6, 0, "Aville", START, 200, '{"main": {"temp": 3}, "x": "ü"}', None),
        (2, 7, 0, "Aville", START, 200, '{"main": {"temp": 5}, "x": "ü"}', None),
        (3, 7, 1, "Ctown", START, None, None, "Timeout: https://x?appid=made-up-key")], RESPONSE_SCHEMA)
    lists = os.path.join(scratch_dir, "lists")
    os.makedirs(os.path.join(lists, "b"))
    for name, text in (("a.txt", "# all\rAville\r\n\n  Btown \nDville"), ("b/c.txt", "Aville\nCtown\n")):
        with open(os.path.join(lists, name), "w", newline="") as out:
            out.write(text)
    read = read_city_list_files(spark, lists, relative=True).where("list_name = 'a.txt'").orderBy("line_no").collect()
    assert [r["line"] for r in read] == ["# all", "Aville\r", "", "  Btown ", "Dville"]

    root = os.path.join(scratch_dir, "out")
    found = citylists.run_city_lists(requests, lists, citylists.replayed(answers, current), root).collect()
    owners = {(r["endpoint"], r["path"][:10], r["city_name"], r["request_id"], r["temp_celsius"]) for r in found}
    assert owners == {("forecast", "2026/03/01", "Aville", 1, 4.5), ("forecast", "2026/03/01", "Btown", 1, 6.0),
                      ("forecast", "2026/03/02", "Aville", 3, 400.0), ("forecast", "2026/03/03", "Btown", 4, 8.0),
                      ("weather", "2026/03/01", "Aville", 7, 5.0)}
    files = {os.path.relpath(f, root) for f in glob.glob(f"{root}/*/2026/**/*.json", recursive=True)}
    assert files == {f"{r['endpoint']}/{r['path']}" for r in found} and len(files) == 73
    with open(f"{root}/weather/2026/03/01/00/weather_data_20260301_000000.json") as snapshot:
        assert json.load(snapshot) == {"Aville": {"main": {"temp": 5}, "x": "ü"}}
    reports = {name: spark.read.parquet(f"{root}/reports/{name}").collect()
               for name in ("rejected_requests", "failed_responses", "failed_weather_responses")}
    assert [r["request_id"] for r in reports["rejected_requests"]] == [2]
    assert {(r["request_id"], r["error_class"]) for r in reports["failed_weather_responses"]} == {
        (6, "NotFetched"), (7, "Timeout")}
    assert "made-up-key" not in str(reports) + str(found)


def test_failed_write_leaves_old_files(spark, scratch_dir):
    docs = spark.createDataFrame([(1, f"d/{i}.json", 1, f"old {i}") for i in range(4)] + [(0, "d/0.json", 1, "older")],
                                 "request_id long, path string, records long, document string")
    assert write_documents(docs, scratch_dir, ["request_id"]).count() == 5

    def contents():
        return sorted(open(f).read() for f in glob.glob(f"{scratch_dir}/d/*"))
    assert contents() == ["old 0", "old 1", "old 2", "old 3"]
    broken = docs.withColumn("document", F.when(F.col("path") == "d/3.json", F.raise_error(F.lit("lost")))
                             .otherwise(F.lit("new")))
    with pytest.raises(Exception, match="lost"):
        write_documents(broken, scratch_dir, ["request_id"])
    assert contents() == ["old 0", "old 1", "old 2", "old 3"]
    assert os.listdir(scratch_dir) == ["d"]


def test_fetch_spreads_names_and_keeps_errors(spark):
    def answer(url, params, timeout):
        """Made-up answers: a missing city, a broken server and a timeout."""
        if params["q"] == "late":
            raise TimeoutError(f"{url}?appid={params['appid']}")
        return {"gone": 404, "down": 503}.get(params["q"], 200), "{}"

    names = spark.createDataFrame([(1, i, n) for i, n in enumerate(["fine", "gone", "down", "late"] * 10)],
                                  "request_id long, city_pos long, city_name string").coalesce(1)
    fetched = weather_api.fetch_forecasts(names, "made-up-key", transport=answer)
    assert fetched.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
    rows = fetched.collect()
    assert {(r["city_name"], r["status"], r["error"]) for r in rows} == {
        ("fine", 200, None), ("gone", 404, "HTTPError: 404 Client Error"), ("down", 503, "HTTPError: 503 Server Error"),
        ("late", None, "TimeoutError")}
    assert "made-up-key" not in str(rows)


def test_session_keeps_its_connection(monkeypatch):
    opened = []

    class Connection:
        """Stands in for a network connection; the third request finds it closed."""

        def __init__(self, host, timeout):
            opened.append(host)
            self.used = 0

        def request(self, method, target):
            self.used += 1
            if self.used == 3:
                raise http.client.RemoteDisconnected("closed")

        def getresponse(self):
            return type("Answer", (), {"status": 404, "read": lambda self: "é".encode()})()

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", Connection)
    session = weather_api.HttpSession()
    assert [session("https://api/x", {"q": "Aville"}, 1) for _ in range(4)] == [(404, "é")] * 4
    assert opened == ["api", "api"]


def test_change_feed_shuffles_rows_by_path(spark, lake_small):
    feed = changes.change_feed(read_table(spark, lake_small, "bronze_records"))
    plan = feed._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not any("city_name" in k or "row#" in k for k in keys)


def test_change_feed_reads_records_once_and_joins_nothing(spark, lake_small):
    feed = changes.change_feed(read_table(spark, lake_small, "bronze_records"))
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*payload", plan)) == 1
    assert "Join" not in plan


def test_change_feed_of_repeated_invalid_and_unplaced_rows(spark):
    """Made-up records: repeats change nothing, a file without valid rows removes all, null lineage counts nowhere."""
    def record(path, hour, city, temp=1.0):
        written = None if hour is None else START + dt.timedelta(hours=hour)
        metadata = {"city_name": city, "forecast_timestamp": "2026-03-01T00:00:00Z"}
        return path, written, metadata, None, {"main": {"temp": temp, "humidity": 50}}

    records = [record("p", None, "A"), record("p", 0, "A"), record("p", 0, "A"), record("p", 0, "B"),
               record("p", 1, "A"), record("p", 1, "B", 2.0), record("p", 2, None), record("p", 3, "B", 2.0),
               record("p", 3, "B", 3.0), record("p", 4, "B", 3.0), record("p", 4, "B", 2.0), record(None, 5, "A")]
    feed = changes.change_feed(spark.createDataFrame(records, BRONZE_TABLE_SCHEMA))
    hour = {None: None} | {START + dt.timedelta(hours=h): h for h in range(5)}
    assert {(r[0], hour[r[1]], r[2], r[3], hour[r[4]]) for r in feed.collect()} == {
        ("p", 0, "A", "added", None), ("p", 0, "B", "added", None), ("p", 1, "B", "changed", 0),
        ("p", 2, "A", "removed", 1), ("p", 2, "B", "removed", 1), ("p", 3, "B", "added", 2)}
