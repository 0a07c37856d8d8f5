"""Edge cases of single operators on small inputs built here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.functions import times
from meteolake.operators import citylists, responses, silver, timegrid
from meteolake.schemas import BRONZE_TABLE_SCHEMA

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def epoch(*args) -> int:
    return int(ts(*args).timestamp())


# City lists -------------------------------------------------------------------------

def test_city_list_cleaning_keeps_order_and_repeats(spark):
    lines = ["# c", "  Oslo\t", "", "  # d", "A # b", "Oslo", "Bergen\r", " Tromsø "]
    df = spark.createDataFrame(
        [("l.txt", i + 1, line) for i, line in enumerate(lines)],
        "list_name string, line_no long, line string")
    got = [(r.city_pos, r.city_name) for r in
           citylists.clean_city_lists(df).orderBy("city_pos").collect()]
    assert got == [(0, "Oslo"), (1, "A # b"), (2, "Oslo"), (3, "Bergen"), (4, "Tromsø")]
    s = citylists.summarize_city_lists(df).first()
    assert (s.lines, s.blank_lines, s.comment_lines, s.usable_lines, s.distinct_names) == \
        (8, 1, 2, 5, 4)


def test_city_list_files_read_line_by_line(spark, scratch_dir):
    path = f"{scratch_dir}/coastal.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Oslo\r\n# x\n\nBergen\n")
    lines = citylists.read_city_list_files(spark, path)
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, "Oslo\r"), (2, "# x"), (3, ""), (4, "Bergen")]


# Dates and grids --------------------------------------------------------------------

@pytest.mark.parametrize("start,end,hours", [
    ("01-01-2024", "01-01-2024", 24),
    ("28-2-2024", "1-3-2024", 72),
    ("31-02-2024", "01-03-2024", 0),
    ("2024-02-01", "01-03-2024", 0),
    ("01-02-24", "01-03-2024", 0),
    ("02-01-2024", "01-01-2024", 0),
])
def test_date_range_and_hour_spine(spark, start, end, hours):
    req = spark.createDataFrame([(1, "forecast", start, end)],
                                "request_id long, endpoint string, start_date string, end_date string")
    bounds = timegrid.date_range_bounds(req)
    b = bounds.first()
    assert b.valid == (hours > 0)
    spine = timegrid.hour_spine(bounds)
    assert spine.count() == hours
    if hours:
        first = spine.agg(F.min("hour_ts")).first()[0]
        assert first.replace(tzinfo=None) == b.start_ts.replace(tzinfo=None)


def _nearest(spark, items, first_hour, last_hour):
    df = spark.createDataFrame([(1, "c", p, d) for p, d in items],
                               "request_id long, city_name string, item_pos long, dt long")
    ranges = spark.createDataFrame([(1, first_hour, last_hour)],
                                   "request_id long, first_hour long, last_hour long")
    out = timegrid.nearest_item_hours(df, ranges, ["request_id", "city_name"])
    return {int(r.hour_ts.replace(tzinfo=UTC).timestamp()) // 3600: r.item_pos
            for r in out.collect()}, out.count()


def _brute(items, first_hour, last_hour):
    best = {}
    for k in range(first_hour, last_hour + 1):
        h = k * 3600
        best[k] = min(items, key=lambda it: (abs(it[1] - h), it[0]))[0]
    return best


def test_nearest_join_edges(spark):
    day = epoch(2024, 1, 1) // 3600
    three = [(0, epoch(2024, 1, 1, 3)), (1, epoch(2024, 1, 1, 6)), (2, epoch(2024, 1, 1, 9))]
    got, n = _nearest(spark, three, day, day + 23)
    assert n == 24
    assert [got[day + h] for h in range(24)] == [0] * 5 + [1] * 3 + [2] * 16
    ordered = [(0, epoch(2024, 1, 1, 0)), (1, epoch(2024, 1, 1, 2))]
    assert _nearest(spark, ordered, day, day + 2)[0][day + 1] == 0
    reversed_ = [(0, epoch(2024, 1, 1, 2)), (1, epoch(2024, 1, 1, 0))]
    assert _nearest(spark, reversed_, day, day + 2)[0][day + 1] == 0
    same = [(0, epoch(2024, 1, 1, 5)), (1, epoch(2024, 1, 1, 5))]
    assert set(_nearest(spark, same, day, day + 23)[0].values()) == {0}
    year_before = day - 365 * 24
    got, n = _nearest(spark, three, year_before, year_before + 23)
    assert n == 24 and set(got.values()) == {0}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-30, 60), st.integers(0, 3599)), min_size=1, max_size=8))
def test_nearest_join_equals_brute_force(spark, raw):
    base = epoch(2024, 1, 1)
    items = [(pos, base + h * 1800 + s % 7) for pos, (h, s) in enumerate(raw)]
    first, last = base // 3600 - 5, base // 3600 + 40
    got, n = _nearest(spark, items, first, last)
    assert n == last - first + 1
    assert got == _brute(items, first, last)


# Responses --------------------------------------------------------------------------

RESPONSE_COLS = ("response_id long, request_id long, city_pos long, city_name string, "
                 "fetched_at timestamp, status int, body string, error string")


def _responses(spark, rows):
    now = ts(2026, 3, 1)
    return spark.createDataFrame(
        [(i, 1, pos, name, now, status, body, err) for i, (pos, name, status, body, err)
         in enumerate(rows)], RESPONSE_COLS)


def test_response_classes(spark):
    good = '{"list": [{"dt": 100, "main": {"temp": 1.5}}], "city": {"id": 7}}'
    rows = [
        (0, "a", 200, good, None),
        (1, "b", 404, '{"cod": "404"}', "HTTPError: 404 Client Error"),
        (2, "c", None, None, "ReadTimeout"),
        (3, "d", 200, "<html>502</html>", None),
        (4, "e", 200, '{"list": null}', None),
        (5, "f", 200, '{"list": [], "city": null}', None),
        (6, "g", 200, '{"list": [{"dt": 5}, {"dt": "x"}]}', None),
        (7, "h", 200, '{"list": [{"dt": ""}, {"dt": 0}, {}]}', None),
        (8, "i", 200, '[1, 2]', None),
    ]
    got = {r.city_name: r.failure for r in
           responses.classify_forecast_responses(_responses(spark, rows)).collect()}
    assert got == {"a": None, "b": "http", "c": "transport", "d": "not_json", "e": "bad_shape",
                   "f": "bad_shape", "g": "bad_shape", "h": None, "i": "not_json"}


def test_last_usable_response_keeps_first_position(spark):
    good = '{"list": [{"dt": 100}], "city": {}}'
    later = '{"list": [{"dt": 200}], "city": {}}'
    rows = [(0, "Oslo", 200, good, None), (2, "Oslo", 200, later, None),
            (4, "Oslo", 500, "oops", "HTTPError: 500 Server Error"),
            (5, "Bergen", 200, '{"list": [{"dt": 0}]}', None)]
    out = responses.last_usable_response(_responses(spark, rows)).collect()
    assert [(r.city_name, r.city_pos, r.response_id) for r in out] == [("Oslo", 0, 1)]


def test_items_keep_negative_and_drop_zero_or_null(spark):
    body = '{"list": [{"dt": -5}, {"dt": 0}, {"dt": null}, {}, {"dt": 7.9}], "city": {"id": 3}}'
    items = responses.usable_items(
        responses.explode_forecast_items(_responses(spark, [(0, "a", 200, body, None)])))
    got = sorted((r.item_pos, r.dt) for r in items.collect())
    assert got == [(0, -5), (4, 7)]


# Silver rules -----------------------------------------------------------------------

def _bronze_row(city="Oslo", ing="2024-01-01T01:00:00+02:00", fc="2024-01-01T00:00:00+00:00",
                temp=1.0, hum=50, weather=None, speed=1.0):
    return (
        "2024/01/01/00/f.json", ts(2024, 1, 1),
        ("1.0", city, ("OpenWeather", "forecast"), ing, fc),
        (7, "Oslo", "NO", (59.9, 10.7), 700000, 3600),
        (1704067200, (temp, temp, temp, temp, 1000, hum, 1000, 990, None),
         (speed, 180, None), (40,), 10000, 0.2, weather, None, None),
    )


@pytest.mark.parametrize("kwargs,valid", [
    (dict(temp=-100.0), True), (dict(temp=70.0), True), (dict(hum=0), True), (dict(hum=100), True),
    (dict(temp=-100.01), False), (dict(temp=70.01), False), (dict(temp=float("nan")), False),
    (dict(temp=None), False), (dict(hum=-1), False), (dict(hum=101), False), (dict(hum=None), False),
    (dict(city=None), False), (dict(fc=None), False), (dict(fc="not-a-time"), False),
    (dict(city=""), True), (dict(ing=None), True), (dict(speed=-3.0), True),
])
def test_quality_rules(spark, kwargs, valid):
    df = spark.createDataFrame([_bronze_row(**kwargs)], BRONZE_TABLE_SCHEMA)
    flat = silver.flatten(df)
    assert silver.quality_filter(flat).count() == (1 if valid else 0)
    assert silver.quarantine(flat).count() == (0 if valid else 1)


def test_offsets_and_partition_strings(spark):
    df = spark.createDataFrame([_bronze_row()], BRONZE_TABLE_SCHEMA)
    row = silver.bronze_to_silver(df).first()
    assert row.ingestion_timestamp.replace(tzinfo=None) == dt.datetime(2023, 12, 31, 23)
    assert (row.year, row.month, row.day, row.hour) == ("2023", "12", "31", "23")


def test_primary_condition_of_empty_or_null_weather(spark):
    rows = [_bronze_row(weather=[]), _bronze_row(weather=None, ing="2024-01-01T02:00:00Z"),
            _bronze_row(weather=[(1, "Snow", "light snow"), (2, "Mist", "mist")],
                        ing="2024-01-01T03:00:00Z")]
    out = silver.bronze_to_silver(spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA))
    got = sorted((r.weather_main or "", r.weather_description or "") for r in out.collect())
    assert got == [("", ""), ("", ""), ("Snow", "light snow")]


def test_invalid_row_never_displaces_valid_one(spark):
    rows = [_bronze_row(temp=9999.0), _bronze_row(temp=2.0)]
    out = silver.bronze_to_silver(spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)).collect()
    assert [r.temp_celsius for r in out] == [2.0]


def test_same_forecast_at_two_grid_hours_gives_two_rows(spark):
    rows = [_bronze_row(ing="2024-01-01T01:00:00Z"), _bronze_row(ing="2024-01-01T02:00:00Z")]
    assert silver.bronze_to_silver(spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)).count() == 2


def test_iso_text_forms(spark):
    texts = ["2024-01-01T01:00:00+02:00", "2024-01-01 01:00:00", "2024-01-01T01:00:00Z",
             "2024-02-31T00:00:00Z", "2024-1-01T01:00:00Z", "2024-01-01",
             "2024-01-01T01:00:00+0200", "2024-01-01 at 01:00:00+00:00", "2024-01-01T01:00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(times.iso_to_timestamp("t").alias("ts")).collect()]
    naive = [g.replace(tzinfo=None) if g else None for g in got]
    assert naive == [dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1, 1),
                     dt.datetime(2024, 1, 1, 1), None, None, None, None, None,
                     dt.datetime(2024, 1, 1, 1, 0, 0, 500000)]


def test_iso_rendering_and_paths(spark):
    df = spark.createDataFrame([(1704078000,)], "s long").select(
        times.epoch_to_timestamp("s").alias("t"))
    r = df.select(times.timestamp_to_iso("t").alias("iso"),
                  times.bronze_partition_path("t").alias("p")).first()
    assert r.iso == "2024-01-01T03:00:00+00:00"
    assert r.p == "2024/01/01/03/weather_data_20240101_030000.json"


def test_list_positions_cross_blocks(spark):
    names = [("l.txt", i + 1, f"n{i}" if i % 3 else "") for i in range(50)]
    df = spark.createDataFrame(names, "list_name string, line_no long, line string")
    small = [(r.city_pos, r.city_name) for r in
             citylists.clean_city_lists(df, block_lines=7).orderBy("city_pos").collect()]
    whole = [(r.city_pos, r.city_name) for r in
             citylists.clean_city_lists(df).orderBy("city_pos").collect()]
    assert small == whole == [(k, f"n{i}") for k, i in
                              enumerate(i for i in range(50) if i % 3)]


def test_line_stripping_matches_python_strip(spark):
    # Made-up lines exercising every kind of edge white space.
    raw = [" Oslo ", "\x1cBergen\x1f", "\u0085Molde　", "﻿Skien", "\t\r\n"]
    df = spark.createDataFrame([(r,) for r in raw], "line string")
    from meteolake.functions.text import clean_line
    got = [r.c for r in df.select(clean_line("line").alias("c")).collect()]
    assert got == [r.strip() for r in raw]
