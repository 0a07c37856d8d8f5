"""Ingestion queries match their reference SQL on the small lake and the odd lake."""

from __future__ import annotations

import pytest

from meteolake.operators import citylists as C
from meteolake.operators import responses as R
from meteolake.operators import timegrid as T
from meteolake.plans import ingest
from tests.oracle import assert_same

CASES = [
    (ingest.city_list_scan, C.SUMMARY_SQL),
    (ingest.city_list_clean, C.CLEAN_SQL),
    (ingest.date_range_bounds, T.DATE_RANGE_BOUNDS_SQL),
    (ingest.hour_spine, T.HOUR_SPINE_SQL),
    (ingest.response_filter, R.CLASSIFY_SQL),
    (ingest.forecast_explode, R.EXPLODE_SQL),
    (ingest.forecast_item_filter, R.ITEM_FILTER_SQL),
    (ingest.epoch_to_timestamp, R.EPOCH_TO_TIMESTAMP_SQL),
    (ingest.timestamp_to_iso, R.TIMESTAMP_TO_ISO_SQL),
    (ingest.city_last_response, R.LAST_RESPONSE_SQL),
    (ingest.city_hour_grid, ingest.CITY_HOUR_GRID_SQL),
    (ingest.nearest_forecast_join, ingest.NEAREST_FORECAST_JOIN_SQL),
    (ingest.forecast_to_bronze, ingest.FORECAST_TO_BRONZE_SQL),
    (ingest.request_failure_report, R.FAILURE_REPORT_SQL),
    (ingest.request_coverage, ingest.REQUEST_COVERAGE_SQL),
    (ingest.current_to_bronze, R.KEPT_CURRENT_SQL),
    (ingest.current_snapshot_map, R.SNAPSHOT_MAP_SQL),
    (ingest.current_observations, R.OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, lake_small, lake_odd, query, sql):
    for lake in (lake_small, lake_odd):
        assert_same(query(spark, lake), lake, sql)
