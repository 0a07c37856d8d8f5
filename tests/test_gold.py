"""Gold statistics match their reference SQL on the small lake and the odd lake."""

from __future__ import annotations

import pytest

from meteolake.operators import gold as G
from meteolake.plans import gold as plans
from tests.oracle import assert_same

CASES = [
    (plans.gold_daily_temperature, G.DAILY_TEMPERATURE_SQL),
    (plans.gold_city_ranking, G.CITY_RANKING_SQL),
    (plans.gold_wind_cloud, G.WIND_CLOUD_SQL),
    (plans.gold_precipitation, G.PRECIPITATION_SQL),
    (plans.gold_regional_climate, G.REGIONAL_CLIMATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, lake_small, lake_odd, query, sql):
    for lake in (lake_small, lake_odd):
        assert assert_same(query(spark, lake), lake, sql) > 0
