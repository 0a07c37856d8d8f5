"""Climate analytics and forecast-quality checks match their reference SQL."""

from __future__ import annotations

import re

import pytest

from meteolake.operators import climate as C
from meteolake.operators import verification as V
from meteolake.plans import analysis
from meteolake.schemas import BRONZE_TABLE_SCHEMA
from tests.oracle import assert_same, duckdb_rows
from tests.test_units import _bronze_row

CASES = [
    (analysis.rolling_temperature_7d, C.ROLLING_DAILY_MEAN_SQL),
    (analysis.cold_spell_streaks, C.COLD_SPELLS_SQL),
    (analysis.condition_frequency, C.CONDITION_FREQUENCY_SQL),
    (analysis.city_hour_completeness, C.HOUR_COMPLETENESS_SQL),
    (analysis.diurnal_profile_local, C.LOCAL_HOUR_PROFILE_SQL),
    (analysis.temperature_anomalies, C.TEMPERATURE_ANOMALIES_SQL),
    (analysis.top_windiest_hours, C.TOP_WINDIEST_SQL),
    (analysis.forecast_horizon_gaps, V.HORIZON_GAPS_SQL),
    (analysis.forecast_revision_drift, V.REVISION_DRIFT_SQL),
    (analysis.forecast_verification, V.VERIFICATION_SQL),
    (analysis.forecast_bias_model, V.BIAS_MODEL_SQL),
    (analysis.rain_probability_calibration, V.RAIN_CALIBRATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, lake_small, lake_odd, query, sql):
    for lake in (lake_small, lake_odd):
        assert_same(query(spark, lake), lake, sql, digits=7)


def test_approx_distinct_cities_within_five_percent(spark, lake_small):
    got = {r["day"]: r["cities"] for r in analysis.approx_distinct_cities_daily(spark, lake_small).collect()}
    _, exact = duckdb_rows(lake_small, """
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT city_name)
        FROM (SELECT metadata.city_name AS city_name,
                     TRY_CAST(metadata.ingestion_timestamp AS TIMESTAMPTZ) AS ts
              FROM bronze_records
              WHERE regexp_full_match(metadata.ingestion_timestamp,
                 '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?'))
        WHERE city_name IS NOT NULL AND ts IS NOT NULL GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, lake_small):
    out = analysis.approx_temperature_quantiles(spark, lake_small).collect()
    _, rows = duckdb_rows(lake_small, f"""
        SELECT c.region, CAST(timezone('UTC', s.ingestion_timestamp) AS DATE) AS day,
               list(s.temp_celsius ORDER BY s.temp_celsius) AS temps
        FROM (SELECT DISTINCT * FROM silver_forecasts WHERE ingestion_timestamp IS NOT NULL) s
        LEFT JOIN country_regions c ON s.country = c.country GROUP BY 1, 2""")
    exact = {(r[0], r[1]): r[2] for r in rows}
    assert len(out) == len(exact)
    for r in out:
        temps = exact[(r["region"], r["day"])]
        n = len(temps)
        assert r["rows"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(1 for t in temps if t < v)
            at_most = sum(1 for t in temps if t <= v)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def _shuffled_records(df):
    """Whether whole raw records are grouping keys of a step of the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("payload#" in keys for keys in re.findall(r"HashAggregate\(keys=\[([^\]]*)", plan))


def test_horizon_gaps_count_each_distinct_record_once(spark):
    # Made-up records: one comes twice, one differs from it only in its list of conditions.
    rows = [_bronze_row(), _bronze_row(), _bronze_row(weather=[(800, "Clear", "clear sky")])]
    bronze = spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)
    gaps = V.horizon_gaps(bronze)
    assert not _shuffled_records(gaps)
    assert V.forecast_rows(bronze, ["city_name"]).count() == 2


def test_horizon_gaps_shuffle_before_they_look_for_repeats(spark):
    bronze = spark.createDataFrame([_bronze_row()], BRONZE_TABLE_SCHEMA)
    plan = V.horizon_gaps(bronze)._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange"):]
    assert "Exchange" in plan and "Aggregate" not in reading
