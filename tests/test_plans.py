"""Plan shapes: no cartesian products, no Python after the fetch, pruned scans."""

from __future__ import annotations

from meteolake.plans import analysis, gold, ingest
from meteolake.plans import silver as silver_plans
from meteolake.operators import silver as ops
from meteolake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
                "FlatMapGroupsInPandas")
NESTED_LOOPS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_join_has_no_pairs_and_no_python(spark, lake_small):
    plan = _plan(ingest.nearest_forecast_join(spark, lake_small))
    assert not any(n in plan for n in NESTED_LOOPS + PYTHON_NODES)


def test_city_hour_grid_is_a_generator_not_a_cross_join(spark, lake_small):
    plan = _plan(ingest.city_hour_grid(spark, lake_small))
    assert "Generate" in plan and not any(n in plan for n in NESTED_LOOPS)


def test_bronze_to_silver_runs_without_python(spark, lake_small):
    plan = _plan(ops.bronze_to_silver(read_table(spark, lake_small, "bronze_records")))
    assert not any(n in plan for n in PYTHON_NODES)


def test_daily_statistics_shuffle_once(spark, lake_small):
    plan = _plan(gold.gold_daily_temperature(spark, lake_small))
    assert plan.count("Exchange") == 1


def test_scans_read_only_needed_columns(spark, lake_small):
    plan = _plan(analysis.late_bronze_files(spark, lake_small))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "payload" not in scan and "metadata" not in scan


def test_valid_count_reads_bronze_once(spark, lake_small):
    plan = _plan(silver_plans.silver_valid_count(spark, lake_small))
    assert plan.count("FileScan") == 1
