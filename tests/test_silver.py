"""Silver steps and lake inspections match their reference SQL; Silver keeps its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteolake.operators import inspect as I
from meteolake.operators import silver as S
from meteolake.plans import analysis, silver
from meteolake.schemas import SILVER_TABLE_COLUMNS
from tests.oracle import assert_same, duckdb_rows, norm

CASES = [
    (silver.silver_flatten, S.FLATTEN_SQL),
    (silver.silver_quality_filter, S.QUALITY_FILTER_SQL),
    (silver.silver_valid_count, S.VALID_COUNT_SQL),
    (silver.bronze_quarantine, S.QUARANTINE_SQL),
    (analysis.bronze_current_files, I.CURRENT_FILES_SQL),
    (analysis.late_bronze_files, I.LATE_FILES_SQL),
    (analysis.bronze_null_profile, I.NULL_PROFILE_SQL),
    (analysis.iso_to_timestamp, I.INSTANTS_SQL),
    (analysis.bronze_partition_path, I.PARTITION_PATH_SQL),
    (analysis.silver_partition_columns, I.PARTITION_STRINGS_SQL),
    (analysis.primary_condition_of_records, I.PRIMARY_CONDITION_SQL),
    (analysis.silver_partition_stats, I.SILVER_PARTITION_STATS_SQL),
    (analysis.unmapped_countries, I.UNMAPPED_COUNTRIES_SQL),
    (analysis.city_name_variants, I.CITY_NAME_VARIANTS_SQL),
    (analysis.name_collisions, I.NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, lake_small, lake_odd, query, sql):
    for lake in (lake_small, lake_odd):
        assert_same(query(spark, lake), lake, sql)


def _valid_rows(lake):
    cols, rows = duckdb_rows(lake, S.QUALITY_FILTER_SQL)
    return cols, rows


@pytest.mark.parametrize("query", [silver.bronze_to_silver, silver.silver_dedup],
                         ids=["bronze_to_silver", "silver_dedup"])
def test_one_row_per_key_drawn_from_input(spark, lake_small, lake_odd, query):
    """Output keys are exactly the input keys, and each row is a whole input row."""
    for lake in (lake_small, lake_odd):
        out = query(spark, lake)
        assert out.columns == SILVER_TABLE_COLUMNS
        got = [tuple(r) for r in out.collect()]
        if query is silver.bronze_to_silver:
            cols, src = _valid_rows(lake)
            src_rows = {tuple(norm(v) for v in r) for r in src}
            got_flat = [tuple(norm(v) for v in r[:29]) for r in got]
        else:
            cols, src = duckdb_rows(lake, "SELECT * FROM silver_forecasts")
            src_rows = {tuple(norm(v) for v in r) for r in src}
            got_flat = [tuple(norm(v) for v in r) for r in got]
        keys = [(r[0], r[3]) for r in got_flat]
        assert len(keys) == len(set(keys))
        assert set(keys) == {(r[0], r[3]) for r in src_rows}
        assert all(r in src_rows for r in got_flat)


def test_partition_strings_follow_grid_hour(spark, lake_small):
    out = silver.bronze_to_silver(spark, lake_small)
    bad = out.filter(
        F.col("ingestion_timestamp").isNotNull()
        & (F.col("year") != F.date_format("ingestion_timestamp", "yyyy")))
    assert bad.count() == 0
    nulls = out.filter(F.col("ingestion_timestamp").isNull())
    assert nulls.filter(F.col("hour").isNotNull()).count() == 0


def test_valid_plus_rejected_is_input(spark, lake_odd):
    valid = silver.silver_quality_filter(spark, lake_odd).count()
    rejected = silver.bronze_quarantine(spark, lake_odd).count()
    total = spark.read.parquet(f"{lake_odd}/bronze_records.parquet").count()
    assert valid + rejected == total


def _rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def test_repair_duplicates_keeps_one_copy_of_each_row(spark, lake_odd):
    out = silver.silver_repair_duplicates(spark, lake_odd).select(*SILVER_TABLE_COLUMNS)
    got = _rows(out)
    _, src = duckdb_rows(lake_odd, "SELECT DISTINCT * FROM silver_forecasts")
    assert len(got) == len(set(got))
    assert set(got) == {tuple(norm(v) for v in r) for r in src}


def test_upsert_merge_newest_bronze_wins(spark, lake_odd):
    out = silver.silver_upsert_merge(spark, lake_odd).select(*SILVER_TABLE_COLUMNS)
    got = _rows(out)
    _, latest = duckdb_rows(lake_odd, f"""
        WITH f AS (SELECT file_written_at, {S.FLAT_COLUMNS_SQL} FROM bronze_records),
        v AS (SELECT * FROM f WHERE {S.VALID_SQL})
        SELECT * EXCLUDE (file_written_at) FROM v
        QUALIFY file_written_at = max(file_written_at)
                OVER (PARTITION BY city_name, ingestion_timestamp)""")
    new_rows = {tuple(norm(v) for v in r) for r in latest}
    new_keys = {(r[0], r[3]) for r in new_rows}
    _, old = duckdb_rows(lake_odd, "SELECT DISTINCT * FROM silver_forecasts")
    old_kept = {tuple(norm(v) for v in r) for r in old}
    old_kept = {r for r in old_kept if (r[0], r[3]) not in new_keys}
    got_new = [r for r in got if (r[0], r[3]) in new_keys]
    got_old = [r for r in got if (r[0], r[3]) not in new_keys]
    assert len(got_old) == len(old_kept) and set(got_old) == old_kept
    assert len(got_new) == len(new_keys)
    assert all(r[:29] in new_rows for r in got_new)
