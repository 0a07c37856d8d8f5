"""Silver jobs over a lake folder: flatten, validate, de-duplicate, write and repair.

Each function takes the session and the lake folder and returns a DataFrame. Jobs that
write put their output in a fresh folder under the shared checkpoint root and return
what they wrote, read back from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import silver as ops
from meteolake.schemas import (
    PARTITION_COLUMNS,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_TABLE_COLUMNS,
)
from meteolake.session import ensure_utc, join_path, work_dir
from meteolake.sinks.silver import (
    APPEND,
    OVERWRITE_PARTITIONS,
    empty_partitions,
    partition_values,
    read_partitions,
    read_silver,
    read_silver_if_any,
    write_silver,
)
from meteolake.sources.tables import read_table
from meteolake.staging import small_splits, staged


def _bronze(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "bronze_records")


def silver_flatten(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every Bronze record as the 29 analytical Silver columns."""
    ensure_utc(spark)
    return ops.flatten(_bronze(spark, lake_dir))


def silver_quality_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flattened Bronze rows that pass the Silver rules."""
    ensure_utc(spark)
    return ops.quality_filter(ops.flatten(_bronze(spark, lake_dir)))


def bronze_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze records that fail validation, with their broken rules.

    The rejected rows are written to their own Parquet table beside (never into) Silver
    and returned as read back.
    """
    ensure_utc(spark)
    flat = ops.flatten(_bronze(spark, lake_dir), keep=["file_path", "file_written_at"])
    rejected = ops.quarantine(flat).select(
        "file_path", "file_written_at", "city_name", "ingestion_timestamp",
        "forecast_timestamp", "temp_celsius", "humidity_percent", "reasons")
    out = join_path(work_dir(spark, "quarantine"), "bronze_quarantine")
    rejected.write.mode("append").option("compression", "snappy").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def silver_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One Silver row per city and grid hour of the existing Silver table."""
    ensure_utc(spark)
    silver = read_table(spark, lake_dir, "silver_forecasts").select(*SILVER_TABLE_COLUMNS)
    return ops.dedup_by_key(silver)


def run_bronze_to_silver(bronze: DataFrame, silver_dir: str, mode: str = APPEND) -> int:
    """Flatten, validate and de-duplicate Bronze into Silver; return rows written.

    Nothing is written when no row is valid. The emptiness test stops at the first valid
    row; the count comes from the write itself, so Bronze is read once more in all.
    """
    valid = ops.quality_filter(ops.flatten(bronze))
    if valid.isEmpty():
        return 0
    with small_splits(bronze.sparkSession):
        return write_silver(ops.bronze_to_silver(bronze), silver_dir, mode)


def bronze_to_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All Bronze records into a fresh Silver folder; returns the table read back."""
    ensure_utc(spark)
    out = join_path(work_dir(spark, "silver"), "silver")
    run_bronze_to_silver(_bronze(spark, lake_dir), out)
    return read_silver_if_any(spark, out)


def silver_valid_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows bronze_to_silver would write, Bronze rows, and whether Bronze is empty.

    One pass over Bronze: the valid keys are counted with a distinct aggregation in the
    same job that counts the input.
    """
    ensure_utc(spark)
    flat = ops.flatten(_bronze(spark, lake_dir))
    valid_key = F.when(ops.valid_rule(), F.struct(*[F.col(c) for c in SILVER_KEY]))
    return flat.agg(
        F.count_distinct(valid_key).alias("valid_rows"),
        F.count(F.lit(1)).alias("input_rows"),
    ).withColumn("input_empty", F.col("input_rows") == 0)


def silver_sink(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the Silver table to a fresh folder and count rows per partition read back."""
    ensure_utc(spark)
    silver = read_table(spark, lake_dir, "silver_forecasts").select(*SILVER_TABLE_COLUMNS)
    out = join_path(work_dir(spark, "silver-sink"), "silver")
    write_silver(silver, out, APPEND)
    return (read_silver(spark, out).groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows")))


def repair_duplicates(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Rewrite only the Silver partitions that hold exact repeated rows, one copy each.

    Returns the partitions that were rewritten. The repaired rows are checkpointed into
    the shared folder before the overwrite, so the job never reads the files it replaces.
    """
    silver = read_silver(spark, silver_dir)
    counts = (silver.groupBy(*SILVER_TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    dirty = (counts.groupBy(*PARTITION_COLUMNS)
             .agg(F.max("_n").alias("_max")).filter(F.col("_max") > 1)
             .select(*PARTITION_COLUMNS)).checkpoint(eager=True)
    repaired = (read_partitions(spark, silver_dir, dirty).dropDuplicates()
                .select(*SILVER_TABLE_COLUMNS)).checkpoint(eager=True)
    if not repaired.isEmpty():
        write_silver(repaired, silver_dir, OVERWRITE_PARTITIONS)
    return dirty


def silver_repair_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copy Silver to a fresh folder, repair the repeated rows there, and read it back."""
    ensure_utc(spark)
    out = join_path(work_dir(spark, "silver-repair"), "silver")
    write_silver(read_table(spark, lake_dir, "silver_forecasts"), out, APPEND)
    repair_duplicates(spark, out)
    return read_silver(spark, out)


def new_silver_rows(bronze: DataFrame) -> DataFrame:
    """Valid Bronze rows, one per key: the latest written file wins."""
    flat = ops.quality_filter(ops.flatten(bronze, keep=["file_written_at"]))
    return ops.with_partition_columns(ops.latest_written_by_key(flat)).select(
        *SILVER_TABLE_COLUMNS)


def merge_into_silver(spark: SparkSession, bronze: DataFrame, silver_dir: str) -> int:
    """Upsert Bronze into a Silver folder: newest Bronze write wins per city and hour.

    Only the partitions that receive new rows, or hold an old row of a replaced key, are
    read and rewritten. Inside them,
    existing rows of a key that has a new row are dropped, the other existing rows stay
    (exact repeats once), and the new rows are added. Running it twice with the same
    input changes nothing.
    """
    with small_splits(spark):
        return _merge(spark, staged(new_silver_rows(bronze), "new-silver"), silver_dir)


def _merge(spark: SparkSession, new: DataFrame, silver_dir: str) -> int:
    if new.isEmpty():
        return 0
    # Partitions to rewrite: those receiving new rows, plus any that hold an old row of a
    # replaced key under partition strings that disagree with its grid hour. Finding the
    # latter reads only the key and partition columns of Silver.
    keys = read_silver(spark, silver_dir).select(*SILVER_KEY, *PARTITION_COLUMNS)
    stale = keys.join(new.select(*SILVER_KEY),
                      [keys[c].eqNullSafe(new[c]) for c in SILVER_KEY], "left_semi")
    touched = (new.select(*PARTITION_COLUMNS).unionByName(stale.select(*PARTITION_COLUMNS))
               .distinct().checkpoint(eager=True))
    in_touched = read_partitions(spark, silver_dir, touched)
    kept = in_touched.join(
        new.select(*SILVER_KEY),
        [in_touched[c].eqNullSafe(new[c]) for c in SILVER_KEY], "left_anti").dropDuplicates()
    merged = staged(kept.unionByName(new), "merged-silver")
    # A partition whose every row was replaced by a row of another hour gets no rows
    # back, and dynamic overwrite would leave it as it was: clear it explicitly.
    emptied = touched.join(merged.select(*PARTITION_COLUMNS),
                           [touched[c].eqNullSafe(merged[c]) for c in PARTITION_COLUMNS],
                           "left_anti").checkpoint(eager=True)
    partition_values(emptied)  # raises before anything is written
    written = write_silver(merged, silver_dir, OVERWRITE_PARTITIONS)
    empty_partitions(spark, silver_dir, emptied)
    return written


def silver_upsert_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge Bronze into a copy of Silver and return the merged table."""
    ensure_utc(spark)
    out = join_path(work_dir(spark, "silver-merge"), "silver")
    existing = read_table(spark, lake_dir, "silver_forecasts").select(*SILVER_TABLE_COLUMNS)
    with small_splits(spark):
        write_silver(existing.dropDuplicates(), out, APPEND)
    merge_into_silver(spark, _bronze(spark, lake_dir), out)
    return read_silver(spark, out)


__all__ = [
    "SILVER_COLUMNS",
    "bronze_quarantine",
    "bronze_to_silver",
    "merge_into_silver",
    "repair_duplicates",
    "run_bronze_to_silver",
    "silver_dedup",
    "silver_flatten",
    "silver_quality_filter",
    "silver_repair_duplicates",
    "silver_sink",
    "silver_upsert_merge",
    "silver_valid_count",
]
