"""Intermediate tables written to disk, and reads in small portions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = 8 << 20


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session option for the jobs that run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def small_splits(spark: SparkSession):
    """Give each task at most 8 MB of a file while the block runs.

    Weather records take about 35 times more memory than Parquet needs for them on disk, so a task
    that sorts a split of the usual 128 MB needs several GB.
    """
    return setting(spark, SPLIT_BYTES, str(SMALL_SPLIT))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    This cuts lineage and survives lost executors. What the write shuffled is removed from the
    executors' disks as soon as it ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
