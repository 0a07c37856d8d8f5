"""Written intermediate tables, and filters of fixed size for large key sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.staging import staged

SLOTS = 1 << 17
TEXTS_PER_BATCH = "250"

__all__ = ["keep_possible", "small_batches", "staged"]


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python tasks in batches small enough for long ones.

    Spark's default of 10,000 rows suits numbers; of whole documents it fills memory in the
    executor and again in the Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def keep_possible(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``df`` whose ``column`` is no ``key`` of ``keys``; never drop a match.

    The keys set bits in a table of at most ``SLOTS`` words of 64 bits. That bound holds for
    any number of keys, so the table can always be broadcast; the more keys, the fewer rows
    it drops. A join on the keys must follow.
    """
    def slot(c):
        return F.pmod(F.xxhash64(c), F.lit(SLOTS)).cast("int")

    def bit(c):
        return F.pmod(F.xxhash64(c, F.lit(1)), F.lit(64)).cast("int")

    one = F.lit(1).cast("long")
    bits = (keys.select(slot(key).alias("_slot"), bit(key).alias("_bit"))
            .groupBy("_slot").agg(F.bit_or(F.call_function("shiftleft", one, F.col("_bit"))).alias("_bits")))
    return (df.withColumn("_slot", slot(column)).join(F.broadcast(bits), "_slot")
            .where(F.call_function("getbit", F.col("_bits"), bit(column)) == 1)
            .drop("_slot", "_bits"))
