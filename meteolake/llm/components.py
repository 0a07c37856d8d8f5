"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the ``(a, b)`` links with the smallest node it can reach.

    Returns ``(node, component)``, one row per node that is not its own label. Each round
    hangs every node's larger neighbours, then its smaller ones, onto the smallest; rounds
    end when the links form stars. Only a row count and a checksum reach the driver.
    """
    edges = _staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.where("b > a").join(low, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        edges = _staged(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(low.select("a", F.col("low").alias("b"))))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _staged(edges: DataFrame) -> DataFrame:
    return staged(edges.where("a > b").distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
