"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order, and the queue starts over when it
is used up. A document's virtual finish time is the number of words its source has given once
the document is through, divided by the source's target. Sorted by that time, all sources
advance at the rate of their targets, and the mix is complete at time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
ROWS_PER_STRETCH = 50_000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes of each source: ``(source, source_size, target)``.

    ``sizes`` holds ``(source, source_size)``, one row per source. Sources by code point, null
    last, get the weights in turn. They share ``budget`` times all words by weight, but none
    gives more than ``most_repeats`` times its own; the others share what it leaves.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    weight = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("weight", F.get(weight, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * float(most_repeats))
            .withColumn("left", F.sum("source_size").over(everything) * float(budget)
                        - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("rate", F.col("left") / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("most") > F.col("rate") * F.col("weight"),
                                              F.col("rate"))).over(everything))  # the first such source's
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def fair_queue(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               source_column: str = "source", seed: int = 7, **targets) -> DataFrame:
    """How often and when each document enters the mix, in the order of the mix.

    One row per input row: ``doc_id, size, source_size, target, taken, finish``. ``taken`` counts
    words, repeats included; the document at which a source meets its target counts in part.
    ``finish`` is the virtual time at which the document first passes; above 1 it isn't taken.
    Documents without words (null ones too) take and give nothing. The shuffle follows a hash
    of id, so reruns agree. Running sums go over stretches of the shuffled order, so no source
    needs to fit one task.
    """
    sized = staged(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size"),
                               F.xxhash64(F.col(id_column), F.length(text_column), F.lit(seed)).alias("draw")),
                   "document-sizes")
    stretches = max(64, sized.count() // ROWS_PER_STRETCH)
    sized = sized.withColumn("stretch", F.floor(
        (F.col("draw").cast("double") / 2.0 ** 64 + 0.5) * stretches).cast("long"))
    parts = sized.groupBy("source", "stretch").agg(F.sum("size").alias("part"))
    wanted = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), **targets)
    order = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("part").over(order), F.lit(0)))
             .withColumnRenamed("source", "of").withColumnRenamed("stretch", "piece"))
    wanted = wanted.withColumnRenamed("source", "from")
    parts = parts.join(wanted, F.col("of").eqNullSafe(F.col("from"))).drop("from")
    within = Window.partitionBy("source", "stretch").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = (sized.join(parts, F.col("source").eqNullSafe(F.col("of"))
                         & (F.col("stretch") == F.col("piece")))
              .withColumn("passed", F.col("before") + F.sum("size").over(within)))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target")).cast("long") - whole * F.col("source_size")
    start = F.col("passed") - F.col("size")
    return (queued.select(
        "doc_id", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start)))
        .cast("long").alias("taken"),
        (F.col("passed") / F.greatest("target", F.lit(1.0))).alias("finish"))
        .orderBy("finish", "doc_id"))


def mixed_documents(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as many times as the queue takes it (rounded).

    Rows are told apart by a hash of id and text, so those without an id take part as well. Rows
    with equal id and text are taken alike, by the mean of what the queue takes of them. Documents
    without words are no part of the mix.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_column, text_column))
    times = (fair_queue(keyed, id_column="_key", text_column=text_column, **options).where("size > 0")
             .groupBy(F.col("doc_id").alias("_key"))
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0"))
    return (keyed.join(times, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))
