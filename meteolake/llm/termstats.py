"""Document frequencies of hashed terms, counted over a whole table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_frequencies(texts: Column, docs: DataFrame, terms: Callable, buckets: int) -> np.ndarray:
    """In how many texts each of ``buckets`` hashed terms occurs; the last entry counts the texts.

    ``terms(column)`` yields arrays of ``text * buckets + term``, any number of texts at a time.
    Every task adds up its own texts first, so at most one row per task and term is shuffled,
    and ``buckets`` numbers reach the driver.
    """
    def count(batches):
        seen = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            seen[buckets] += len(batch)
            for found in terms(batch.column(0)):
                seen[:buckets] += np.bincount(np.unique(found) % buckets, minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.record_batch([used, seen[used]], ["term", "n"])

    rows = (docs.select(texts.alias("text")).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets + 1, np.int64)
    for r in rows:
        out[r["term"]] = r["n"]
    return out
