"""Quality scores from the labelled texts nearest in a latent-semantic space.

Terms are runs of three characters by kind (letters, capitals, digits, each mark), which show
layout, noise and shouting in any language, and runs of repeated words. A singular value
decomposition of labelled texts gives the latent space. The labelled vectors, a bounded number,
go to every task, which compares whole blocks of texts with them and lets the nearest vote, each
by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import small_batches
from meteolake.llm.termstats import document_frequencies
from meteolake.llm.words import mix, text_chunks, word_hashes

BUCKETS = 1024
DIMENSIONS = 48
VOTERS = 25


def _kinds() -> np.ndarray:
    """The kind of each byte: marks stand for themselves, letters and digits for their group."""
    kind = np.arange(256, dtype=np.uint64)
    for first, last, name in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
        kind[ord(first):ord(last) + 1] = ord(name)
    kind[128:] = ord("a")  # letters beyond ASCII, mostly
    return kind


_KIND = _kinds()


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text * BUCKETS + term, how often) of each term, chunk by chunk.

    The last two terms count words and words equal to the one before.
    """
    for row, raw, offsets in text_chunks(column):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        kind = np.concatenate([_KIND[raw], np.full(2, 32, np.uint64)])
        run = mix(kind[:-2] << np.uint64(16) | kind[1:-1] << np.uint64(8) | kind[2:])
        counts = np.bincount(text * BUCKETS + (run % np.uint64(BUCKETS - 2)).astype(np.int64),
                             minlength=(len(offsets) - 1) * BUCKETS)
        words, first = word_hashes(raw, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        n = len(offsets) - 1
        counts[BUCKETS - 2::BUCKETS] = np.bincount(owner, minlength=n)
        counts[BUCKETS - 1::BUCKETS] = np.bincount(owner[1:][again], minlength=n)
        found = np.flatnonzero(counts)
        yield row * BUCKETS + found, counts[found]


def _weighted(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Unit term vectors of texts, square roots of frequencies times rarity."""
    out = np.zeros((len(column), BUCKETS), np.float32)
    for found, count in term_counts(column):
        text, term = np.divmod(found, BUCKETS)
        out[text, term] = np.sqrt(count) * idf[term]
    return _unit(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Term rarity, the axes of the latent space, and labelled vectors within it."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """How likely label 1 is for each text, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(column), 0.5)
        near = _unit(_weighted(column, self.idf) @ self.axes) @ self.vectors.T
        k = min(VOTERS, near.shape[1])
        voters = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, voters, axis=1), 1e-6).astype(np.float64) ** 8
        return (weight * self.labels[voters]).sum(axis=1) / weight.sum(axis=1)


def train(docs: DataFrame, labels: DataFrame, *, texts_per_label: int = 1500, label_column: str = "quality",
          id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Build the space and its labelled vectors.

    Term rarity is counted over all of ``docs``. The vectors come from about ``texts_per_label``
    texts of either label (0 and 1), chosen by a hash of id; other labels and null ones are left out.
    """
    small_batches(docs.sparkSession)
    seen = document_frequencies(F.col(text_column), docs, lambda c: (found for found, _ in term_counts(c)), BUCKETS)
    idf = np.log((seen[BUCKETS] + 1) / (seen[:BUCKETS] + 1)).astype(np.float32) + 0.1
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("label in (0, 1) and doc_id is not null").distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, texts_per_label / sizes.get(1, 1)).otherwise(
        texts_per_label / sizes.get(0, 1))
    chosen = known.where(draw < share)  # a bounded number of ids, hence the broadcast

    def weigh(batches):
        for batch in batches:
            vectors = _weighted(batch.column(2), idf).astype(np.float16)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([v.tobytes() for v in vectors])],
                                  ["doc_id", "label", "vector"])

    rows = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(weigh, "doc_id long, label int, vector binary").orderBy("doc_id", "vector").collect())
    if not rows:
        return QualityModel(idf, np.zeros((BUCKETS, 0)), np.zeros((0, 0)), np.zeros(0))
    terms = np.stack([np.frombuffer(r["vector"], np.float16) for r in rows]).astype(np.float32)
    _, axes = np.linalg.eigh(terms.T @ terms)
    axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return QualityModel(idf, axes, _unit(terms @ axes), np.array([r["label"] for r in rows], np.float64))


def quality(text: Column, model: QualityModel) -> Column:
    """Quality score of a text column, from 0 to 1.

    Null and empty texts have no terms, are equally far from all labelled texts, and so get the
    share of label 1 among some of them. Without labelled texts every score is 0.5.
    """
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        out = [model.score(pa.array(texts.iloc[i:i + 500], pa.large_string(), from_pandas=True))
               for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(text)
