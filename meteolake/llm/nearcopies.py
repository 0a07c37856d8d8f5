"""Near-duplicate vectors, found with an inverted multi-index.

Both halves of the vectors have a codebook of their own; the pairs of codewords form a grid of
cells. A vector lies in the cell of its two nearest codewords and visits other cells in the order
of their distance, until nearly all vectors similar enough to it must have been met. Visitors and
residents of a cell are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components
from meteolake.llm.staging import staged
from meteolake.llm.vectors import matrix

SAMPLE_ROWS = 20_000
CELL_ROWS = 500
MOST_CODEWORDS = 1024
BLOCK_ROWS = 2048
SALTS = 32


class MultiIndex:
    """Two codebooks, and how far a vector looks beyond its own cell."""

    def __init__(self, sample: np.ndarray, codewords: int, min_cosine: float, recall: float):
        unit = _unit(sample)
        self.width = unit.shape[1]
        self.books = [_codewords(half, codewords) for half in np.hsplit(unit, [self.width // 2])]
        self.reach = 0.0
        near = _turned(unit, min_cosine)
        cells = self.cells(near)
        needed = [d[np.arange(len(unit)), c] for d, c in zip(self._distances(unit), cells)]
        self.reach = float(np.quantile(needed[0] + needed[1], recall))

    def cells(self, unit: np.ndarray) -> list[np.ndarray]:
        """The nearest codeword of each half."""
        return [_squares(half, book).argmin(axis=1) for half, book in zip(self._halves(unit), self.books)]

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, cell) of every cell within reach that isn't before the vector's own cell.

        The codewords of each half are taken nearest first. Each one of the first half goes with
        a run of the second half's, up to where the sum of both distances exceeds the reach.
        """
        first, second = self._distances(unit)
        order = np.argsort(second, axis=1, kind="stable")
        second = np.take_along_axis(second, order, axis=1)
        home = self.cells(unit)
        home = home[0] * len(self.books[1]) + home[1]
        vector, near = np.nonzero(first <= self.reach)
        run = (first[vector, near][:, None] + second[vector] <= self.reach).sum(axis=1)
        place = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
        vector, near = np.repeat(vector, run), np.repeat(near, run)
        cell = near * len(self.books[1]) + order[vector, place]
        later = cell >= home[vector]
        return vector[later], cell[later]

    def _halves(self, unit: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(unit, [self.width // 2])

    def _distances(self, unit: np.ndarray) -> list[np.ndarray]:
        """Squared distance from each half to the nearest point where another codeword takes over."""
        out = []
        for half, book in zip(self._halves(unit), self.books):
            squares = _squares(half, book)
            own = squares.argmin(axis=1)
            apart = np.sqrt(_squares(book, book)).clip(1e-12)[own]
            beyond = (squares - squares.min(axis=1, keepdims=True)) / (2 * apart)
            beyond[np.arange(len(half)), own] = 0
            out.append(beyond.clip(0) ** 2)
        return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very long ones would overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ book.T + (book ** 2).sum(axis=1)).clip(0)


def _codewords(points: np.ndarray, codewords: int, rounds: int = 10) -> np.ndarray:
    """Means of groups of nearby points, starting from the first different ones."""
    _, first = np.unique(points, axis=0, return_index=True)
    book = points[np.sort(first)[:codewords]]
    for _ in range(rounds):
        own = _squares(points, book).argmin(axis=1)
        count = np.bincount(own, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, own, points)
        book = np.where(count[:, None] > 0, total / count.clip(1)[:, None], book)
    return book


def _turned(unit: np.ndarray, cosine: float) -> np.ndarray:
    """Each vector turned until its cosine with itself is ``cosine``.

    Half of them turn in a random direction and half towards another vector of the sample: real
    copies may differ in any way, or only as the data do.
    """
    rng = np.random.default_rng(0)
    aim = rng.normal(size=unit.shape)
    aim[::2] = unit[rng.permutation(len(unit))][::2] + 1e-9 * aim[::2]
    aim -= (aim * unit).sum(axis=1, keepdims=True) * unit
    aim /= np.linalg.norm(aim, axis=1, keepdims=True).clip(1e-300)
    return cosine * unit + np.sqrt(1 - cosine ** 2) * aim


def compare_cell(table: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector of a cell that has links there: how many, and the first vector it reaches.

    Two visitors don't count as a pair here, since they meet in a cell of their own. Of two blocks
    only pairs across them count, as each is compared with itself elsewhere.
    """
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    home, block = table["home"].to_numpy(), table["block"].to_numpy()
    unit = _unit(matrix(table).astype(np.float64))
    linked = np.zeros((len(ids), len(ids)), bool)
    for start in range(0, len(ids), 512):
        part = slice(start, start + 512)
        linked[part] = unit[part] @ unit.T >= min_cosine
    linked &= home[:, None] | home
    if block.min() != block.max():
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    linked |= linked.T  # a product may round differently from its mirror image
    links = linked @ copies
    root = np.full(len(ids), -1)
    for i in np.flatnonzero(links):
        front = np.array([i]) if root[i] < 0 else np.empty(0, int)
        root[front] = i
        while len(front):
            reached = linked[front].any(axis=0) & (root < 0)
            root[reached] = i
            front = np.flatnonzero(reached)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})


def near_duplicate_vectors(vectors: DataFrame, *, min_cosine: float = 0.95, recall: float = 0.99,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Groups of vectors whose cosine is at least ``min_cosine``.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true for that one).
    No pair below the limit is linked. Pairs above it are found with a probability of about
    ``recall`` where they are only just similar enough, and nearly always where they are closer.

    Null and zero vectors and those with a null or non-finite component link with nothing, nor do
    vectors of different lengths. Repeated rows count as vectors of their own. Rows with a null id
    take no part and return with a null ``component_id``. Only the two columns are read.

    Equal vectors are compared once. The codebooks come from at most ``SAMPLE_ROWS`` vectors chosen
    by a hash; every vector is indexed. Crowded cells are compared in blocks, which costs time in
    proportion to the square of their different vectors, but returns only their counts.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
            .withColumn("vector", F.when(usable, F.col("vector"))))
    # 96 bits name a vector. The salt parts the rows of a frequent one.
    content = {"code": F.xxhash64("vector"), "code2": F.hash("vector")}
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).alias("salt")
    parts = staged(rows.where("vector is not null").groupBy("vector", salt)
                   .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    different = staged(parts.groupBy("vector").agg(F.min("id").alias("id"), F.sum("copies").alias("copies")),
                       "different-vectors")

    length = different.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    index = None
    if length:
        sample = (different.where(F.size("vector") == length["n"]).orderBy(F.xxhash64("id"), "id")
                  .limit(SAMPLE_ROWS).select("vector").toArrow())
        codewords = min(MOST_CODEWORDS, int(np.ceil(np.sqrt(length["count"] / CELL_ROWS))))
        index = MultiIndex(matrix(sample).astype(np.float64), codewords, min_cosine, recall)

    def place(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
            for size in np.unique(sizes):
                some = table.filter(pa.array(sizes == size))
                if size == index.width:
                    unit = _unit(matrix(some).astype(np.float64))
                    vector, cell = index.visits(unit)
                    own = index.cells(unit)
                    home = cell == (own[0] * len(index.books[1]) + own[1])[vector]
                else:  # a rare length has one cell
                    vector, cell, home = np.arange(len(some)), np.full(len(some), -size), np.ones(len(some), bool)
                placed = some.take(pa.array(vector)).append_column("cell", pa.array(cell, pa.int64()))
                yield from placed.append_column("home", pa.array(home)).to_batches()

    kind = different.schema["vector"].dataType.simpleString()
    placed = staged(different.mapInArrow(
        place, f"vector {kind}, id long, copies long, cell long, home boolean"), "cells")
    crowded = (placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
               .where("blocks > 1"))  # at most one row for each cell of the grid
    dealt = (placed.join(F.broadcast(crowded), "cell", "left").fillna(1, ["blocks"])
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("x", F.least("block", "against")).withColumn("y", F.greatest("block", "against"))
             .drop("blocks", "against"))
    met = staged(dealt.groupBy("cell", "x", "y").applyInArrow(
        lambda table: compare_cell(table, min_cosine), "id long, links long, root long"), "vector-links")

    groups = connected_components(met.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    labels = (different.select("id", "copies", *[c.alias(n) for n, c in content.items()])
              .join(met.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .where("copies > 1 or links > 0")
              .select(*content, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    labels = parts.select("salt", *[c.alias(n) for n, c in content.items()]).join(labels, [*content])
    return (rows.select("vec_id", salt, *[F.when(F.col("vector").isNotNull(), c).alias(n) for n, c in content.items()])
            .join(labels, [*content, "salt"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
