"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of the pivots nearest to it. Inverted files list, for each
pivot, the vectors that have it among their nearest and its place there. A query reads the files
of its own nearest pivots, adds up the footrule distance between the two orders, and compares the
vectors with the smallest distances exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.vectors import matrix, search_in_blocks, usable_vectors

PIVOTS = 256
NEAREST = 64
RERANKED = 0.25


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The pivots nearest to each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def build_files(order: np.ndarray, n_pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that list it, and its place in their order."""
    flat = np.argsort(order.ravel(), kind="stable")
    ends = np.searchsorted(order.ravel()[flat], np.arange(n_pivots + 1))
    row, place = np.divmod(flat, order.shape[1])
    return [(row[a:b], place[a:b].astype(np.float32)) for a, b in zip(ends[:-1], ends[1:])]


def footrule(asked: np.ndarray, files: list, n_rows: int) -> np.ndarray:
    """Footrule distance (up to a constant) of one query's pivot order to that of every row.

    A pivot that an order doesn't list counts as standing right behind its end.
    """
    end = len(asked)
    distance = np.zeros(n_rows, np.float32)
    for place, pivot in enumerate(asked):
        rows, places = files[pivot]
        distance[rows] += np.abs(places - place) - (end - place) - (end - places)
    return distance


def nearest_neighbours(vectors: DataFrame, is_query: str, *, k: int = 20, pivots: int = PIVOTS,
                       nearest: int = NEAREST, reranked: float = RERANKED,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query row.

    ``is_query`` is a condition on ``id``. Every row is indexed; the pivots are up to ``pivots`` rows,
    chosen by a hash. The share ``reranked`` of the rows, those with the smallest footrule distance
    and all that tie with them, is compared exactly, and at least ``4 * k`` rows of each block.
    Returns ``query_id, rank, vec_id, score`` with exact scores, ties to the smaller id. Zero and
    unusable vectors take no part.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = usable_vectors(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries"),
                      F.max(length).alias("longest")).first()
    longest = counts["longest"] or 1.0
    chosen: dict[int, np.ndarray] = {}
    for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect():
        chosen.setdefault(len(r["vector"]), []).append(r["vector"])
    chosen = {n: _lifted(np.array(v), longest) for n, v in chosen.items()}

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        order = np.argsort(candidates["id"].to_numpy())
        ids, known = candidates["id"].to_numpy()[order], matrix(candidates)[order]
        asked, asked_ids = matrix(queries), queries["id"].to_numpy()
        few = max(4 * k, int(np.ceil(reranked * len(ids))))
        anchors = chosen.get(known.shape[1])
        if few < len(ids) and anchors is not None:
            n = min(nearest, len(anchors))
            files = build_files(pivot_order(_lifted(known, longest), anchors, n), len(anchors))
            orders = pivot_order(asked, anchors[:, :-1], n)
        else:
            files = None
        out = []
        for i, query in enumerate(asked):
            some = np.arange(len(ids))
            if files is not None:
                distance = footrule(orders[i], files, len(ids))
                some = np.flatnonzero(distance <= np.partition(distance, few)[few])
            some = some[ids[some] != asked_ids[i]]
            score = (known[some] * query).sum(axis=1)  # the same rounding for equal vectors
            if len(some) > k:
                keep = score >= np.partition(score, -k)[-k]
                some, score = some[keep], score[keep]
            best = np.lexsort((ids[some], -score))[:k]
            out.append((np.full(len(best), asked_ids[i]), ids[some[best]], score[best]))
        query, row, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    return search_in_blocks(rows, rows.where(is_query), counts["rows"], counts["queries"], k, search, "double")


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Append a component that makes all vectors equally long.

    The largest inner product is then the smallest angle, for vectors of any length.
    """
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])
