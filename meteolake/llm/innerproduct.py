"""Exact search for the largest inner products, with pruning by length and partial sums.

Vectors come in descending length. A rotation onto the principal axes moves most of an inner
product into its first terms; by the Cauchy-Schwarz inequality the rest is at most the product
of the remaining lengths. Whatever cannot reach a query's k-th best score so far is skipped,
and the search ends where even the longest vector left cannot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.vectors import matrix, search_in_blocks, usable_vectors

STEP = 512


def top_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of the k largest products per query, own ids left out.

    Components are whole numbers, so sums below 2**53 are exact; ties go to the smaller row id.
    """
    order = np.argsort(-np.linalg.norm(rows, axis=1), kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = axes[:, ::-1]
    first = max(1, rows.shape[1] // 3)
    turned, asked = rows @ axes, queries @ axes
    length, rest = np.linalg.norm(rows, axis=1), np.linalg.norm(turned[:, first:], axis=1)
    reach, asked_rest = np.linalg.norm(queries, axis=1), np.linalg.norm(asked[:, first:], axis=1)
    slack = 1e-9 * (1 + reach * (length[0] if len(length) else 0))  # for rounding in the rotation
    best = np.full((len(queries), k), -np.inf)
    found = []
    for start in range(0, len(rows), STEP):
        part = slice(start, start + STEP)
        floor = best[:, 0] - slack
        open_ = np.flatnonzero(reach * length[start] >= floor)
        if not len(open_):
            break
        bound = asked[open_, :first] @ turned[part, :first].T + asked_rest[open_, None] * rest[part]
        possible = bound >= floor[open_, None]
        open_, possible = open_[possible.any(axis=1)], possible[possible.any(axis=1)]
        columns = np.flatnonzero(possible.any(axis=0))
        if not len(columns):
            continue
        score = queries[open_] @ rows[start + columns].T
        score[query_ids[open_, None] == row_ids[start + columns]] = -np.inf
        best[open_] = np.sort(np.partition(np.hstack([best[open_], score]), -k, axis=1)[:, -k:], axis=1)
        i, j = np.nonzero((score >= best[open_, :1]) & (score > -np.inf))
        found.append((open_[i], row_ids[start + columns[j]], score[i, j]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    query, row, score = map(np.concatenate, zip(*found))
    keep = score >= best[query, 0]
    query, row, score = query[keep], row[keep], score[keep]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[place < k]], row[place < k], score[place < k].astype(np.int64)


def largest_products(vectors: DataFrame, is_query: str, *, k: int = 5, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, exactly.

    Components become ``floor(scale * x)`` first, so scores are whole numbers. ``is_query`` is a
    condition on ``id``. Returns ``query_id, rank, vec_id, score``; fewer rows where the table has
    fewer. Ties go to the smaller id. Unusable vectors take no part.
    """
    rows = usable_vectors(vectors, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries")).first()

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query, row, score = top_products(matrix(queries), queries["id"].to_numpy(), matrix(candidates),
                                         candidates["id"].to_numpy(), k)
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    return search_in_blocks(rows, rows.where(is_query), counts["rows"], counts["queries"], k, search, "long")
