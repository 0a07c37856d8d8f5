"""Compare a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 50_000
CELL_QUERIES = 5_000


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` as doubles, without null ids and vectors that can't be compared.

    Left out are null and empty vectors and those that hold a null or a non-finite component.
    Rows that share an id count as one: the smallest of their vectors stays.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of an Arrow table as rows of a matrix."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1)


def search_in_blocks(rows: DataFrame, queries: DataFrame, n_rows: int, n_queries: int, k: int,
                     search: Callable[[pa.Table, pa.Table], pa.Table], score_type: str) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id, rank, vec_id, score``.

    Rows and queries are dealt into groups of bounded size by a hash of their id, and every
    group of rows meets every group of queries in one call of ``search(queries, rows)``, which
    returns ``query_id, vec_id, score``, the best ``k`` of its rows for each query. Only vectors
    of equal length meet. Ties go to the smaller ``vec_id``.
    """
    across, down = max(32, -(-n_rows // CELL_ROWS)), -(-n_queries // CELL_QUERIES) or 1

    def dealt(df, own, parts, other, others):
        return (df.withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(queries, "y", down, "x", across).groupBy("length", "x", "y")
    right = dealt(rows, "x", across, "y", down).groupBy("length", "x", "y")
    schema = f"query_id long, vec_id long, score {score_type}"
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                      "score": pa.array([], pa.float64() if score_type == "double" else pa.int64())})

    def compare(some_queries: pa.Table, some_rows: pa.Table) -> pa.Table:
        return search(some_queries, some_rows) if len(some_queries) and len(some_rows) else empty

    found = left.cogroup(right).applyInArrow(compare, schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
