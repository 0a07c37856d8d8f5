"""Vector searches against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meteolake.llm import innerproduct, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, copies, lengths that differ, and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 12))
    rows = [(i, (centres[i % 5] * (1 + i % 3) + rng.normal(size=12) * 0.6).tolist()) for i in range(700)]
    rows += [(700 + i, rows[3][1]) for i in range(30)]
    rows += [(800, None), (820, [None] * 12), (840, [math.nan] * 12), (860, [math.inf] * 12), (880, [0.0] * 12),
             (900, []), (None, rows[0][1]), rows[20]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def usable(vectors, zero):
    out = {}
    for r in vectors.collect():
        v = r["embedding"]
        if r["vec_id"] is not None and v and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v)):
            out[r["vec_id"]] = np.array(v)
    return out


def test_largest_products_are_exact(vectors):
    rows = {i: np.floor(256 * v) for i, v in usable(vectors, True).items()}
    expected = {}
    for q in (i for i in rows if i % 20 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = innerproduct.largest_products(vectors, "id % 20 = 0").collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected


def test_neighbours_are_found(vectors):
    rows = usable(vectors, False)
    found = neighbours.nearest_neighbours(vectors, "id % 20 = 0", k=10, pivots=64, nearest=24).collect()
    hits = total = 0
    for q in (i for i in rows if i % 20 == 0):
        best = [i for _, i in sorted((-float(rows[q] @ v), i) for i, v in rows.items() if i != q)[:10]]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(s == pytest.approx(float(rows[q] @ rows[i]), abs=1e-12) for _, i, s in got)
        hits += len(set(best) & {g[1] for g in got})
        total += 10
    assert hits >= 0.9 * total


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    for search in (innerproduct.largest_products, neighbours.nearest_neighbours):
        assert search(none, "id % 20 = 0").count() == 0
        assert [r["vec_id"] for r in search(two, "id % 20 = 0").collect()] == [1]
