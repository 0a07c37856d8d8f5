"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ("country_regions", "city_list_lines", "ingest_requests", "forecast_responses",
          "current_responses", "bronze_records", "silver_forecasts")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(lake_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(lake_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    """A hashable, engine-neutral form of a value; floats to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int((v - EPOCH) / dt.timedelta(microseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row: tuple, digits: int) -> tuple[tuple, tuple]:
    """(exact part, float part) of a normalised row; floats compare with a tolerance."""
    exact, floats = [], []
    for v in row:
        n = norm(v, 17)
        if isinstance(n, float):
            exact.append("<float>")
            floats.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, digits: int) -> bool:
    tol = 10.0 ** (-digits)
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b))


def assert_same(df, lake_dir: str, sql: str, digits: int = 9) -> int:
    """Assert equal column names and equal multisets of rows; return the row count.

    Non-float values must be equal; floats agree to a relative tolerance of
    ``10**-digits``.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(lake_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    groups: dict[tuple, list] = {}
    for r in s_rows:
        e, f = _split(r, digits)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in d_rows:
        e, f = _split(r, digits)
        groups.setdefault(e, [[], []])[1].append(f)
    bad = []
    for e, (sf, df_) in groups.items():
        sf, df_ = sorted(sf), sorted(df_)
        if len(sf) != len(df_) or not all(_close(a, b, digits) for a, b in zip(sf, df_)):
            bad.append((e, sf[:2], df_[:2]))
    assert not bad, f"{len(bad)} mismatched groups, e.g. {bad[:3]}"
    return len(s_rows)
