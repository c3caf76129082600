"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("movie_info", "movie_category", "user_info", "ratings", "behaviors", "raw_log",
          "movie_factors", "user_factors", "movie_sim_matrix")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if not isinstance(x, (int, float)) else "n",
                  round(x, 6) if isinstance(x, float) else (str(x) if not isinstance(x, int) else x))
                 for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows_, tol: float = 1e-9, limit: int = 5):
    """Return a short description of mismatches, or '' when the multisets agree."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows_), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, tol)]
    return "" if not bad else f"{len(bad)} rows differ, e.g. {bad[:limit]}"
