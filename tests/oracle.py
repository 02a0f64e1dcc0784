"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["transactions", "transaction_lines", "score_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, round_for_sort: int = 6):
    """Same column names, same row count and the same rows (floats within tolerance)."""
    expected_rel = con.sql(sql)
    exp_cols = expected_rel.columns
    expected = expected_rel.fetchall()
    got_cols = spark_df.columns
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"

    def sort_key(row):
        out = []
        for x in row:
            if isinstance(x, float):
                x = round(x, round_for_sort)
            if hasattr(x, "isoformat"):
                x = x.isoformat()
            out.append((x is None, str(x)))
        return out

    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        for gv, ev in zip(g, e):
            gv = gv.isoformat() if hasattr(gv, "isoformat") else gv
            ev = ev.isoformat() if hasattr(ev, "isoformat") else ev
            assert _close(gv, ev, rel, abs_tol), f"row differs:\n spark {g}\n duck  {e}"
