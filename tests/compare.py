"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["bail_requests", "request_reexports", "request_updates", "export_files"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        t, x = v
        if x is None:
            out.append((0, "", 0.0))
        elif t == "num":
            out.append((1, "", round(x, 6)))
        else:
            out.append((2, repr(x), 0.0))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    ta, xa = a
    tb, xb = b
    if xa is None or xb is None:
        return xa is None and xb is None
    if ta == "num" and tb == "num":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=abs_)
    if ta == "list" and tb == "list":
        return len(xa) == len(xb) and all(_close(p, q, rel, abs_) for p, q in zip(xa, xb))
    return xa == xb


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark frame and the DuckDB query give the same columns and multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        ok = all(_close(a, b, rel) for a, b in zip(g, e))
        assert ok, f"row differs:\n spark     {g}\n reference {e}"
    return len(got)
