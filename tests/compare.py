"""Comparing a Spark result with a DuckDB reference query as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("locations", "snapshots", "daily_reports")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(spark_rows, duck_rows, digits=6, rel=1e-9):
    a = sorted([tuple(_norm(v, digits) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v, digits) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** (-digits + 1)), (ra, rb)
            else:
                assert x == y, (ra, rb)
