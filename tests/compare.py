"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from hydrotel.tables import TABLES


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, expected_cols, expected_rows, tol=1e-6):
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, e)
            else:
                assert a == b, (g, e)
