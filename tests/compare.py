"""Row-set comparison of a Spark DataFrame with a DuckDB query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("accident_reports", "population_cells", "county_shapes", "vehicle_registrations")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got, digits), normalized(expected, digits)
    for a, b in zip(g, e):
        assert a == b, (a, b)
