"""Helpers to compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("bike_status", "bike_backlog", "station_pages", "forecast_items", "forecast_pages")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalise(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, places=6, ordered=False):
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    if ordered:
        na = [tuple(_norm(v, places) for v in r) for r in a]
        nb = [tuple(_norm(v, places) for v in r) for r in b]
    else:
        na, nb = normalise(a, places), normalise(b, places)
    assert len(na) == len(nb), f"row counts differ: spark {len(na)} duckdb {len(nb)}"
    for x, y in zip(na, nb):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
