"""Result comparison helpers: Spark rows against DuckDB rows over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "order_items_raw", "products_raw", "customers_raw", "brands_raw", "categories_raw", "dates_raw",
    "shop_orders_raw", "price_changes", "taxi_trips", "audit_log",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def close(u, v) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        return abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v))
    return u == v


def assert_same_rows(actual, expected, columns):
    a = sorted((tuple(norm(x) for x in r) for r in actual), key=_sort_key)
    b = sorted((tuple(norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(close(u, v) for u, v in zip(x, y)), f"{columns}: {x} != {y}"


def assert_matches_sql(df, sql: str, sf_dir: str):
    res = duck(sf_dir).execute(sql)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], res.fetchall(), df.columns)
