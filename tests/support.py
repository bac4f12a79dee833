"""Helpers shared by the tests: the test-data folder and row comparison with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = (
    "sales_extract",
    "shop_customers",
    "shop_products",
    "shop_orders",
    "order_batches",
    "weather_calls",
    "app_log_lines",
    "churn_extract",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def normalized_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(source_dir: str, sql: str, tables=PROJECT_TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, ordered=False) -> None:
    """Compare rows as multisets; ``ordered`` (a tuple of column positions) also compares those columns in order.

    Only the sort-key columns are compared in sequence, since rows tied on the key may come in any order.
    """
    a = normalized_rows(actual)
    e = normalized_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if ordered:
        positions = tuple(ordered)
        for i, (x, y) in enumerate(zip(a, e)):
            kx, ky = tuple(x[p] for p in positions), tuple(y[p] for p in positions)
            assert kx == ky, f"sort key of row {i} differs: {kx} != {ky}"
    a = sorted(a, key=_sort_key)
    e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs: {x} != {y}"
