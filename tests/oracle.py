"""Run reference SQL with DuckDB over the Parquet tables and compare row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_TABLES = (
    "website_sessions",
    "website_pageviews",
    "shop_orders",
    "order_items",
    "order_item_refunds",
    "products",
)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SHOP_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def same_rows(spark_rows, sql_rows, ordered: bool = False) -> tuple[bool, str]:
    a = normalise(tuple(r) for r in spark_rows)
    b = normalise(sql_rows)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
