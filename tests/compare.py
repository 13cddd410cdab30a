"""Helpers to compare Spark results with expected rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = (
    "plans", "customers", "subscriptions", "contracts", "billing_events", "daily_product_usage",
    "support_tickets", "payment_attempts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)
