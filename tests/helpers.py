"""Comparison helpers: rows as hashable, normalised tuples compared as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.0001")), "f")
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(sql: str, folder: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


RAW_TABLES = [
    "raw_flight_booking", "raw_payments", "raw_coin_change", "raw_flight_schedule", "raw_flights",
    "raw_check_in", "raw_updates",
]


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark: {only_a}\nonly sql: {only_b}"
