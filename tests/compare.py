"""Helpers that compare a Spark result with a DuckDB result as a bag of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("rides", "weather_hourly", "ride_csv_lines", "param_sets")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(x, y):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def diff(spark_rows, duck_rows_):
    """Rows only in the first and only in the second bag; floats agree within a small tolerance."""
    a, b = bag(spark_rows), bag(duck_rows_)
    left, right = a - b, b - a
    for row in list(left):
        for other in list(right):
            if _close(row, other):
                take = min(left[row], right[other])
                left[row] -= take
                right[other] -= take
                left += Counter()
                right += Counter()
                break
    return +left, +right
