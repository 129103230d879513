"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("arrivals", "demographics", "temperatures", "label_files", "arrivals_history", "us_temperatures")


def duckdb_connection(data_root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{name}.parquet')")
    return con


def _norm(v, rounded: bool = True):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, list):
        return tuple(_norm(x, rounded) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}") if rounded else v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v), rounded)
    return v


def normalise(rows, rounded: bool = True) -> Counter:
    return Counter(tuple(_norm(v, rounded) for v in row) for row in rows)


def _sort_key(row):
    # Coarse rounding only orders the rows; values are then compared with a tolerance.
    key = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            key.append((1, float(f"{v:.5g}"), ""))
        elif v is None:
            key.append((0, 0.0, ""))
        else:
            key.append((2, 0.0, str(v)))
    return key


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def _same_with_tolerance(a: Counter, b: Counter) -> bool:
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(b.elements(), key=_sort_key)
    return len(left) == len(right) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(left, right)
    )


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal (floats within a relative 1e-9); otherwise a short description of the differences."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b or _same_with_tolerance(normalise(spark_rows, False), normalise(duck_rows, False)):
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, reference rows {sum(b.values())}; "
        f"only in spark: {only_spark}; only in reference: {only_duck}"
    )


def same_rows(a, b) -> bool:
    """True when two collections of rows are equal as multisets (nulls allowed)."""
    return Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
