"""Data-quality checks run before a load.

Parquet catalog tables accept ``NOT NULL`` but do not enforce it, and reject
primary keys, so mandatory columns and keys are checked here, as aggregates,
before anything is loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_rows``, zero included.

    A single aggregate pass counts nulls in every column; ``unpivot`` turns the
    one-row result into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "null_rows")


def null_row_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row, ``null_violations``: rows with a null in any of ``cols``."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.agg(F.count_if(any_null).alias("null_violations"))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``n_rows``; a null key is a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def repeated_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``key_violations``: the number of key values held by more than one row."""
    return check_primary_key(df, keys).agg(F.count(F.lit(1)).alias("key_violations"))
