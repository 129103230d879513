"""Projection and filter operators used by the table builders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give source columns new names; names absent from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep an ordered subset of columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Keep rows whose column equals a literal exactly (case and spaces matter; null never matches)."""
    return df.where(F.col(col) == F.lit(value))


def add_literal(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


def copy_column(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add a second copy of a column under another name."""
    return df.withColumn(dst, F.col(src))
