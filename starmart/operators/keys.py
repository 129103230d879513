"""Deduplication, later-wins selection and repeatable surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialise


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows; nulls compare equal and NaN equals NaN.

    Planned as a partial (map-side) aggregate, a shuffle on all columns and a
    final aggregate, so copies are combined before they cross the network.
    """
    return df.distinct()


def last_value_per_key(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the value of the row that is greatest in ``order`` (the latest).

    ``max_by`` over a struct of the ordering columns is an ordinary partial
    aggregate, so a key repeated on millions of rows is combined map-side.
    """
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))


def with_dense_id(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str],
    deduplicate: bool = False,
) -> DataFrame:
    """Number rows 0 to n-1 in ascending order of ``order_cols`` (nulls first).

    The numbering is dense and does not depend on how the input is
    partitioned. Rows equal in every ``order_cols`` column get consecutive
    ids in some order; since such rows are identical in the result, a rerun
    gives the same table. With ``deduplicate`` the rows are first made
    distinct.

    Plan: the distinct (when asked) is its own aggregate, combined map-side
    before its shuffle; then one range shuffle over the ordering columns
    (Spark samples the bounds) and a sort inside each partition, with
    nothing in between that could move rows to another partition, so
    partition order is key order. :func:`number_ranges` does the rest. No step
    moves all rows into one task.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    rows = df.distinct() if deduplicate else df
    return number_ranges(rows.repartitionByRange(*keys), id_col, order_cols)


def distinct_with_dense_id(df: DataFrame, id_col: str, values: Mapping[str, Column], apart: Sequence[str] = ()) -> DataFrame:
    """The distinct ``values`` of the rows of ``df``, numbered 0 to n-1 in ascending order (nulls first).

    Rows that differ in the columns ``apart`` of ``df`` stay separate even
    where their values are equal. This is for tables in which few rows repeat:
    rows are shuffled once, by range, and copies, which share a range, are
    dropped there. Where most rows are copies, :func:`with_dense_id` moves less.
    """
    ranges = df.repartitionByRange(*[value.asc_nulls_first() for value in values.values()])
    # The range keys are among the grouped columns, so the grouping leaves every row in its range.
    rows = ranges.select(*[value.alias(name) for name, value in values.items()], *[F.col(c).alias(f"_{c}") for c in apart])
    return number_ranges(rows.distinct().select(*values), id_col, list(values))


def number_ranges(ranges: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Number rows whose partitions are ascending ranges of ``order_cols``.

    The sorted rows are written once as Parquet to the shared checkpoint
    folder, one file per partition, which fixes every row's place;
    per-partition counts (reading only the partition column) become offsets.
    The offsets table has one row per partition, a bounded size, so it is
    broadcast.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    positioned = materialise(ranges.sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id()), "dense_id")
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over this small table is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = positioned.withColumn("_pos", F.col("_metadata.row_index"))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(id_col, F.col("_offset") + F.col("_pos"))
    return numbered.drop("_part", "_pos", "_offset")
