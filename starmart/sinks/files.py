"""Parquet sinks for staged tables.

Each write replaces the whole data set: Spark's file committer only moves
task output into place when the job commits, and an overwrite deletes the
old files first, so a rerun after a stop leaves neither duplicates nor stale
files, and readers never see files of a half-finished job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sinks.folders import is_finished

PARTITION_SUFFIX = "_partition"
# Staged arrival tables take about half the space that they take with Spark's default.
COMPRESSION = "zstd"


class UnfinishedTable(RuntimeError):
    """Raised when a staged table is read whose write never finished."""


def table_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_parquet_overwrite(df: DataFrame, root: str, table: str) -> str:
    """Replace the data set at ``<root>/<table>``; returns its path."""
    path = table_location(root, table)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return path


def write_parquet_partitioned(df: DataFrame, root: str, table: str, key: str) -> str:
    """Replace the data set at ``<root>/<table>``, one folder per value of ``key``.

    The folders are keyed by a copy, ``<key>_partition``, so the original
    column stays inside the files: folder names turn null and '' into the
    same default folder and '99' into an integer on read-back, the copy
    absorbs that. A rebalance on the key lets adaptive execution split a hot
    value (one state may hold a third of all rows) into several files instead
    of one giant task, and merges tiny ones. Static overwrite mode removes
    folders of values that no longer occur, whatever the session default.
    """
    copy = f"{key}{PARTITION_SUFFIX}"
    path = table_location(root, table)
    out = df.hint("rebalance", key).withColumn(copy, F.col(key))
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION).partitionBy(copy).parquet(path)
    return path


def read_staged(spark: SparkSession, root: str, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a staged table; partition copy columns are dropped. A table whose write did not finish is refused."""
    if not is_finished(spark, table_location(root, table)):
        raise UnfinishedTable(f"{table_location(root, table)} was not written to its end; stage it again")
    df = spark.read.parquet(table_location(root, table))
    df = df.drop(*[c for c in df.columns if c.endswith(PARTITION_SUFFIX)])
    return df.select(*columns) if columns else df


def manifest(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """``(table_name, n_rows)`` per table, counted from what was written."""
    counts = [
        spark.read.parquet(table_location(root, t)).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)
