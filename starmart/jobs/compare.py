"""Comparing two staged runs before the new one replaces the old."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import STAR_TABLES, TableSpec
from starmart.sinks.files import read_staged, table_location


def matched_counts(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows, ids left out, with how often each run holds them (``n_old``, ``n_new``).

    Both runs are counted in one grouping, copies map-side, in which null
    equals null and NaN equals NaN.
    """
    columns = [c for c in spec.columns if c != spec.id_col]
    sides = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    return sides.groupBy(*columns).agg(F.sum("_old").alias("n_old"), F.sum("_new").alias("n_new"))


def compare_star_schemas(spark: SparkSession, old_root: str, new_root: str, differences_root: str) -> DataFrame:
    """One row per table: rows of both staged runs, and rows that have no equal partner in the other.

    The rows without a partner are written per table under
    ``differences_root``, with ``side`` 'old' or 'new' and ``n_rows``, how
    many there are.
    """

    def compare(spec: TableSpec) -> DataFrame:
        counts = matched_counts(read_staged(spark, old_root, spec.name), read_staged(spark, new_root, spec.name), spec)
        surplus = F.col("n_old") - F.col("n_new")
        rest = counts.where(surplus != 0).select(F.when(surplus > 0, "old").otherwise("new").alias("side"), F.abs(surplus).alias("n_rows"), *counts.columns[:-2])
        path = table_location(differences_root, spec.name)
        rest.write.parquet(path)
        without = spark.read.schema(rest.schema).parquet(path)
        left = without.agg(*[F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n_rows"))), F.lit(0)).alias(f"only_{side}") for side in ("old", "new")])
        rows = lambda root: read_staged(spark, root, spec.name).select(F.count(F.lit(1))).scalar()
        return left.select(F.lit(spec.name).alias("table_name"), rows(old_root).alias("rows_old"), rows(new_root).alias("rows_new"), "only_old", "only_new")

    return reduce(DataFrame.unionByName, [compare(spec) for spec in STAR_TABLES])
