"""Loading arrivals one delivery at a time into tables that keep growing.

Each delivery's rows of a table lie in a folder of their own, and a folder
counts once its write has finished. Earlier folders are never touched, so
earlier rows and ids can't change. A delivery that stopped half-way is loaded
again under its name: tables it had finished are left alone, the others are
written anew. Loading a finished delivery again does nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.staging import run_concurrently
from starmart.operators.keys import with_dense_id
from starmart.plans import star
from starmart.plans.star import TableSpec
from starmart.session import materialise
from starmart.sinks.files import table_location
from starmart.sinks.folders import children, is_finished

PREFIX = "delivery-"


def loaded_deliveries(spark: SparkSession, root: str, spec: TableSpec) -> list[str]:
    """Names of the deliveries whose rows are in the table."""
    folder = table_location(root, spec.name)
    return [n.removeprefix(PREFIX) for n in children(spark, folder) if n.startswith(PREFIX) and is_finished(spark, f"{folder}/{n}")]


def read_loaded(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The table as loaded so far."""
    folders = [f"{table_location(root, spec.name)}/{PREFIX}{n}" for n in loaded_deliveries(spark, root, spec)]
    return spark.read.schema(spec.schema).parquet(*folders) if folders else spark.createDataFrame([], spec.schema)


def missing_rows(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``table``, which has the same columns, lacks.

    A table grows with every delivery, so only hashes of its rows are matched
    with those of ``rows``. Rows that share one are then compared in full.
    """
    hashed = F.hash(*rows.columns).alias("_hash")
    shared = materialise(table.select(hashed).join(rows.select(hashed), "_hash", "left_semi").distinct(), "shared_hashes")
    alike = table.select("*", hashed).join(shared, "_hash", "left_semi").select(*rows.columns)
    return rows.subtract(alike)


def _append(numbered_rows: Callable[[DataFrame], DataFrame], spark: SparkSession, root: str, spec: TableSpec, delivery: str) -> None:
    """Add what ``numbered_rows``, given the table so far, returns with ids from 0."""
    if delivery in loaded_deliveries(spark, root, spec):
        return
    table = read_loaded(spark, root, spec)
    highest = table.agg(F.max(spec.id_col)).first()[0]
    first = 0 if highest is None else highest + 1
    numbered = numbered_rows(table).withColumn(spec.id_col, F.col(spec.id_col) + first)
    numbered.select(*spec.columns).write.mode("overwrite").parquet(f"{table_location(root, spec.name)}/{PREFIX}{delivery}")


def load_delivery(arrivals: DataFrame, root: str, delivery: str) -> None:
    """Add the rows of one delivery of arrival records to the fact table and to both arrival dimensions under ``root``.

    New ids follow the highest so far. The fact table takes every distinct
    visit record of the delivery, the dimensions only rows they lack.
    """
    def only_new(rows: DataFrame, spec: TableSpec) -> Callable[[DataFrame], DataFrame]:
        return lambda table: with_dense_id(missing_rows(rows, table.select(*rows.columns)), spec.id_col, rows.columns)

    steps = [
        (lambda _: star.fact_immigration(arrivals), star.FACT_IMMIGRATION),
        (only_new(star.personal_rows(arrivals), star.DIM_IMMIGRATION_PERSONAL), star.DIM_IMMIGRATION_PERSONAL),
        (only_new(star.airline_rows(arrivals), star.DIM_IMMIGRATION_AIRLINE), star.DIM_IMMIGRATION_AIRLINE),
    ]
    run_concurrently([partial(_append, rows, arrivals.sparkSession, root, spec, delivery) for rows, spec in steps])


def _equals(column: str, value: float) -> Column:
    # NaN is equal to nothing in the files' statistics, which would skip its rows.
    return F.isnan(column) if value != value else F.col(column) == value


def load_by_month(arrivals: DataFrame, root: str) -> None:
    """Load each reporting month of ``arrivals`` as a delivery, in order, NaN last. There are a few a year."""
    months = arrivals.select("i94yr", "i94mon").distinct().orderBy("i94yr", "i94mon").collect()
    for year, month in months:
        load_delivery(arrivals.where(_equals("i94yr", year) & _equals("i94mon", month)), root, f"{year:g}-{month:g}")
