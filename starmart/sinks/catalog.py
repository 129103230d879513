"""Catalog tables: creation from a schema and loading of staged Parquet files.

Parquet catalog tables match ``insertInto`` columns by position and would
silently swap two columns of the same type, so every load selects the staged
columns by name, in the table's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database_if_absent(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def table_ddl(name: str, schema: StructType) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a Parquet table with the schema's columns and types."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({cols}) USING parquet"


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty typed table; an existing table is left alone."""
    spark.sql(table_ddl(name, schema))


def insert_by_name(df: DataFrame, table: str, overwrite: bool) -> None:
    """Insert rows into a catalog table, matching columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table, overwrite=overwrite)


def load_parquet_into_table(spark: SparkSession, table: str, location: str, mode: str = "append") -> None:
    """Load every Parquet file under ``location`` into ``table``.

    Files are found recursively, so folder keys (``state_code_partition=NY``)
    are not read as columns; ``mode`` is 'append' or 'overwrite'.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    staged = spark.read.option("recursiveFileLookup", "true").parquet(location)
    insert_by_name(staged, table, overwrite=mode == "overwrite")
