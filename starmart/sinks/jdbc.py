"""Export of staged tables to an outside SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace a database table's rows with ``df``.

    ``truncate`` keeps the table's definition and grants; Spark writes from
    every partition in parallel, one connection per task, so the caller sizes
    ``numPartitions`` for what the database can take.
    """
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=dict(properties))


def count_table_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> DataFrame:
    """One row ``(table_name, n_rows)`` read back from the database."""
    counted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) t", properties=dict(properties))
    return counted.select(F.lit(table).alias("table_name"), F.col("n").cast("bigint").alias("n_rows"))
