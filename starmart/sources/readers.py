"""Readers for the raw inputs: Parquet, delimited text, and whole text files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.lines import lines_from_bodies


class MissingColumns(ValueError):
    """Raised when a source lacks columns a job needs."""


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Fail early, before any work, when required columns are absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def scan_parquet(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet data set with its stored schema (no type changes)."""
    return require_columns(spark.read.parquet(path), required, path)


def scan_csv(spark: SparkSession, path: str, sep: str = ",", required: Sequence[str] = ()) -> DataFrame:
    """Read delimited text with a header; every column is text and an empty field is null.

    Schema inference stays off (it would read the data twice and guess types);
    spaces inside fields are kept.
    """
    df = spark.read.csv(
        path,
        header=True,
        sep=sep,
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
        mode="PERMISSIVE",
    )
    return require_columns(df, required, path)


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";", required: Sequence[str] = ()) -> DataFrame:
    """As :func:`scan_csv` with another delimiter (the demographics file uses ';')."""
    return scan_csv(spark, path, sep=sep, required=required)


def scan_text_files(spark: SparkSession, uri: str) -> DataFrame:
    """One row per text file under a path or URI: ``file_name`` and the whole ``body``.

    ``wholetext`` keeps each file in one row so its lines can be numbered in
    file order; Spark resolves the URI scheme (local, HDFS or object store).
    """
    whole = spark.read.text(uri, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def scan_text_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read text files as ordered, numbered lines: ``file_name``, ``line_no`` (from 1), ``line``."""
    return lines_from_bodies(scan_text_files(spark, uri))


def table_from_pairs(spark: SparkSession, pairs: Iterable[tuple[str, str]], names: Sequence[str]) -> DataFrame:
    """A two-column text table from in-memory pairs; an explicit schema lets empty input work."""
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.createDataFrame(list(pairs), schema)
