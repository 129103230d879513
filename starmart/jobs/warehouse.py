"""Checked loading of the staged star schema into catalog tables.

Nothing is loaded unless every blocking check passes on all nine tables:
mandatory columns must hold no null and keys must not repeat (in append mode,
across the rows already loaded plus the new ones). The temperature table's
faults are reported but never block: different cities share names, and rows
whose date cannot be read go to a table of rejects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starmart.jobs.staging import run_concurrently, stage_star_schema
from starmart.operators.checks import null_row_count, repeated_key_count
from starmart.plans.star import STAR_TABLES, TableSpec
from starmart.sinks.catalog import create_database_if_absent, create_table_if_absent, insert_by_name
from starmart.sinks.files import read_staged
from starmart.sources.inputs import StarInputs

# Ends the name of the table that holds a table's incomplete rows.
REJECTS = "_rejects"

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("null_violations", LongType(), False),
        StructField("key_violations", LongType(), False),
        StructField("loaded", BooleanType(), False),
    ]
)


def _qualified(database: str, table: str) -> str:
    return f"{database}.{table}"


def _existing_rows(spark: SparkSession, name: str, spec: TableSpec) -> DataFrame | None:
    if spark.catalog.tableExists(name):
        return spark.table(name).select(*spec.columns)
    return None


def check_star_schema(
    spark: SparkSession, root: str, database: str | None = None, append: bool = False
) -> list[dict]:
    """Null and key checks for the nine staged tables, as a small list of dicts.

    In append mode the key check and the row count cover the catalog rows plus
    the staged rows. All nine checks run as two Spark jobs (one per kind of
    aggregate), each a union of nine one-row aggregates.
    """
    count_parts, key_parts = [], []
    for spec in STAR_TABLES:
        staged = read_staged(spark, root, spec.name, spec.columns)
        combined = staged
        if append and database:
            existing = _existing_rows(spark, _qualified(database, spec.name), spec)
            if existing is not None:
                combined = existing.unionByName(staged)
        nulls = null_row_count(staged, spec.mandatory)
        total = combined.agg(F.count(F.lit(1)).alias("n_rows"))
        count_parts.append(
            total.select(F.lit(spec.name).alias("table_name"), "n_rows", nulls.scalar().alias("null_violations"))
        )
        key_parts.append(repeated_key_count(combined, spec.key).select(F.lit(spec.name).alias("table_name"), "*"))
    counts = {r["table_name"]: r for r in reduce(DataFrame.unionByName, count_parts).collect()}
    keys = {r["table_name"]: r["key_violations"] for r in reduce(DataFrame.unionByName, key_parts).collect()}
    return [
        {
            "table_name": spec.name,
            "n_rows": int(counts[spec.name]["n_rows"]),
            "null_violations": int(counts[spec.name]["null_violations"]),
            "key_violations": int(keys[spec.name]),
            "blocking": spec.key_blocks_load and bool(counts[spec.name]["null_violations"] or keys[spec.name]),
        }
        for spec in STAR_TABLES
    ]


def load_staged_star_schema(
    spark: SparkSession,
    root: str,
    database: str,
    mode: str = "overwrite",
    database_location: str | None = None,
) -> DataFrame:
    """Check the nine staged tables, then create and load the catalog tables if all checks pass.

    Returns ``(table_name, n_rows, null_violations, key_violations, loaded)``.
    Loads are column-by-name; ``mode`` is 'overwrite' or 'append'.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    create_database_if_absent(spark, database, database_location)
    report = check_star_schema(spark, root, database, append=mode == "append")
    loaded = not any(r["blocking"] for r in report)
    if loaded:
        loads = []
        for spec in STAR_TABLES:
            staged = read_staged(spark, root, spec.name, spec.columns)
            parts = {spec.name: staged}
            if not spec.key_blocks_load:
                complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in spec.mandatory])
                parts = {spec.name: staged.where(complete), f"{spec.name}{REJECTS}": staged.where(~complete)}
            for name, rows in parts.items():
                create_table_if_absent(spark, _qualified(database, name), spec.schema)
                loads.append(lambda n=name, r=rows: insert_by_name(r, _qualified(database, n), overwrite=mode == "overwrite"))
        run_concurrently(loads)
    rows = [
        (r["table_name"], r["n_rows"], r["null_violations"], r["key_violations"], loaded) for r in report
    ]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_star_schema(
    inputs: StarInputs,
    root: str,
    database: str,
    mode: str = "overwrite",
    database_location: str | None = None,
) -> DataFrame:
    """Stage all nine tables under ``root``, check them, then load them into ``database``."""
    spark = inputs.arrivals.sparkSession
    stage_star_schema(inputs, root)
    return load_staged_star_schema(spark, root, database, mode, database_location)
