"""Queries that build, stage, check and load the star-schema tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs import cli, monthly, staging, text_export, warehouse
from starmart.operators import checks
from starmart.plans import labels as label_plans
from starmart.plans import star
from starmart.sinks.catalog import (
    create_database_if_absent,
    create_table_if_absent as create_table,
    insert_by_name,
    load_parquet_into_table as load,
)
from starmart.sinks import files
from starmart.sinks.files import read_staged, table_location
from starmart.session import scratch_path
from starmart.sources import inputs


def fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact table: distinct raw visit records, converted, with ``immigration_id``."""
    return star.fact_immigration(inputs.read_arrivals(spark, root))


def dim_immigration_personal(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_immigration_personal(inputs.read_arrivals(spark, root))


def dim_immigration_airline(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_immigration_airline(inputs.read_arrivals(spark, root))


def dim_city_population(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_city_population(inputs.read_demographics(spark, root))


def dim_city_stats(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_city_stats(inputs.read_demographics(spark, root))


def dim_immigration_temperature(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_immigration_temperature(inputs.read_temperatures(spark, root))


def country_code(spark: SparkSession, root: str) -> DataFrame:
    return star.country_code(inputs.read_label_files(spark, root))


def city_code(spark: SparkSession, root: str) -> DataFrame:
    return star.city_code(inputs.read_label_files(spark, root))


def state_code(spark: SparkSession, root: str) -> DataFrame:
    return star.state_code(inputs.read_label_files(spark, root))


def mode_code_table(spark: SparkSession, root: str) -> DataFrame:
    return star.mode_code_table(inputs.read_label_files(spark, root))


def parse_label_entries(spark: SparkSession, root: str) -> DataFrame:
    return star.parse_label_entries(inputs.read_label_files(spark, root))


def scan_arrivals_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Raw arrival records with their stored schema, copies included."""
    return inputs.read_arrivals(spark, root)


def scan_label_lines(spark: SparkSession, root: str) -> DataFrame:
    return label_plans.scan_label_lines(inputs.read_label_files(spark, root))


def slice_label_lines(spark: SparkSession, root: str) -> DataFrame:
    return label_plans.slice_label_lines(inputs.read_label_files(spark, root), 11, 298)


def label_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    return label_plans.label_revision_changes(inputs.read_label_files(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (dt, city) keys of the temperature dimension."""
    return checks.check_primary_key(star.dim_immigration_temperature(inputs.read_temperatures(spark, root)), ["dt", "city"])


def job_immigration(spark: SparkSession, root: str) -> DataFrame:
    """Stage the three arrival tables from the arrivals Parquet data set."""
    return staging.job_immigration(spark, inputs.table_path(root, "arrivals"), scratch_path(spark, "staged"))


def job_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stage the three code tables from the format files (one row per file, whole text)."""
    return staging.stage_labels(inputs.read_label_files(spark, root), scratch_path(spark, "staged"))


def stage_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stage all nine tables under one new root; returns the nine-row manifest."""
    return staging.stage_star_schema(inputs.read_inputs(spark, root), scratch_path(spark, "staged"))


def export_star_schema_text(spark: SparkSession, root: str) -> DataFrame:
    """Stage all nine tables and export them as delimited text; returns what the exported files hold."""
    staged = scratch_path(spark, "staged")
    staging.stage_star_schema(inputs.read_inputs(spark, root), staged)
    return text_export.export_text(spark, staged, scratch_path(spark, "exported"), staging.STAR_TABLE_NAMES)


def _new_database(spark: SparkSession) -> tuple[str, str]:
    return f"starmart_{uuid.uuid4().hex[:12]}", scratch_path(spark, "warehouse")


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stage, check and load the nine tables into a new catalog database (overwrite mode)."""
    database, location = _new_database(spark)
    return warehouse.load_star_schema(
        inputs.read_inputs(spark, root), scratch_path(spark, "staged"), database, "overwrite", location
    )


def append_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stage, check and append the nine tables into a new catalog database (append mode)."""
    database, location = _new_database(spark)
    return warehouse.load_star_schema(
        inputs.read_inputs(spark, root), scratch_path(spark, "staged"), database, "append", location
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the twelve mandatory columns of the nine staged tables."""
    staged_root = scratch_path(spark, "staged")
    staging.stage_star_schema(inputs.read_inputs(spark, root), staged_root)
    parts = [
        checks.check_not_null(read_staged(spark, staged_root, spec.name), spec.mandatory).select(
            F.lit(spec.name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )
        for spec in star.STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def submit_job_from_arguments(spark: SparkSession, root: str) -> DataFrame:
    """The command-line entry point run for the immigration job on the arrivals data set."""
    argv = [
        "immigration",
        "--input_path",
        inputs.table_path(root, "arrivals"),
        "--output_path",
        scratch_path(spark, "staged"),
    ]
    return cli.run(spark, argv)


def write_partitioned_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table with one folder per state and read it back."""
    staged_root = scratch_path(spark, "staged")
    files.write_parquet_partitioned(fact_immigration(spark, root), staged_root, "fact_immigration", "state_code")
    return read_staged(spark, staged_root, "fact_immigration", star.FACT_IMMIGRATION.columns)


def write_parquet_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The partitioned-write operator on the fact table: one folder per state, read back unchanged."""
    return write_partitioned_by_state(spark, root)


def load_parquet_into_table(spark: SparkSession, root: str) -> DataFrame:
    """Stage the fact table by state, then load its files into a catalog table twice (overwrite, append)."""
    staged_root = scratch_path(spark, "staged")
    files.write_parquet_partitioned(fact_immigration(spark, root), staged_root, "fact_immigration", "state_code")
    database, location = _new_database(spark)
    create_database_if_absent(spark, database, location)
    table = f"{database}.fact_immigration"
    create_table(spark, table, star.FACT_IMMIGRATION.schema)
    staged = table_location(staged_root, "fact_immigration")
    load(spark, table, staged, "overwrite")
    load(spark, table, staged, "append")
    return spark.table(table)


def refresh_reporting_month(spark: SparkSession, root: str, year: int = 2016, month: int = 6) -> DataFrame:
    """Rebuild one reporting month of a month-partitioned fact table; returns that month's rows."""
    table = scratch_path(spark, "fact_by_month")
    return monthly.refresh_reporting_month(inputs.read_arrivals(spark, root), table, year, month)


def port_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Ports of entry with their label split into place and state, and a domestic flag."""
    return star.port_dimension(star.city_code(inputs.read_label_files(spark, root)))


def create_table_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Create the fact catalog table, load the fact rows, create it again: the second create changes nothing."""
    database, location = _new_database(spark)
    create_database_if_absent(spark, database, location)
    table = f"{database}.fact_immigration"
    create_table(spark, table, star.FACT_IMMIGRATION.schema)
    insert_by_name(fact_immigration(spark, root), table, overwrite=True)
    create_table(spark, table, star.FACT_IMMIGRATION.schema)
    return spark.table(table)


def visa_purpose_table(spark: SparkSession, root: str) -> DataFrame:
    """Visa purpose codes and names from the comment of the format files that lists them."""
    return label_plans.visa_purpose_table(inputs.read_label_files(spark, root))
