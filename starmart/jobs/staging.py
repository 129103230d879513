"""Staging jobs: raw inputs -> nine staged Parquet tables under one root.

Each job writes its tables (replacing earlier copies) and returns a manifest,
``(table_name, n_rows)``, counted from what was written. The ``stage_*``
functions take DataFrames; the ``job_*`` functions read the inputs in their
delivered formats first.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.sinks.files import manifest, write_parquet_overwrite, write_parquet_partitioned
from starmart.sources.inputs import (
    ARRIVAL_COLUMNS,
    DEMOGRAPHICS_COLUMNS,
    TEMPERATURE_COLUMNS,
    StarInputs,
)
from starmart.sources.readers import require_columns, scan_csv, scan_csv_delimited, scan_parquet, scan_text_files

IMMIGRATION_TABLES = ["fact_immigration", "dim_immigration_personal", "dim_immigration_airline"]
DEMOGRAPHICS_TABLES = ["dim_city_population", "dim_city_stats"]
TEMPERATURE_TABLES = ["dim_immigration_temperature"]
LABEL_TABLES = ["country_code", "city_code", "state_code"]
STAR_TABLE_NAMES = IMMIGRATION_TABLES + DEMOGRAPHICS_TABLES + TEMPERATURE_TABLES + LABEL_TABLES
# Blocks that must yield entries for the code tables, in table order.
REQUIRED_BLOCKS = {
    "country_code": (star.COUNTRY_BLOCK, "country"),
    "city_code": (star.PORT_BLOCK, "city"),
    "state_code": (star.STATE_BLOCK, "state"),
}


class EmptyLabelBlock(RuntimeError):
    """A required value block yielded no entry in any format file."""


def run_concurrently(steps: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from separate driver threads; re-raise the first failure.

    Spark schedules jobs from several threads side by side, so small jobs
    (the label files, the demographics) do not wait behind the big ones, and
    the scheduler can fill executors that one job alone leaves idle. Every
    step is waited for before a failure is raised, so nothing keeps writing
    after the caller has seen the error.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]


def stage_immigration(arrivals: DataFrame, root: str) -> DataFrame:
    """Arrival records -> fact table (one folder per state) and two dimensions."""
    spark = arrivals.sparkSession
    require_columns(arrivals, ARRIVAL_COLUMNS, "arrivals")
    run_concurrently(
        [
            lambda: write_parquet_partitioned(star.fact_immigration(arrivals), root, "fact_immigration", "state_code"),
            lambda: write_parquet_overwrite(star.dim_immigration_personal(arrivals), root, "dim_immigration_personal"),
            lambda: write_parquet_overwrite(star.dim_immigration_airline(arrivals), root, "dim_immigration_airline"),
        ]
    )
    return manifest(spark, root, IMMIGRATION_TABLES)


def stage_demographics(demographics: DataFrame, root: str) -> DataFrame:
    """City demographics -> city population and city statistics dimensions."""
    spark = demographics.sparkSession
    require_columns(demographics, DEMOGRAPHICS_COLUMNS, "demographics")
    run_concurrently(
        [
            lambda: write_parquet_overwrite(star.dim_city_population(demographics), root, "dim_city_population"),
            lambda: write_parquet_overwrite(star.dim_city_stats(demographics), root, "dim_city_stats"),
        ]
    )
    return manifest(spark, root, DEMOGRAPHICS_TABLES)


def stage_temperature(temperatures: DataFrame, root: str, country: str = "United States") -> DataFrame:
    """City temperatures -> the monthly temperature dimension of one country."""
    spark = temperatures.sparkSession
    require_columns(temperatures, TEMPERATURE_COLUMNS, "temperatures")
    write_parquet_overwrite(star.dim_immigration_temperature(temperatures, country), root, "dim_immigration_temperature")
    return manifest(spark, root, TEMPERATURE_TABLES)


def stage_labels(label_files: DataFrame, root: str) -> DataFrame:
    """Format files (``file_name``, ``body``) -> country, port and state code tables.

    Fails before writing anything when a required block has no entry in any
    file. The check is one aggregate over the parsed entries whose result has
    at most one row per block name.
    """
    spark = label_files.sparkSession
    entries = star.parse_label_entries(label_files)
    wanted = [block for block, _ in REQUIRED_BLOCKS.values()]
    found = {r["block"] for r in entries.where(F.col("block").isin(wanted)).select("block").distinct().collect()}
    missing = [b for b in wanted if b not in found]
    if missing:
        raise EmptyLabelBlock(f"no entries in value block(s): {', '.join(missing)}")
    run_concurrently(
        [
            lambda t=table, b=block, lbl=label: write_parquet_overwrite(star.code_table(entries, b, lbl), root, t)
            for table, (block, label) in REQUIRED_BLOCKS.items()
        ]
    )
    return manifest(spark, root, LABEL_TABLES)


def stage_star_schema(inputs: StarInputs, root: str) -> DataFrame:
    """All four staging jobs under one root, run side by side; any failure fails the run.

    Returns the nine-row manifest.
    """
    manifests = run_concurrently(
        [
            lambda: stage_immigration(inputs.arrivals, root),
            lambda: stage_demographics(inputs.demographics, root),
            lambda: stage_temperature(inputs.temperatures, root),
            lambda: stage_labels(inputs.label_files, root),
        ]
    )
    return reduce(DataFrame.unionByName, manifests)


def job_immigration(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read arrivals Parquet by its stored schema and stage the three arrival tables."""
    return stage_immigration(scan_parquet(spark, input_path, ARRIVAL_COLUMNS), output_path)


def job_demographics(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read the ';' demographics file (header, all text) and stage its two dimensions."""
    return stage_demographics(scan_csv_delimited(spark, input_path, ";", DEMOGRAPHICS_COLUMNS), output_path)


def job_temperature(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read the ',' temperature file (header, all text) and stage the temperature dimension."""
    return stage_temperature(scan_csv(spark, input_path, ",", TEMPERATURE_COLUMNS), output_path)


def job_labels(spark: SparkSession, input_uri: str, output_path: str) -> DataFrame:
    """Read every format file under a path or URI as whole text and stage the code tables."""
    return stage_labels(scan_text_files(spark, input_uri), output_path)


JOBS = {
    "immigration": job_immigration,
    "demographics": job_demographics,
    "temperature": job_temperature,
    "labels": job_labels,
}
