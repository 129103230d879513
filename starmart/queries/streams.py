"""Streaming queries: the arrivals data set read as a stream of Parquet files.

Checkpoints and sinks go to a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import star
from starmart.session import scratch_path
from starmart.sources import inputs
from starmart.streaming import arrivals as streams


def _stream(spark: SparkSession, root: str) -> DataFrame:
    # As a pattern, the path may name a single file as well as a folder of files.
    path = inputs.table_path(root, "arrivals")
    return streams.arrivals_stream(spark, f"{path[:-1]}[{path[-1]}]", inputs.read_arrivals(spark, root).schema)


def stream_fact_immigration(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream_fact")
    return streams.stream_fact_immigration(_stream(spark, root), f"{work}/sink", f"{work}/checkpoint")


def stream_arrivals_per_port_day(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream_port_day")
    return streams.stream_arrivals_per_port_day(_stream(spark, root), f"{work}/result", f"{work}/checkpoint")


def stream_first_filing_per_cicid(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream_first_filing")
    return streams.stream_first_filing_per_cicid(_stream(spark, root), f"{work}/table", f"{work}/checkpoint")


def stream_merge_refilings(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream_current")
    return streams.stream_merge_refilings(_stream(spark, root), f"{work}/table", f"{work}/checkpoint")


def stream_validate_arrivals(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "stream_validate")
    label_files = inputs.read_label_files(spark, root)
    return streams.stream_validate_arrivals(
        _stream(spark, root),
        star.city_code(label_files),
        star.state_code(label_files),
        f"{work}/output",
        f"{work}/checkpoint",
    )
