"""Command-line entry point, as for ``spark-submit``: one staging job, all of them, or staging and loading.

Usage::

    starmart immigration --input_path s3a://bucket/sas_data --output_path s3a://bucket/staged
    starmart stage --arrivals ... --demographics ... --temperatures ... --labels ... --output_path ...
    starmart load  --arrivals ... --demographics ... --temperatures ... --labels ... --output_path ... --database sales

All arguments are checked before any data is read or written.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.staging import JOBS, stage_star_schema
from starmart.jobs.warehouse import load_star_schema
from starmart.sources.inputs import read_source_files

SOURCES = {
    "arrivals": "arrival records (Parquet)",
    "demographics": "city demographics (text with semicolons)",
    "temperatures": "city temperatures (text with commas)",
    "labels": "format files",
}


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="starmart", description="Stage and load the star schema.")
    commands = parser.add_subparsers(dest="command", required=True)
    output = {"required": True, "help": "root folder or URI of the staged tables"}
    for job in sorted(JOBS):
        one = commands.add_parser(job, help=f"run the {job} staging job")
        one.add_argument("--input_path", required=True, help="input file, folder or URI")
        one.add_argument("--output_path", **output)
    for command, what in (("stage", "stage all nine tables"), ("load", "stage all nine tables and load them into catalog tables")):
        full = commands.add_parser(command, help=what)
        for source, kind in SOURCES.items():
            full.add_argument(f"--{source}", required=True, help=f"path or URI of the {kind}")
        full.add_argument("--output_path", **output)
    full.add_argument("--database", required=True, help="catalog database to load into")
    full.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    full.add_argument("--database_location", help="folder or URI of a new database")
    return parser.parse_args(list(argv))


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run the command in ``argv`` on the given session; returns its manifest or load report.

    A bad argument raises ``SystemExit`` before anything is read.
    """
    args = parse_args(argv)
    if args.command in JOBS:
        return JOBS[args.command](spark, args.input_path, args.output_path)
    inputs = read_source_files(spark, args.arrivals, args.demographics, args.temperatures, args.labels)
    if args.command == "stage":
        return stage_star_schema(inputs, args.output_path)
    return load_star_schema(inputs, args.output_path, args.database, args.mode, args.database_location)


def main(argv: Sequence[str] | None = None) -> int:
    """Run and show the result; the exit status is 1 if a load was refused, and a failed job raises."""
    args = list(sys.argv[1:] if argv is None else argv)
    parse_args(args)
    spark = SparkSession.builder.appName("starmart").getOrCreate()
    report = run(spark, args)
    report.show(truncate=False)
    return int("loaded" in report.columns and report.where("NOT loaded").limit(1).count() > 0)
