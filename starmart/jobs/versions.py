"""Publishing staged tables as versions that readers switch to at once.

Every version is a folder of its own, written once and never changed. Which
one is current is a log of switches, each a folder with one row; the newest
finished one holds. A switch is the last step of a publication, so readers
find the earlier version until all nine tables are there, and a publication
that stopped leaves nothing they can see. Going back to an earlier version is
another switch and stages nothing.

One publication runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.staging import stage_star_schema
from starmart.sinks.files import read_staged
from starmart.sinks.folders import children, is_finished
from starmart.sources.inputs import StarInputs

VERSION, SWITCH = "version-", "switch-"
MANIFEST = "manifest"


class UnknownVersion(LookupError):
    """Raised when a version is asked for that was never published."""


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    return sorted(int(n.removeprefix(prefix)) for n in children(spark, root) if n.startswith(prefix))


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions whose publication ran to its end."""
    return [n for n in _numbers(spark, root, VERSION) if is_finished(spark, f"{root}/{VERSION}{n}/{MANIFEST}")]


def current_version(spark: SparkSession, root: str) -> int:
    """The version that readers see now."""
    for n in reversed(_numbers(spark, root, SWITCH)):
        if is_finished(spark, f"{root}/{SWITCH}{n}"):
            return spark.read.schema("version int").parquet(f"{root}/{SWITCH}{n}").first()[0]
    raise UnknownVersion(f"nothing has been published under {root}")


def switch_to(spark: SparkSession, root: str, version: int) -> None:
    """Make a published version the current one."""
    if version not in published_versions(spark, root):
        raise UnknownVersion(f"{root} has no version {version}")
    number = max([0, *_numbers(spark, root, SWITCH)]) + 1
    spark.range(1).select(F.lit(version).cast("int").alias("version")).write.parquet(f"{root}/{SWITCH}{number}")


def publish_star_schema(inputs: StarInputs, root: str) -> int:
    """Stage all nine tables as a new version under ``root`` and switch to it; returns its number.

    A number that a stopped publication had taken is not used again.
    """
    spark = inputs.arrivals.sparkSession
    version = max([0, *_numbers(spark, root, VERSION)]) + 1
    folder = f"{root}/{VERSION}{version}"
    manifest = stage_star_schema(inputs, folder)
    # Written last: it makes the version complete.
    manifest.coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    switch_to(spark, root, version)
    return version


def read_version(spark: SparkSession, root: str, tables: list[str], version: int | None = None) -> dict[str, DataFrame]:
    """Tables of one version, the current one by default; all come from the same version, whatever is published meanwhile."""
    version = current_version(spark, root) if version is None else version
    if version not in published_versions(spark, root):
        raise UnknownVersion(f"{root} has no version {version}")
    return {t: read_staged(spark, f"{root}/{VERSION}{version}", t) for t in tables}


def version_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``(version, table_name, n_rows, is_current)`` of every published version."""
    current, found = current_version(spark, root), published_versions(spark, root)
    rows = None
    for n in found:
        one = spark.read.parquet(f"{root}/{VERSION}{n}/{MANIFEST}").select(F.lit(n).cast("int").alias("version"), "table_name", "n_rows", F.lit(n == current).alias("is_current"))
        rows = one if rows is None else rows.unionByName(one)
    return rows
