"""Approximate profiles: sketches instead of exact distinct counts and quantiles.

HyperLogLog sketches (``hll_sketch_agg``) and the Greenwald-Khanna style
``percentile_approx`` are partial aggregates: every task builds a small
sketch and only sketches are shuffled, so hot groups cost no more than cold
ones and memory per group is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import number_to_int
from starmart.plans.climate import month_readings
from starmart.plans.fields import stay_days

# Base-two logarithm of the number of buckets in a distinct-count sketch.
SKETCH_SIZE = 14
# Accuracy of percentile_approx: the rank error is at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> Column:
    """Estimated number of distinct non-null values, as an aggregate."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_SIZE)).cast("double")


def approx_distinct_travellers_per_port(arrivals: DataFrame) -> DataFrame:
    """Estimated distinct record ids per port of entry."""
    return arrivals.groupBy(F.col("i94port").alias("port_code")).agg(approx_distinct("cicid").alias("approx_arrivals"))


def approx_column_profile(arrivals: DataFrame) -> DataFrame:
    """Per column: rows, exact nulls (NaN is not null) and estimated distinct non-null values, in one pass."""
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(c).isNull()).alias("n_null"),
            approx_distinct(c).alias("approx_distinct"),
        )
        for c in arrivals.columns
    ]
    return arrivals.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def approx_stay_quantiles(arrivals: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay length per visa purpose."""
    stays = (
        arrivals.distinct()
        .select(number_to_int("i94visa").alias("visa"), stay_days().alias("stay"))
        .where(F.col("stay").isNotNull())
    )
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    per_visa = stays.groupBy("visa").agg(F.count(F.lit(1)).alias("n_with_stay"), q.alias("_q"))
    return per_visa.select(
        "visa",
        "n_with_stay",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_ports(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports holding at least ``min_share`` of all rows, with their row counts.

    Per-port counts are exact here (a partial aggregate is as cheap as a
    sketch for a count); the total is a scalar subquery, not a join.
    """
    total = arrivals.select(F.count(F.lit(1))).scalar()
    counts = arrivals.groupBy(F.col("i94port").alias("port_code")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= total * min_share).select(
        "port_code", F.col("_rows").cast("double").alias("approx_rows")
    )


def sample_arrivals_by_state(arrivals: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, so every state is sampled at that rate.

    A hash of the row's file, its place there and the seed decides, so the
    same seed and files give the same sample however the files are split into
    tasks. ``arrivals`` must come straight from a Parquet scan.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return arrivals.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000)


def approx_median_temperature_per_country(temperatures: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median month reading per country over all its series."""
    readings = month_readings(temperatures)
    return readings.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("reading", 0.5, accuracy).cast("double").alias("approx_median"),
    )


__all__ = [
    "approx_column_profile",
    "approx_distinct_travellers_per_port",
    "approx_median_temperature_per_country",
    "approx_stay_quantiles",
    "approx_top_ports",
    "sample_arrivals_by_state",
]
