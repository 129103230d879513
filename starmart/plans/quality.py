"""Rule checks on raw arrival records, with quarantine of failing rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.conversions import is_present

# Rule names, in report order.
RULES = (
    "cicid_not_whole",
    "arrdate_missing",
    "depdate_before_arrdate",
    "port_unknown",
    "state_unknown",
    "birth_year_implausible",
)


def rule_checks(known_port: Column, known_state: Column) -> dict[str, Column]:
    """Each rule as a boolean column that is true when a row fails it."""
    cicid = F.col("cicid")
    return {
        "cicid_not_whole": ~is_present(cicid) | (cicid != F.floor(cicid)),
        "arrdate_missing": ~is_present("arrdate"),
        "depdate_before_arrdate": is_present("arrdate") & is_present("depdate") & (F.col("depdate") < F.col("arrdate")),
        "port_unknown": ~known_port,
        "state_unknown": F.col("i94addr").isNotNull() & ~known_state,
        "birth_year_implausible": is_present("biryear")
        & ((F.col("biryear") < 1900) | (is_present("i94yr") & (F.col("biryear") > F.col("i94yr")))),
    }


def with_failed_rules(arrivals: DataFrame, city_code: DataFrame, state_code: DataFrame) -> DataFrame:
    """Arrival rows plus ``failed_rules``, the names of the rules each row fails (possibly empty).

    The code tables are reduced to their distinct codes and joined to the
    rows; they hold one row per code, so no arrival row is repeated.
    """
    ports = city_code.select(F.col("code").alias("_port_code"), F.lit(True).alias("_port_known"))
    states = state_code.select(F.col("code").alias("_state_code"), F.lit(True).alias("_state_known"))
    joined = arrivals.join(ports, arrivals["i94port"] == ports["_port_code"], "left").join(
        states, arrivals["i94addr"] == states["_state_code"], "left"
    )
    checks = rule_checks(F.col("_port_known").isNotNull(), F.col("_state_known").isNotNull())
    failed = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return joined.select(*arrivals.columns, failed.alias("failed_rules"))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Per rule (all six, zero included): rows failing it and distinct record ids among them."""
    spark = flagged.sparkSession
    per_rule = (
        flagged.select("cicid", F.explode("failed_rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cicid").alias("n_records"))
    )
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    joined = rules.join(per_rule, "rule", "left")
    return joined.select(
        "rule",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


QUARANTINE = "quarantine"
CLEAN = "clean"


def with_outcome(flagged: DataFrame) -> DataFrame:
    """Add ``outcome``: 'quarantine' for rows failing any rule, 'clean' for the rest."""
    return flagged.withColumn("outcome", F.when(F.size("failed_rules") > 0, F.lit(QUARANTINE)).otherwise(F.lit(CLEAN)))


def write_outcomes(flagged: DataFrame, output_path: str) -> None:
    """Write all rows once, one folder per outcome (``outcome=quarantine``, ``outcome=clean``)."""
    with_outcome(flagged).write.mode("overwrite").partitionBy("outcome").parquet(output_path)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """The quarantined rows under an output folder (none when nothing failed)."""
    try:
        stored = spark.read.parquet(output_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "cicid double, failed_rules array<string>")
    return stored.where(F.col("outcome") == QUARANTINE)


def validate_arrivals(arrivals: DataFrame, city_code: DataFrame, state_code: DataFrame, output_path: str) -> DataFrame:
    """Check every raw row, write it once to its outcome folder (failing rows keep their rule names), count per rule.

    One pass over the arrivals writes both the quarantine (``outcome=quarantine``)
    and the clean rows (``outcome=clean``); the counts are taken from the
    quarantine as written, so they describe exactly what was set aside.
    """
    flagged = with_failed_rules(arrivals, city_code, state_code)
    write_outcomes(flagged, output_path)
    return rule_counts(read_quarantine(flagged.sparkSession, output_path))
