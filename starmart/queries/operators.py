"""The reusable operators, each applied to the input tables as a query of its own.

These show each building block on real columns: the readers, the
projections and filters, the conversions, deduplication, later-wins
selection, line slicing and dense ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import conversions as cv
from starmart.functions import labels as lb
from starmart.operators import columns, keys
from starmart.operators.lines import lines_from_bodies, slice_lines as slice_line_range
from starmart.plans.star import FACT_SOURCE_COLUMNS, parse_label_entries
from starmart.session import scratch_path
from starmart.sinks import files
from starmart.sources import inputs, readers

# Source names of the fact table's columns and the names the warehouse gives them.
FACT_RENAMES = {
    "cicid": "cic_id",
    "i94yr": "year",
    "i94mon": "month",
    "i94port": "city_code",
    "i94addr": "state_code",
    "arrdate": "arrival_date",
    "depdate": "departure_date",
    "i94mode": "mode",
    "i94visa": "visa",
}


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals Parquet data set with its stored schema."""
    return readers.scan_parquet(spark, inputs.table_path(root, "arrivals"), inputs.ARRIVAL_COLUMNS)


def write_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The city demographics written twice to one place (the second replaces the first), read back."""
    out = scratch_path(spark, "written")
    demographics = inputs.read_demographics(spark, root)
    files.write_parquet_overwrite(demographics, out, "demographics")
    files.write_parquet_overwrite(demographics, out, "demographics")
    return files.read_staged(spark, out, "demographics")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Arrival columns renamed to their warehouse names; other columns keep theirs."""
    return columns.rename_columns(inputs.read_arrivals(spark, root), FACT_RENAMES)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine raw visit columns of the fact table, in order."""
    return columns.select_columns(inputs.read_arrivals(spark, root), list(FACT_SOURCE_COLUMNS))


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Temperature rows whose Country is exactly 'United States'."""
    return columns.filter_equals(inputs.read_temperatures(spark, root), "Country", "United States")


def add_literal(spark: SparkSession, root: str) -> DataFrame:
    """The raw visit columns with a constant ``country`` column."""
    visits = columns.select_columns(inputs.read_arrivals(spark, root), list(FACT_SOURCE_COLUMNS))
    return columns.add_literal(visits, "country", "United States")


def copy_column(spark: SparkSession, root: str) -> DataFrame:
    """The raw visit columns with a copy of the state of stay, as used for partition folders."""
    visits = columns.select_columns(inputs.read_arrivals(spark, root), list(FACT_SOURCE_COLUMNS))
    return columns.copy_column(visits, "i94addr", "state_code_partition")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records with exact copies removed (nulls and NaN compare equal)."""
    return keys.distinct_rows(inputs.read_arrivals(spark, root))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (port, state of stay) pairs of the arrivals, numbered 0..n-1 in column order."""
    pairs = inputs.read_arrivals(spark, root).select(F.col("i94port").alias("port_code"), F.col("i94addr").alias("state_code"))
    return keys.with_dense_id(pairs, "pair_id", ["port_code", "state_code"], deduplicate=True)


def last_value_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per (block, code) of the format files: the label of its last occurrence by (file, line)."""
    entries = parse_label_entries(inputs.read_label_files(spark, root))
    return keys.last_value_per_key(entries, ["block", "code"], "label", ["file_name", "line_no"])


def slice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines 11 to 298 of every format file."""
    return slice_line_range(lines_from_bodies(inputs.read_label_files(spark, root)), 11, 298)


def number_to_long(spark: SparkSession, root: str) -> DataFrame:
    arrivals = inputs.read_arrivals(spark, root)
    return arrivals.select("cicid", cv.number_to_long("cicid").alias("cic_id"))


def number_to_int(spark: SparkSession, root: str) -> DataFrame:
    arrivals = inputs.read_arrivals(spark, root)
    cols = ["i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94visa", "biryear"]
    return arrivals.select(*cols, *[cv.number_to_int(c).alias(f"{c}_int") for c in cols])


def number_to_float(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers narrowed to 32-bit floats (the precision loss the airline table avoids)."""
    return inputs.read_arrivals(spark, root).select("admnum", cv.number_to_float("admnum").alias("admnum_float"))


def sas_days_to_date(spark: SparkSession, root: str) -> DataFrame:
    arrivals = inputs.read_arrivals(spark, root)
    return arrivals.select(
        "arrdate", "depdate", cv.sas_days_to_date("arrdate").alias("arrival_date"), cv.sas_days_to_date("depdate").alias("departure_date")
    )


def text_to_int(spark: SparkSession, root: str) -> DataFrame:
    demographics = inputs.read_demographics(spark, root)
    cols = ["MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn"]
    return demographics.select(*cols, *[cv.text_to_int(c).alias(f"{c}_int") for c in cols])


def text_to_float(spark: SparkSession, root: str) -> DataFrame:
    demographics = inputs.read_demographics(spark, root)
    cols = ["MedianAge", "AverageHouseholdSize"]
    return demographics.select(*cols, *[cv.text_to_float(c).alias(f"{c}_float") for c in cols])


def text_to_date(spark: SparkSession, root: str) -> DataFrame:
    return inputs.read_temperatures(spark, root).select("dt", cv.text_to_date("dt").alias("date"))


def date_year(spark: SparkSession, root: str) -> DataFrame:
    return inputs.read_temperatures(spark, root).select("dt", F.year(cv.text_to_date("dt")).alias("year"))


def date_month(spark: SparkSession, root: str) -> DataFrame:
    return inputs.read_temperatures(spark, root).select("dt", F.month(cv.text_to_date("dt")).alias("month"))


def split_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every format file that is an entry, split into code and label."""
    lines = lines_from_bodies(inputs.read_label_files(spark, root))
    pairs = lines.select("file_name", "line_no", lb.split_key_value("line").alias("_kv")).where(F.col("_kv").isNotNull())
    return pairs.select("file_name", "line_no", "_kv.code", "_kv.label")


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The text before '=' of every line containing one, with white space and outer quotes removed."""
    lines = lines_from_bodies(inputs.read_label_files(spark, root)).where(F.col("line").contains("="))
    before = F.substring_index("line", "=", 1)
    return lines.select("file_name", "line_no", lb.strip_quotes(before).alias("code"))
