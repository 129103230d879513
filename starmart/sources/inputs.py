"""The four raw inputs of the star schema and how to load them.

A data root holds one Parquet data set per input, named ``arrivals``,
``demographics``, ``temperatures`` and ``label_files`` (``<root>/<name>.parquet``).
The demographics and temperatures data sets carry the same text columns as
the CSV files they stand for; ``label_files`` holds one row per format file
(``file_name``, ``modified_at``, ``body``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.readers import require_columns, scan_csv, scan_csv_delimited, scan_parquet, scan_text_files

# Arrival columns the staging jobs use.
ARRIVAL_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94visa", "biryear", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
)
# Demographics columns the staging jobs use.
DEMOGRAPHICS_COLUMNS = (
    "City", "State", "MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn",
    "Race", "MedianAge", "AverageHouseholdSize",
)
# Temperature columns the staging job uses.
TEMPERATURE_COLUMNS = ("dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country")


@dataclass(frozen=True)
class StarInputs:
    """Raw inputs of one staging run, as DataFrames."""

    arrivals: DataFrame
    demographics: DataFrame
    temperatures: DataFrame
    label_files: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "arrivals"), ARRIVAL_COLUMNS)


def read_demographics(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "demographics"), DEMOGRAPHICS_COLUMNS)


def read_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "temperatures"), TEMPERATURE_COLUMNS)


def read_label_files(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "label_files"), ("file_name", "body"))


def read_inputs(spark: SparkSession, root: str) -> StarInputs:
    """The four inputs from a data root of Parquet data sets."""
    return StarInputs(
        arrivals=read_arrivals(spark, root),
        demographics=read_demographics(spark, root),
        temperatures=read_temperatures(spark, root),
        label_files=read_label_files(spark, root),
    )


def read_source_files(
    spark: SparkSession,
    arrivals_path: str,
    demographics_csv: str,
    temperatures_csv: str,
    labels_uri: str,
) -> StarInputs:
    """The four inputs in their delivered formats: Parquet, ';' CSV, ',' CSV and SAS text."""
    return StarInputs(
        arrivals=scan_parquet(spark, arrivals_path, ARRIVAL_COLUMNS),
        demographics=scan_csv_delimited(spark, demographics_csv, ";", DEMOGRAPHICS_COLUMNS),
        temperatures=scan_csv(spark, temperatures_csv, ",", TEMPERATURE_COLUMNS),
        label_files=require_columns(scan_text_files(spark, labels_uri), ("file_name", "body"), labels_uri),
    )
