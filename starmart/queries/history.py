"""Queries over the history of records, ports and temperature series, and over the joined star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import deliveries
from starmart.plans import arrivals as arrival_plans, cities, climate, drift, forecasts, mart, publication, star, stays
from starmart.session import materialise, scratch_path
from starmart.sources import inputs


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(inputs.table_path(root, name))


def load_arrivals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Load each reporting month as a delivery of its own into new tables; returns the fact table."""
    table_root = scratch_path(spark, "monthly_loads")
    deliveries.load_by_month(inputs.read_arrivals(spark, root), table_root)
    return deliveries.read_loaded(spark, table_root, star.FACT_IMMIGRATION)


def arrival_record_versions(spark: SparkSession, root: str) -> DataFrame:
    return stays.arrival_record_versions(arrival_plans.current_record_columns(inputs.read_arrivals(spark, root)))


def visitors_present_per_day(spark: SparkSession, root: str) -> DataFrame:
    current = arrival_plans.latest_filing_per_record(arrival_plans.current_record_columns(inputs.read_arrivals(spark, root)))
    # Written out, as the states and their stays are two passes.
    return stays.visitors_present_per_day(materialise(current, "current_arrivals"))


def overstay_rate_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    return stays.overstay_rate_by_visa_type(inputs.read_arrivals(spark, root), "2017-03-31")


def extend_us_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return climate.extend_us_temperatures(inputs.read_temperatures(spark, root), _read(spark, root, "us_temperatures"))


def state_arrivals_per_month_with_climate(spark: SparkSession, root: str) -> DataFrame:
    return mart.state_arrivals_per_month_with_climate(inputs.read_arrivals(spark, root), _read(spark, root, "us_temperatures"))


def port_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.port_monthly_series(inputs.read_arrivals(spark, root), _read(spark, root, "arrivals_history"))


def backtest_port_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.backtest_port_forecast(_read(spark, root, "arrivals_history"), 2015)


def visit_mart(spark: SparkSession, root: str) -> DataFrame:
    """The wide table of visits; the dimensions take part without their ids, which it does not show."""
    arrivals, label_files = inputs.read_arrivals(spark, root), inputs.read_label_files(spark, root)
    city_code = star.city_code(label_files)
    population = cities.port_city_demographics(arrivals, city_code, inputs.read_demographics(spark, root))
    return mart.visit_mart(
        star.fact_immigration(arrivals), star.personal_rows(arrivals), star.airline_rows(arrivals),
        city_code, star.state_code(label_files), star.country_code(label_files), population, _read(spark, root, "us_temperatures"),
    )


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """All references of the arrival tables; they are built without their ids, which nothing refers to."""
    arrivals, label_files = inputs.read_arrivals(spark, root), inputs.read_label_files(spark, root)
    return mart.check_references({
        "fact_immigration": arrival_plans.fact_rows(arrivals),
        "dim_immigration_personal": star.personal_rows(arrivals).distinct(),
        "dim_immigration_airline": star.airline_rows(arrivals).distinct(),
        "city_code": star.city_code(label_files),
        "state_code": star.state_code(label_files),
        "country_code": star.country_code(label_files),
    })


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.delivery_drift(_read(spark, root, "arrivals"))


def seasonally_adjusted_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.seasonally_adjusted_arrivals(port_monthly_series(spark, root))


def global_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return climate.global_temperature_anomaly(inputs.read_temperatures(spark, root))


def city_dimension(spark: SparkSession, root: str) -> DataFrame:
    label_files = inputs.read_label_files(spark, root)
    return cities.city_dimension(
        star.city_code(label_files), star.state_code(label_files), inputs.read_demographics(spark, root), _read(spark, root, "us_temperatures")
    )


def publishable_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    return publication.publishable_arrival_counts(inputs.read_arrivals(spark, root))
