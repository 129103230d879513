"""Analytic queries over arrivals, temperatures, demographics and code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import approx, arrivals as arrival_plans, cities, climate, linkage, quality, star
from starmart.session import scratch_path
from starmart.sources import inputs
from starmart.streaming.arrivals import current_records_table


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return inputs.read_arrivals(spark, root)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return inputs.read_label_files(spark, root)


def arrivals_per_state_year(spark: SparkSession, root: str) -> DataFrame:
    facts = arrival_plans.fact_rows(_arrivals(spark, root))
    return arrival_plans.arrivals_per_state_year(facts, star.state_code(_labels(spark, root)))


def arrivals_per_port_month(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.arrivals_per_port_month(_arrivals(spark, root), star.city_code(_labels(spark, root)))


def top_ports_per_month(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.top_ports_per_month(_arrivals(spark, root), 10)


def arrivals_by_citizenship(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.arrivals_by_citizenship(_arrivals(spark, root), star.country_code(_labels(spark, root)))


def visa_mix_per_state(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.visa_mix_per_state(_arrivals(spark, root))


def travel_mode_share_per_month(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.travel_mode_share_per_month(arrival_plans.fact_rows(_arrivals(spark, root)))


def stay_length_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.stay_length_by_visa_type(_arrivals(spark, root))


def overstay_report(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.overstay_report(_arrivals(spark, root), "2017-03-31")


def fact_with_labels(spark: SparkSession, root: str) -> DataFrame:
    label_files = _labels(spark, root)
    return arrival_plans.fact_with_labels(
        star.fact_immigration(_arrivals(spark, root)), star.city_code(label_files), star.state_code(label_files)
    )


def arrivals_rollup(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.arrivals_rollup(arrival_plans.fact_rows(_arrivals(spark, root)))


def upsert_arrivals_by_cicid(spark: SparkSession, root: str) -> DataFrame:
    """Merge all arrival records into a new keyed current table; returns the table."""
    table = current_records_table(spark, scratch_path(spark, "current_arrivals"))
    table.merge(arrival_plans.current_record_columns(_arrivals(spark, root)))
    return table.read()


def validate_arrivals(spark: SparkSession, root: str) -> DataFrame:
    label_files = _labels(spark, root)
    work = scratch_path(spark, "validated")
    return quality.validate_arrivals(
        _arrivals(spark, root), star.city_code(label_files), star.state_code(label_files), work
    )


def admission_number_narrowing(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.admission_number_narrowing(_arrivals(spark, root))


def traveller_linkage(spark: SparkSession, root: str) -> DataFrame:
    return linkage.traveller_linkage(_arrivals(spark, root))


def repeat_travellers(spark: SparkSession, root: str) -> DataFrame:
    return linkage.repeat_travellers(_arrivals(spark, root))


def port_day_outliers(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.port_day_outliers(_arrivals(spark, root))


def port_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.port_rank_within_state(_arrivals(spark, root), star.city_code(_labels(spark, root)))


def cumulative_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.cumulative_arrivals_by_state(_arrivals(spark, root))


def port_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.port_month_over_month(_arrivals(spark, root))


def busiest_flights(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.busiest_flights(_arrivals(spark, root), 20)


def airline_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.airline_monthly_volume(_arrivals(spark, root))


def age_gender_profile(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.age_gender_profile(_arrivals(spark, root))


def top_visa_type_per_citizenship(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.top_visa_type_per_citizenship(_arrivals(spark, root))


def residence_vs_citizenship(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.residence_vs_citizenship(_arrivals(spark, root), star.country_code(_labels(spark, root)))


def late_filing_report(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.late_filing_report(_arrivals(spark, root))


def duplicate_cicid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.duplicate_cicid_conflicts(_arrivals(spark, root))


def unknown_port_codes(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.unknown_port_codes(_arrivals(spark, root), star.city_code(_labels(spark, root)))


def invalid_state_codes(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.invalid_state_codes(_arrivals(spark, root), star.state_code(_labels(spark, root)))


def sas_date_audit(spark: SparkSession, root: str) -> DataFrame:
    return arrival_plans.sas_date_audit(_arrivals(spark, root))


def monthly_climate_normals(spark: SparkSession, root: str) -> DataFrame:
    return climate.monthly_climate_normals(inputs.read_temperatures(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_anomalies(inputs.read_temperatures(spark, root))


def temperature_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_gap_fill(inputs.read_temperatures(spark, root))


def city_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return climate.city_temperature_trend(inputs.read_temperatures(spark, root))


def warmest_month_per_city(spark: SparkSession, root: str) -> DataFrame:
    return climate.warmest_month_per_city(inputs.read_temperatures(spark, root))


def country_yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_yearly_temperature(inputs.read_temperatures(spark, root))


def temperature_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return climate.temperature_series_coverage(inputs.read_temperatures(spark, root))


def arrival_month_climate(spark: SparkSession, root: str) -> DataFrame:
    return cities.arrival_month_climate(
        _arrivals(spark, root), star.city_code(_labels(spark, root)), inputs.read_temperatures(spark, root)
    )


def demographics_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return cities.demographics_state_summary(inputs.read_demographics(spark, root))


def race_share_per_city(spark: SparkSession, root: str) -> DataFrame:
    return cities.race_share_per_city(inputs.read_demographics(spark, root))


def port_city_demographics(spark: SparkSession, root: str) -> DataFrame:
    return cities.port_city_demographics(
        _arrivals(spark, root), star.city_code(_labels(spark, root)), inputs.read_demographics(spark, root)
    )


def state_arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return cities.state_arrivals_per_capita(
        _arrivals(spark, root), star.state_code(_labels(spark, root)), inputs.read_demographics(spark, root)
    )


def approx_distinct_travellers_per_port(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_travellers_per_port(_arrivals(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_column_profile(_arrivals(spark, root))


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_stay_quantiles(_arrivals(spark, root))


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_ports(_arrivals(spark, root), 0.01)


def sample_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_arrivals_by_state(_arrivals(spark, root), 0.01, seed=42)


def approx_median_temperature_per_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_temperature_per_country(inputs.read_temperatures(spark, root))


def arrivals_per_mode_name(spark: SparkSession, root: str) -> DataFrame:
    facts = arrival_plans.fact_rows(_arrivals(spark, root))
    return arrival_plans.arrivals_per_mode_name(facts, star.mode_code_table(_labels(spark, root)))


def port_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    ports = star.port_dimension(star.city_code(_labels(spark, root)))
    return arrival_plans.port_state_mismatch(_arrivals(spark, root), ports)
