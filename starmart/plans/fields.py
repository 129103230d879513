"""Derived fields shared by the analytic plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import is_present, month_start, sas_days_to_date, trim_space, yyyymmdd_to_date


def arrival_date() -> Column:
    """Arrival date decoded from the SAS day count ``arrdate``."""
    return sas_days_to_date("arrdate")


def departure_date() -> Column:
    return sas_days_to_date("depdate")


def arrival_month() -> Column:
    """First day of the arrival month."""
    return month_start(arrival_date())


def filed_date() -> Column:
    """``dtadfile`` read as ``YYYYMMDD``."""
    return yyyymmdd_to_date("dtadfile")


def distinct_records() -> Column:
    """Distinct arrival records in a group: a record id counts once per group."""
    return F.count_distinct("cicid")


def stay_days() -> Column:
    """``floor(depdate) - floor(arrdate)`` when both are present and depdate >= arrdate."""
    has_stay = is_present("arrdate") & is_present("depdate") & (F.col("depdate") >= F.col("arrdate"))
    return F.when(has_stay, (F.floor("depdate") - F.floor("arrdate")).cast("int"))


def label_city() -> Column:
    """City part of a port label ``CITY, ST``: trimmed text before the last comma."""
    return trim_space(F.regexp_extract(F.col("city"), r"^(.*),[^,]*$", 1))


def label_state() -> Column:
    """State part of a port label ``CITY, ST``: trimmed text after the last comma."""
    return trim_space(F.regexp_extract(F.col("city"), r",([^,]*)$", 1))


def domestic_ports(city_code: DataFrame) -> DataFrame:
    """Ports whose label has a comma: ``port_code``, ``city``, ``state_code``."""
    return city_code.where(F.col("city").contains(",")).select(
        F.col("code").alias("port_code"), label_city().alias("city"), label_state().alias("state_code")
    )
