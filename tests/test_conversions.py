"""Lenient conversions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starmart.functions import conversions as cv


def values(spark, rows, schema, expr):
    df = spark.createDataFrame([(v,) for v in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_number_to_int_truncates_and_nulls_bad_values(spark):
    got = values(spark, [2.9, -2.9, math.nan, 3e10, None], "x double", cv.number_to_int("x"))
    assert got == [2, -2, None, None, None]


def test_number_to_long_keeps_large_ids(spark):
    got = values(spark, [55000000001.0, math.nan, 1e30], "x double", cv.number_to_long("x"))
    assert got == [55000000001, None, None]


def test_text_to_int_drops_fraction(spark):
    got = values(spark, ["12.7", "-12.7", "007", ".5", " 42 ", "\t8\t"], "x string", cv.text_to_int("x"))
    assert got == [12, -12, 7, 0, 42, 8]


def test_text_to_int_rejects_malformed(spark):
    got = values(spark, ["x", "1e3", "1,000", "3000000000", "", None, "n/a", "-"], "x string", cv.text_to_int("x"))
    assert got == [None] * 8


def test_sas_days_to_date(spark):
    got = values(spark, [0.0, 20545.0, 1.9, -0.5], "x double", cv.sas_days_to_date("x"))
    assert got == [dt.date(1960, 1, 1), dt.date(2016, 4, 1), dt.date(1960, 1, 2), dt.date(1959, 12, 31)]


def test_sas_days_to_date_nulls_undecodable(spark):
    got = values(spark, [None, math.nan, 1e12, -1e12], "x double", cv.sas_days_to_date("x"))
    assert got == [None] * 4


def test_text_to_date(spark):
    rows = ["1743-11-01", "2013-9", "2013-02-30", "1850-7", "1850-13-01", "1850/07/01", " 1850-07-01 ", "2013"]
    got = values(spark, rows, "x string", cv.text_to_date("x"))
    assert got == [
        dt.date(1743, 11, 1), dt.date(2013, 9, 1), None, dt.date(1850, 7, 1), None, None, dt.date(1850, 7, 1), None,
    ]


def test_text_to_float_rounds_to_32_bits(spark):
    got = values(spark, ["33.8", "33.80", " 2.25 ", "n/a", "1e3", None], "x string", cv.text_to_float("x"))
    assert got[0] == got[1] == pytest.approx(33.8, rel=1e-7)
    assert got[0] != 33.8  # a 32-bit value, widened
    assert got[2] == 2.25
    assert got[3:] == [None, None, None]


def test_eight_digit_dates(spark):
    ymd = values(spark, ["20160429", "20160230", "2016042", None], "x string", cv.yyyymmdd_to_date("x"))
    assert ymd == [dt.date(2016, 4, 29), None, None, None]
    mdy = values(spark, ["04292016", "D/S", "00000000", "12319999"], "x string", cv.mmddyyyy_to_date("x"))
    assert mdy == [dt.date(2016, 4, 29), None, None, dt.date(9999, 12, 31)]


def test_digits_to_long(spark):
    got = values(spark, ["17896", " 42 ", "17,896", "12.0", "n/a", None], "x string", cv.digits_to_long("x"))
    assert got == [17896, 42, None, None, None, None]


def test_conversions_run_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = values(spark, ["x", "12.7"], "x string", cv.text_to_int("x"))
        assert got == [None, 12]
        assert values(spark, [math.nan], "x double", cv.number_to_int("x")) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
