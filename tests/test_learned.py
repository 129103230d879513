"""Forecasts, models and name links, checked on inputs with known answers and by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from starmart.plans import forecasts, matching
from starmart.sources import inputs

SAS_EPOCH = dt.date(1960, 1, 1)


def sas_day(d: dt.date) -> float:
    return float((d - SAS_EPOCH).days)


def arrivals_frame(spark, rows):
    """Made-up arrival rows with the columns the plans read."""
    schema = (
        "cicid double, i94port string, arrdate double, depdate double, i94addr string, i94visa double, "
        "i94cit double, i94mode double, i94bir double, gender string, visatype string, dtaddto string"
    )
    return spark.createDataFrame(rows, schema).withColumn("dtadfile", F.lit("20160101"))


def test_port_forecast_extends_a_straight_line(spark):
    rows, cicid = [], 0
    for month in range(1, 7):
        for _ in range(10 * month):  # 10, 20, ..., 60 records
            cicid += 1
            rows.append((float(cicid), "PA", sas_day(dt.date(2016, month, 5)), None, "QA", 1.0, 100.0, 1.0, 30.0, "F", "B2", None))
    got = forecasts.forecast_port_arrivals(arrivals_frame(spark, rows), horizon=2).orderBy("forecast_month").collect()
    assert [r["forecast_month"] for r in got] == [dt.date(2016, 7, 1), dt.date(2016, 8, 1)]
    # Months 1 to 6 spread by 17.5 around their mean, so a slope of 10 is damped to 175 / 18.5.
    assert [round(r["forecast_arrivals"], 6) for r in got] == [round(35 + 175 / 18.5 * steps, 6) for steps in (3.5, 4.5)]
    assert all(r["n_months"] == 6 for r in got)


def test_port_forecast_counts_empty_months_as_zero(spark):
    rows = [(1.0, "PB", sas_day(dt.date(2016, 1, 2)), None, None, 1.0, 1.0, 1.0, 1.0, "M", "B1", None),
            (2.0, "PB", sas_day(dt.date(2016, 3, 2)), None, None, 1.0, 1.0, 1.0, 1.0, "M", "B1", None)]
    got = forecasts.forecast_port_arrivals(arrivals_frame(spark, rows), horizon=1).collect()
    # History 1, 0, 1: a flat least-squares line at 2/3.
    assert got[0]["n_months"] == 3 and math.isclose(got[0]["forecast_arrivals"], 2 / 3)


def test_temperature_forecast_follows_season_and_trend(spark):
    rows = []
    for year in range(1980, 2014):
        for month in range(1, 13):
            value = 10 + 8 * math.sin(2 * math.pi * month / 12) + 0.03 * (year - 1980)
            rows.append((f"{year}-{month:02d}-01", f"{value:.4f}", "0.1", "Test City", "Nowhere", "1N", "1E"))
    temps = spark.createDataFrame(
        rows, "dt string, AverageTemperature string, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string"
    )
    got = {r["dt"]: r["forecast_temperature"] for r in forecasts.temperature_forecast(temps, horizon=12).collect()}
    assert sorted(got) == [dt.date(2014, m, 1) for m in range(1, 13)]
    for d, v in got.items():
        expected = 10 + 8 * math.sin(2 * math.pi * d.month / 12) + 0.03 * (2014 - 1980)
        assert abs(v - expected) < 0.05


def test_name_keys_fold_case_accents_and_abbreviations(spark):
    names = ["St. Louis", "SAINT  LOUIS", "Ft Worth", "fort worth", "Zürich", "ZURICH", "Mt. Vernon "]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(matching.name_key(F.col("n"))).collect()]
    assert keys == ["SAINT LOUIS", "SAINT LOUIS", "FORT WORTH", "FORT WORTH", "ZURICH", "ZURICH", "MOUNT VERNON"]


def test_ports_link_to_cities_despite_spelling(spark):
    ports = spark.createDataFrame([("P1", "ST. LOUIS, MO"), ("P2", "SPRINGFEILD, IL"), ("P3", "NOWHERE, ZZ"), ("P4", "TORONTO")], "code string, city string")
    # Made-up demographics and temperature names: an abbreviation, a misspelling, and an unrelated city.
    demo = spark.createDataFrame([(" Saint Louis", "MO"), ("Springfield", "IL"), ("Springfield", "MA")], "City string, StateCode string")
    temps = spark.createDataFrame([("Saint Louis", "United States"), ("Springfield", "United States")], "City string, Country string")
    got = {r["port_code"]: r for r in matching.match_city_names(ports, demo, temps).collect()}
    assert set(got) == {"P1", "P2", "P3", None}
    assert (got["P1"]["demographics_city"], got["P1"]["demographics_match"]) == ("Saint Louis", "exact")
    assert (got["P1"]["temperature_city"], got["P1"]["temperature_match"]) == ("Saint Louis", "exact")
    assert (got["P2"]["demographics_city"], got["P2"]["demographics_match"]) == ("Springfield", "misspelled")
    assert got["P3"]["demographics_city"] is None
    # Springfield, MA has no port; its temperature name is also that of Springfield, IL.
    assert (got[None]["demographics_city"], got[None]["state_code"]) == ("Springfield", "MA")
    assert [got[p]["temperature_shared"] for p in ("P1", "P2", "P3", None)] == [False, True, None, True]


def test_misspelled_names_link_whatever_letter_is_wrong(spark):
    # Made-up misspellings: a changed first letter, a temperature name without one of its letters.
    ports = spark.createDataFrame([("P1", "KLEVELAND, OH"), ("P2", "DAYTON, OH"), ("P3", "LIMA, OH")], "code string, city string")
    demo = spark.createDataFrame([("Cleveland", "OH"), ("Dayton", "OH"), ("Layton", "OH"), ("Lime", "OH"), (None, "OH")], "City string, StateCode string")
    temps = spark.createDataFrame([("Clevland", "United States"), ("Dayton", "United States"), (None, "United States")], "City string, Country string")
    got = {(r["port_code"], r["demographics_city"]): (r["demographics_match"], r["temperature_city"], r["temperature_match"])
           for r in matching.match_city_names(ports, demo, temps).collect()}
    assert got == {
        ("P1", "Cleveland"): ("misspelled", "Clevland", "misspelled"),
        ("P2", "Dayton"): ("exact", "Dayton", "exact"),
        ("P3", None): (None, None, None),  # names under five letters must agree whole
        (None, "Layton"): (None, None, None),  # Dayton is a place of its own, not a misspelling
        (None, "Lime"): (None, None, None),
    }


def test_close_names_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up names over three letters, so that many lie within the allowed edits.
    draw = lambda: "".join(rng.choices("ABC", k=rng.randint(3, 12)))
    places, names = {draw() for _ in range(400)}, {draw() for _ in range(400)}

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    expected = {p: (p, "exact") for p in places & names}
    for p in places - names:
        near = [(edits(p, n), n) for n in names - places if edits(p, n) <= min(2, len(p) // 5, len(n) // 5)]
        if near:
            expected[p] = (min(near)[1], "misspelled")
    frame = spark.createDataFrame([(n, n) for n in names], "key string, name string")
    got = matching.closest_names(spark.createDataFrame([(p,) for p in places], "key string"), frame).collect()
    assert {r["key"]: (r["name"], r["match"]) for r in got} == expected
    assert sum(match == "misspelled" for _, match in expected.values()) > 50


def test_port_forecasts_start_after_the_recorded_period(spark):
    # Made-up arrivals: port PA ends in March, port PB goes on until June.
    ends = [("PA", 3), ("PB", 6)]
    rows = [(float(10 * m + len(p)), p, sas_day(dt.date(2016, m, 5)), None, "QA", 1.0, 1.0, 1.0, 1.0, "F", "B2", None) for p, last in ends for m in range(1, last + 1)]
    got = forecasts.forecast_port_arrivals(arrivals_frame(spark, rows), horizon=2).collect()
    assert {(r["port_code"], r["forecast_month"].month) for r in got} == {(p, m) for p in ("PA", "PB") for m in (7, 8)}


def test_every_temperature_series_gets_a_full_forecast(spark, sf0001):
    got = forecasts.temperature_forecast(inputs.read_temperatures(spark, sf0001))
    assert got.count() > 0
    assert got.where(F.col("forecast_temperature").isNull()).count() == 0


def test_backtests_learn_from_earlier_years_only(spark, sf001):
    history = spark.read.parquet(os.path.join(sf001, "arrivals_history.parquet"))
    rows = {(r["port_code"], r["month"]): r for r in forecasts.backtest_port_forecast(history).collect()}
    error = lambda c: sum(abs(r[c] - r["actual"]) for r in rows.values())
    assert error("forecast") < error("year_before")
    assert all(r["forecast"] >= 0 for r in rows.values())
    assert len(rows) == 12 * history.where("i94yr < 2015").select("i94port").distinct().count()
    # Made-up later lines change what happened, not what was forecast.
    later = history.where("i94yr < 2015").unionByName(history.where("i94yr = 2014").withColumns({"i94yr": F.lit(2015.0), "count": F.lit(1e6)}))
    changed = {(r["port_code"], r["month"]): r for r in forecasts.backtest_port_forecast(later).collect()}
    assert {k: r["forecast"] for k, r in changed.items()} == {k: r["forecast"] for k, r in rows.items()}
    assert forecasts.backtest_port_forecast(history.limit(0)).count() == 0
