"""Analytic plans over city temperature series.

A series is one exact (City, Country, Latitude, Longitude) text combination.
Its *month readings* come from rows whose ``dt`` parses, with the reading
parsed as a double; when a month holds several distinct readings (copies,
respellings) the month reading is their mean. Every plan below starts from
:func:`month_readings`, a two-step aggregate: distinct (series, month,
value), then the mean per (series, month).

Per-series windows run over month readings (at most one row per month,
about 3,300 for the longest series), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import month_start, text_to_date, text_to_double, trim_space

SERIES = ["city", "country", "latitude", "longitude"]


def series_columns(temperatures: DataFrame) -> list:
    return [
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    ]


def month_readings(temperatures: DataFrame) -> DataFrame:
    """One row per series and month with a reading: series texts, ``dt`` (month start), ``reading``."""
    parsed = temperatures.select(
        *series_columns(temperatures),
        month_start(text_to_date("dt")).alias("dt"),
        text_to_double("AverageTemperature").alias("value"),
    ).where(F.col("dt").isNotNull() & F.col("value").isNotNull())
    return parsed.distinct().groupBy(*SERIES, "dt").agg(F.avg("value").alias("reading"))


def _with_calendar(readings: DataFrame) -> DataFrame:
    return readings.select("*", F.year("dt").alias("year"), F.month("dt").alias("calendar_month"))


def base_period(readings: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return _with_calendar(readings).where(F.col("year").between(first_year, last_year))


def monthly_climate_normals(temperatures: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Mean reading per series and calendar month over a base period."""
    base = base_period(month_readings(temperatures), first_year, last_year)
    return base.groupBy(*SERIES, "calendar_month").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.avg("reading").alias("normal")
    )


def temperature_anomalies(
    temperatures: DataFrame,
    first_year: int = 1961,
    last_year: int = 1990,
    min_years: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Month readings more than ``threshold`` base-period deviations from their normal."""
    readings = _with_calendar(month_readings(temperatures))
    base = readings.where(F.col("year").between(first_year, last_year))
    normals = (
        base.groupBy(*SERIES, "calendar_month")
        .agg(F.count(F.lit(1)).alias("_years"), F.avg("reading").alias("normal"), F.stddev_pop("reading").alias("_sd"))
        .where((F.col("_years") >= min_years) & (F.col("_sd") > 0))
    )
    joined = readings.join(normals, [*SERIES, "calendar_month"], "inner")
    flagged = joined.where(F.abs(F.col("reading") - F.col("normal")) > threshold * F.col("_sd"))
    return flagged.select(*SERIES, "dt", "reading", "normal", (F.col("reading") - F.col("normal")).alias("anomaly"))


def temperature_gap_fill(temperatures: DataFrame) -> DataFrame:
    """Linear interpolation for months missing between two readings of a series.

    Each reading is paired with the next one (``lead`` over the series); a pair
    n months apart yields its n-1 gap months with ``sequence``/``explode``.
    """
    readings = month_readings(temperatures)
    nxt = Window.partitionBy(*SERIES).orderBy("dt")
    pairs = readings.select(
        *SERIES,
        "dt",
        "reading",
        F.lead("dt").over(nxt).alias("_next_dt"),
        F.lead("reading").over(nxt).alias("_next_reading"),
    )
    spans = pairs.select(
        "*", F.months_between("_next_dt", "dt").cast("int").alias("_n")
    ).where(F.col("_n") > 1)
    gaps = spans.select(*SERIES, "dt", "reading", "_next_reading", "_n", F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_k"))
    value = F.col("reading") + (F.col("_next_reading") - F.col("reading")) * F.col("_k") / F.col("_n")
    return gaps.select(*SERIES, F.add_months("dt", F.col("_k")).alias("dt"), value.alias("avg_temperature"))


def city_temperature_trend(
    temperatures: DataFrame, first_year: int = 1900, last_year: int = 2012, min_years: int = 30
) -> DataFrame:
    """Least-squares warming trend (degrees per decade) from complete years of a series."""
    yearly = (
        base_period(month_readings(temperatures), first_year, last_year)
        .groupBy(*SERIES, "year")
        .agg(F.count(F.lit(1)).alias("_months"), F.avg("reading").alias("_mean"))
        .where(F.col("_months") == 12)
    )
    return (
        yearly.groupBy(*SERIES)
        .agg(F.count(F.lit(1)).cast("int").alias("n_years"), (F.regr_slope("_mean", "year") * 10).alias("slope_per_decade"))
        .where(F.col("n_years") >= min_years)
    )


def warmest_month_per_city(temperatures: DataFrame) -> DataFrame:
    """Calendar month with the highest mean reading per series (ties: smallest month)."""
    monthly = (
        _with_calendar(month_readings(temperatures))
        .groupBy(*SERIES, "calendar_month")
        .agg(F.avg("reading").alias("mean_temperature"))
    )
    best = F.max_by(
        F.struct("calendar_month", "mean_temperature"), F.struct(F.col("mean_temperature"), -F.col("calendar_month"))
    )
    return monthly.groupBy(*SERIES).agg(best.alias("_best")).select(*SERIES, "_best.calendar_month", "_best.mean_temperature")


def country_yearly_temperature(temperatures: DataFrame) -> DataFrame:
    """Yearly mean of all month readings per country, with series and reading counts."""
    readings = _with_calendar(month_readings(temperatures))
    return readings.groupBy("country", "year").agg(
        F.count_distinct(*[F.col(c) for c in SERIES]).alias("n_series"),
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("reading").alias("mean_temperature"),
    )


def temperature_series_coverage(temperatures: DataFrame) -> DataFrame:
    """Per series: raw rows, unparseable dates, span, months with a reading and months missing."""
    raw = temperatures.select(*series_columns(temperatures), month_start(text_to_date("dt")).alias("_month"))
    spans = raw.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_month").isNull()).alias("n_bad_dates"),
        F.min("_month").alias("first_month"),
        F.max("_month").alias("last_month"),
    )
    present = month_readings(temperatures).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("months_with_reading"))
    joined = spans.join(present, SERIES, "left").fillna(0, ["months_with_reading"])
    span_months = F.months_between("last_month", "first_month").cast("bigint") + 1
    return joined.select(
        *SERIES,
        "n_rows",
        "n_bad_dates",
        "first_month",
        "last_month",
        F.col("months_with_reading").cast("bigint").alias("months_with_reading"),
        (span_months - F.col("months_with_reading")).alias("months_missing"),
    )


def city_normals_by_name(
    temperatures: DataFrame, country: str, first_year: int, last_year: int
) -> tuple[DataFrame, DataFrame]:
    """For one country: names of its series (trimmed, upper case), and the pooled normal per name and month.

    Returns ``(cities, normals)``; ``cities`` has ``city_key``, ``normals`` has
    ``city_key``, ``calendar_month`` and ``normal_temperature``.
    """
    of_country = temperatures.where(F.col("Country") == F.lit(country))
    key = F.upper(trim_space(F.col("city")))
    cities = of_country.select(F.upper(trim_space(F.col("City"))).alias("city_key")).distinct()
    base = base_period(month_readings(of_country), first_year, last_year)
    normals = base.groupBy(key.alias("city_key"), "calendar_month").agg(F.avg("reading").alias("normal_temperature"))
    return cities, normals


PLACE = ["city", "latitude", "longitude"]


def only_value(c: str) -> Column:
    """Aggregate: the one value that all non-null values of a group agree on, else null."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def extend_us_temperatures(temperatures: DataFrame, us_temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Monthly readings of one country's series from two deliveries, the later one counting where both have a month.

    Series of one name stay apart by their coordinates. Each gets the state
    that all its rows in the later delivery name, null if they disagree.
    """
    earlier = month_readings(temperatures.where(F.col("Country") == F.lit(country))).withColumn("is_later", F.lit(False))
    later = month_readings(us_temperatures.withColumn("Country", F.lit(country))).withColumn("is_later", F.lit(True))
    # Two rows at most per series and month.
    newest = F.max_by(F.struct("reading", "is_later"), "is_later").alias("_newest")
    readings = earlier.unionByName(later).groupBy(*PLACE, "dt").agg(newest)
    states = us_temperatures.groupBy(*[F.col(c).alias(c.lower()) for c in ("City", "Latitude", "Longitude")]).agg(only_value("StateCode").alias("state_code"))
    return readings.join(states, PLACE, "left").select(
        *PLACE, F.col("dt").alias("month"), "state_code", F.col("_newest.reading").alias("temperature"), F.col("_newest.is_later").alias("is_later")
    )


def state_month_temperatures(us_temperatures: DataFrame) -> DataFrame:
    """Cities with a reading per state and month, and the mean of their readings, each city counting once."""
    parsed = us_temperatures.select(
        F.col("StateCode").alias("state_code"), "City", "Latitude", "Longitude",
        month_start(text_to_date("dt")).alias("month"), text_to_double("AverageTemperature").alias("value"),
    ).where(F.col("month").isNotNull() & F.col("value").isNotNull())
    cities = parsed.distinct().groupBy("state_code", "City", "Latitude", "Longitude", "month").agg(F.avg("value").alias("reading"))
    return cities.groupBy("state_code", "month").agg(F.count(F.lit(1)).alias("n_cities"), F.avg("reading").alias("mean_temperature"))


CELL_DEGREES = 5


def _degrees(text: str, positive: str, negative: str) -> Column:
    """A coordinate such as ``42.59N`` as signed degrees; other texts give null."""
    parts = rf"^(\d+(?:\.\d*)?|\.\d+)([{positive}{negative}])$"
    size = F.when(F.col(text).rlike(parts), F.regexp_extract(text, parts, 1).cast("double"))
    return F.when(F.col(text).endswith(negative), -size).otherwise(size)


def global_temperature_anomaly(temperatures: DataFrame, first_year: int = 1961, last_year: int = 1990, min_years: int = 10) -> DataFrame:
    """Monthly mean deviation from the base period over all series, weighted by area.

    Series are first averaged within cells of five by five degrees, so a
    region counts by its size and not by its number of cities. Series without
    readable coordinates, and months without a normal of ``min_years`` years,
    take no part.
    """
    normals = monthly_climate_normals(temperatures, first_year, last_year).where(F.col("n_years") >= min_years)
    anomalies = _with_calendar(month_readings(temperatures)).join(normals, [*SERIES, "calendar_month"])
    latitude, longitude = _degrees("latitude", "N", "S"), _degrees("longitude", "E", "W")
    placed = anomalies.select(F.col("dt").alias("month"), (F.col("reading") - F.col("normal")).alias("anomaly"), latitude.alias("lat"), longitude.alias("lon"))
    placed = placed.where((F.abs("lat") < 90) & (F.abs("lon") <= 180))
    cells = placed.groupBy("month", F.floor(F.col("lat") / CELL_DEGREES).alias("row"), F.floor(F.col("lon") / CELL_DEGREES).alias("column")).agg(
        F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("n")
    )
    weight = F.cos(F.radians((F.col("row") + 0.5) * CELL_DEGREES))
    return cells.groupBy("month").agg(
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"), F.sum("n").alias("n_series"), F.count(F.lit(1)).alias("n_cells")
    )
