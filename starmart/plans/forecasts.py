"""Forecasts from per-group least-squares fits, computed as aggregates.

Each series gets its fit from one grouped aggregate (``regr_slope`` /
``regr_intercept``), so the work is one shuffle by series however many
series there are; forecasts are generated with ``sequence``/``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.arrivals import port_month_counts
from starmart.plans.climate import SERIES, month_readings
from starmart.session import materialise


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def port_month_history(arrivals: DataFrame) -> DataFrame:
    """Distinct records per port and month, from its first month to the last one of all ports; months without records count 0."""
    return fill_months(port_month_counts(arrivals))


def fill_months(counts: DataFrame) -> DataFrame:
    """``(port_code, arrival_month, arrivals)`` with a row of 0 for each month missing up to the last one of all ports."""
    spans = counts.groupBy("port_code").agg(F.min("arrival_month").alias("_first"))
    until = spans.withColumn("_last", counts.select(F.max("arrival_month")).scalar())
    months = until.select(
        "port_code", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("arrival_month")
    )
    filled = months.join(counts, ["port_code", "arrival_month"], "left")
    return filled.select("port_code", "arrival_month", F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


def history_month_counts(history: DataFrame) -> DataFrame:
    """Arrivals per port and month from monthly count lines; the lines of one month add up."""
    month = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    return history.groupBy(F.col("i94port").alias("port_code"), month.alias("arrival_month")).agg(F.sum("count").cast("long").alias("arrivals"))


def port_monthly_series(arrivals: DataFrame, history: DataFrame, first_recorded: str = "2016-01-01") -> DataFrame:
    """One gap-free monthly series per port: ``history`` before ``first_recorded``, distinct records of ``arrivals`` from then on.

    Neither source counts outside its span, so an arrival recorded in both is
    not counted twice. Months stand next to the same month a year earlier.
    """
    start = F.to_date(F.lit(first_recorded))
    before = history_month_counts(history).where((F.col("arrival_month") < start) & (F.col("arrivals") > 0))
    since = port_month_counts(arrivals).where(F.col("arrival_month") >= start)
    a_year_before = F.lag("arrivals", 12).over(Window.partitionBy("port_code").orderBy("arrival_month"))
    # Written out, as filling reads the counts three times.
    series = fill_months(materialise(before.unionByName(since), "port_months"))
    return series.select("port_code", F.col("arrival_month").alias("month"), "arrivals", a_year_before.alias("arrivals_year_before"))


def seasonally_adjusted_arrivals(series: DataFrame, least_months: int = 36) -> DataFrame:
    """Each port's monthly ``arrivals`` with trend and season apart, for ports with ``least_months`` months.

    ``series`` is gap-free, as :func:`port_monthly_series` returns it. The
    trend is the mean of the year around a month; a calendar month's season is
    how far its months lie above the trend on average. ``adjusted`` is what
    arrivals would have been without it. Windows hold one port's months.
    """
    port = Window.partitionBy("port_code")
    months = port.orderBy("month")
    around, n_around = F.sum("arrivals").over(months.rowsBetween(-6, 6)), F.count("arrivals").over(months.rowsBetween(-6, 6))
    ends = F.lag("arrivals", 6).over(months) + F.lead("arrivals", 6).over(months)
    trend = F.when(n_around == 13, (around - ends / 2) / 12)
    trended = series.withColumns({"_n": F.count(F.lit(1)).over(port), "trend": trend}).where(F.col("_n") >= least_months)
    ratios = trended.select("*", F.month("month").alias("_month"), F.when(F.col("trend") > 0, F.col("arrivals") / F.col("trend")).alias("_ratio"))
    seasons = ratios.groupBy("port_code", "_month").agg(F.avg("_ratio").alias("_mean"))
    level = F.when((F.count("_mean").over(port) == 12) & (F.avg("_mean").over(port) > 0), F.avg("_mean").over(port))
    seasons = seasons.select("port_code", "_month", (F.col("_mean") / level).alias("season"))
    adjusted = F.when(F.col("season") > 0, F.col("arrivals") / F.col("season"))
    return ratios.join(seasons, ["port_code", "_month"]).select("port_code", "month", "arrivals", "trend", "season", adjusted.alias("adjusted"))


# Arrivals that the season of all ports counts for in the season of each: small ports follow the common one.
COMMON_SEASON = 24.0


def backtest_port_forecast(history: DataFrame, test_year: int = 2015) -> DataFrame:
    """Each port's monthly arrivals of ``test_year``, forecast from the years before it, next to what happened.

    The forecast spreads the port's total of the year before over the months
    by its season: the months' shares in all its years, drawn towards the
    season of all ports. It is the median of counts with that mean, so ports
    with few arrivals are not given fractions that never occur. Lines of the
    test year and later only enter ``actual``.
    """
    counts = materialise(history_month_counts(history).where(F.year("arrival_month") <= test_year), "port_months")
    year, month = F.year("arrival_month"), F.month("arrival_month")
    learned = counts.where(year < test_year)
    season = learned.groupBy(month.alias("_month")).agg((F.sum("arrivals") / learned.select(F.sum("arrivals")).scalar()).alias("_common"))
    ports = learned.groupBy("port_code").agg(
        F.sum("arrivals").alias("_total"), F.coalesce(F.sum(F.when(year == test_year - 1, F.col("arrivals"))), F.lit(0)).alias("_last_year")
    )
    own = learned.groupBy("port_code", month.alias("_month")).agg(
        F.sum("arrivals").alias("_own"), F.sum(F.when(year == test_year - 1, F.col("arrivals"))).alias("_year_before")
    )
    actual = counts.where(year == test_year).select("port_code", month.alias("_month"), F.col("arrivals").alias("_actual"))
    months = ports.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_month")).join(season, "_month", "left")
    joined = months.join(own, ["port_code", "_month"], "left").join(actual, ["port_code", "_month"], "left")
    zero = F.lit(0).cast("long")
    share = (F.coalesce("_own", zero) + COMMON_SEASON * F.coalesce("_common", F.lit(0.0))) / (F.col("_total") + COMMON_SEASON)
    return joined.select(
        "port_code",
        F.make_date(F.lit(test_year), "_month", F.lit(1)).alias("month"),
        F.coalesce("_actual", zero).alias("actual"),
        F.coalesce("_year_before", zero).alias("year_before"),
        F.floor(F.col("_last_year") * share + 1 / 3).cast("double").alias("forecast"),
    )


# Added to the spread of the months in each fit: short histories hardly tilt the line, long ones set it freely.
DAMPING = 1.0


def forecast_port_arrivals(arrivals: DataFrame, horizon: int = 3) -> DataFrame:
    """Monthly distinct records per port for the ``horizon`` months after the last recorded one.

    A straight line is fitted to the port's monthly history (see
    :func:`port_month_history`), its slope damped by :data:`DAMPING`, and
    extended. Forecasts are never negative.
    """
    history = port_month_history(arrivals).withColumn("_t", _month_index("arrival_month"))
    slope = F.regr_sxy("arrivals", "_t") / (F.regr_sxx("arrivals", "_t") + DAMPING)
    fits = history.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.max("arrival_month").alias("_last"),
        F.max("_t").alias("_last_t"),
        F.avg("_t").alias("_mean_t"),
        F.avg("arrivals").alias("_mean"),
        slope.alias("_slope"),
    )
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    value = F.col("_mean") + F.col("_slope") * (F.col("_last_t") + F.col("_h") - F.col("_mean_t"))
    return steps.select(
        "port_code",
        F.add_months("_last", F.col("_h")).alias("forecast_month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_arrivals"),
        F.lit("damped_trend").alias("method"),
        "n_months",
    )


def temperature_forecast(temperatures: DataFrame, horizon: int = 12, window_years: int = 30) -> DataFrame:
    """Monthly temperature per series for the ``horizon`` months after its last reading.

    The forecast is the series' climatology for the calendar month over its
    last ``window_years`` years, shifted by the linear trend of its monthly
    anomalies over the same window. A calendar month the series never
    recorded takes the climatology of the same coordinates under another
    spelling, else that of the country.
    """
    readings = month_readings(temperatures)
    last = readings.groupBy(*SERIES).agg(F.max("dt").alias("_last"))
    recent = readings.join(last, SERIES).where(F.col("dt") > F.add_months("_last", -12 * window_years))
    recent = recent.select("*", F.month("dt").alias("_cm"), (F.year("dt") + (F.month("dt") - 1) / 12.0).alias("_x"))
    clim = recent.groupBy(*SERIES, "_cm").agg(F.avg("reading").alias("_normal"))
    anomalies = recent.join(clim, [*SERIES, "_cm"]).select(
        *SERIES, "_x", (F.col("reading") - F.col("_normal")).alias("_anomaly")
    )
    trend = anomalies.groupBy(*SERIES).agg(
        F.coalesce(F.regr_slope("_anomaly", "_x"), F.lit(0.0)).alias("_slope"), F.avg("_x").alias("_center")
    )
    steps = last.join(trend, SERIES).select(
        *SERIES, "_slope", "_center", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"), "_last"
    )
    steps = steps.select(*SERIES, "_slope", "_center", F.add_months("_last", F.col("_h")).alias("dt"))
    steps = steps.select("*", F.month("dt").alias("_cm"), (F.year("dt") + (F.month("dt") - 1) / 12.0).alias("_x"))
    joined = steps.join(clim, [*SERIES, "_cm"], "left")
    spelled_alike = F.upper(F.trim(F.col("country"))).alias("_country")
    for name, keys in (("_place", ["latitude", "longitude"]), ("_nation", [])):
        keys = ["_country", *keys, "_cm"]
        shared = clim.withColumn("_country", spelled_alike).groupBy(*keys).agg(F.avg("_normal").alias(name))
        joined = joined.withColumn("_country", spelled_alike).join(shared, keys, "left")
    value = F.coalesce("_normal", "_place", "_nation") + F.col("_slope") * (F.col("_x") - F.col("_center"))
    return joined.select(*SERIES, "dt", value.alias("forecast_temperature"))
