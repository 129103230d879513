"""Analytic plans over arrival records and the fact table.

Counting plans aggregate before they join: code tables are joined to the
per-group counts, never to raw rows, so a join sees one row per group.
Distinct record counts (``count_distinct(cicid)``) are planned by Spark as
an aggregate on (group, cicid) first, so a hot port or state is spread over
many tasks by record id before the per-group count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import (
    is_present,
    mmddyyyy_to_date,
    number_to_int,
    number_to_long,
    sas_days_to_date,
)
from starmart.plans.fields import (
    arrival_date,
    arrival_month,
    departure_date,
    distinct_records,
    domestic_ports,
    filed_date,
    stay_days,
)
from starmart.plans.star import FACT_SOURCE_COLUMNS, fact_visit_expressions


def fact_rows(arrivals: DataFrame) -> DataFrame:
    """Fact rows without the surrogate id: distinct raw visit records, converted.

    Counting plans use this instead of the numbered fact table; the id needs a
    range shuffle and a checkpoint that counts do not.
    """
    return arrivals.select(*FACT_SOURCE_COLUMNS).distinct().select(*fact_visit_expressions())


def arrivals_per_state_year(facts: DataFrame, state_code: DataFrame) -> DataFrame:
    """Fact rows per state name and year; unknown codes fall under a null state."""
    per_code = facts.groupBy("state_code", "year").agg(F.count(F.lit(1)).alias("n"))
    named = per_code.join(state_code, per_code["state_code"] == state_code["code"], "left")
    return named.groupBy(F.col("state"), F.col("year")).agg(F.sum("n").cast("bigint").alias("arrivals"))


def arrivals_per_port_month(arrivals: DataFrame, city_code: DataFrame) -> DataFrame:
    """Distinct records per port of entry and arrival month, with the port's name."""
    counts = arrivals.groupBy(F.col("i94port").alias("port_code"), arrival_month().alias("arrival_month")).agg(
        distinct_records().alias("arrivals")
    )
    named = counts.join(city_code, counts["port_code"] == city_code["code"], "left")
    return named.select("port_code", F.col("city").alias("port_name"), "arrival_month", "arrivals")


def port_month_counts(arrivals: DataFrame) -> DataFrame:
    """Distinct records per (port_code, arrival_month); rows without a month are dropped."""
    return (
        arrivals.select("cicid", F.col("i94port").alias("port_code"), arrival_month().alias("arrival_month"))
        .where(F.col("arrival_month").isNotNull())
        .groupBy("port_code", "arrival_month")
        .agg(distinct_records().alias("arrivals"))
    )


def top_ports_per_month(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest ports of each arrival month, ranked 1..k (ties by port code)."""
    ranked = port_month_counts(arrivals).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("arrival_month").orderBy(F.desc("arrivals"), F.asc("port_code"))),
    )
    return ranked.where(F.col("rank") <= k).select("arrival_month", "rank", "port_code", "arrivals")


def arrivals_by_citizenship(arrivals: DataFrame, country_code: DataFrame) -> DataFrame:
    """Distinct records per citizenship country, its name, and its share of all records."""
    total = arrivals.select(distinct_records()).scalar()
    counts = arrivals.groupBy(number_to_int("i94cit").alias("citizen_country")).agg(distinct_records().alias("arrivals"))
    named = counts.join(
        country_code, counts["citizen_country"].cast("string") == country_code["code"], "left"
    )
    return named.select("citizen_country", "country", "arrivals", (F.col("arrivals") / total).alias("share"))


def visa_mix_per_state(arrivals: DataFrame) -> DataFrame:
    """Distinct records per state of stay and visa purpose, and their share within the state."""
    pairs = arrivals.groupBy(F.col("i94addr").alias("state_code"), number_to_int("i94visa").alias("visa")).agg(
        distinct_records().alias("arrivals")
    )
    states = arrivals.groupBy(F.col("i94addr").alias("state_code")).agg(distinct_records().alias("state_arrivals"))
    joined = pairs.join(states, pairs["state_code"].eqNullSafe(states["state_code"]), "inner")
    return joined.select(
        pairs["state_code"], "visa", "arrivals", (F.col("arrivals") / F.col("state_arrivals")).alias("share")
    )


def travel_mode_share_per_month(facts: DataFrame) -> DataFrame:
    """Fact rows per (year, month, mode) and their share within the (year, month)."""
    counts = facts.groupBy("year", "month", "mode").agg(F.count(F.lit(1)).alias("visits"))
    month_total = F.sum("visits").over(Window.partitionBy("year", "month"))
    return counts.select("year", "month", "mode", "visits", (F.col("visits") / month_total).alias("share"))


def stay_length_by_visa_type(arrivals: DataFrame) -> DataFrame:
    """Stay length in days per admission class, over distinct records."""
    records = arrivals.distinct().select(F.col("visatype").alias("visa_type"), stay_days().alias("stay"))
    return records.groupBy("visa_type").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("stay").alias("n_with_stay"),
        F.avg("stay").alias("avg_stay_days"),
        F.max("stay").alias("max_stay_days"),
    )


def overstay_report(arrivals: DataFrame, as_of: str = "2017-03-31") -> DataFrame:
    """Records that left after their admitted-until date, or had not left by ``as_of``."""
    cutoff = F.to_date(F.lit(as_of))
    rows = arrivals.select(
        number_to_long("cicid").alias("cic_id"),
        F.col("visatype").alias("visa_type"),
        mmddyyyy_to_date("dtaddto").alias("admitted_until"),
        departure_date().alias("departure_date"),
    ).where(F.col("admitted_until").isNotNull())
    days_over = (
        F.when(F.col("departure_date") > F.col("admitted_until"), F.datediff("departure_date", "admitted_until"))
        .when(F.col("departure_date").isNull() & (cutoff > F.col("admitted_until")), F.datediff(cutoff, "admitted_until"))
    )
    return rows.select("*", days_over.alias("days_over")).where(F.col("days_over").isNotNull()).distinct()


def fact_with_labels(fact: DataFrame, city_code: DataFrame, state_code: DataFrame) -> DataFrame:
    """Fact rows with port and state names spelled out; no fact row is lost or repeated.

    Code tables hold one row per code, so each left join keeps every fact row
    exactly once. They are small, and adaptive execution broadcasts them once
    their measured size is under the broadcast threshold; otherwise the skew
    join handling splits a hot port.
    """
    ports = city_code.select(F.col("code").alias("_port"), F.col("city").alias("port_name"))
    states = state_code.select(F.col("code").alias("_state"), F.col("state").alias("state_name"))
    joined = fact.join(ports, fact["city_code"] == ports["_port"], "left").join(
        states, fact["state_code"] == states["_state"], "left"
    )
    return joined.select(
        "immigration_id", "cic_id", "arrival_date", "city_code", "port_name", "state_code", "state_name"
    )


def arrivals_rollup(facts: DataFrame) -> DataFrame:
    """Fact rows per (state_code, year, month) with subtotals per state and year, per state, and in total.

    ``level`` tells a subtotal from a group whose own value is null: 0 for
    full groups, 1 for (state, year), 2 for state, 3 for the grand total.
    """
    rolled = facts.rollup("state_code", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.alias("level"), "state_code", "year", "month", "visits")


def current_record_columns(arrivals: DataFrame) -> DataFrame:
    """Converted arrival columns of the keyed current table, with ``filed_date``."""
    visit = fact_visit_expressions()[:-1]  # all but the constant country
    return arrivals.select(*visit, filed_date().alias("filed_date"))


# Columns that decide which filing of a record survives, most significant first.
SURVIVOR_ORDER = (
    "filed_date", "arrival_date", "departure_date", "state_code", "city_code", "year", "month", "mode", "visa",
)
CURRENT_COLUMNS = (
    "cic_id", "year", "month", "city_code", "state_code", "arrival_date", "departure_date", "mode", "visa",
    "filed_date",
)


def latest_filing_per_record(records: DataFrame) -> DataFrame:
    """One row per ``cic_id``: the filing that is greatest in :data:`SURVIVOR_ORDER`.

    Struct comparison puts null below any value, so a missing filing date
    counts as earliest. ``max_by`` is combined map-side, so a record id filed
    millions of times is still merged in many tasks.
    """
    order = F.struct(*[F.col(c) for c in SURVIVOR_ORDER])
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS if c != "cic_id"])
    winners = records.where(F.col("cic_id").isNotNull()).groupBy("cic_id").agg(F.max_by(row, order).alias("_row"))
    return winners.select("cic_id", "_row.*").select(*CURRENT_COLUMNS)


def admission_number_narrowing(arrivals: DataFrame) -> DataFrame:
    """How many admission numbers collide once narrowed to 32-bit floats."""
    valid = arrivals.where(is_present("admnum")).select(F.col("admnum"), F.col("admnum").cast("float").alias("narrow"))
    per_value = valid.groupBy("admnum", "narrow").agg(F.count(F.lit(1)).alias("rows"))
    per_narrow = per_value.groupBy("narrow").agg(
        F.count(F.lit(1)).alias("exact_values"), F.sum("rows").alias("rows")
    )
    return per_narrow.agg(
        F.sum("exact_values").cast("bigint").alias("distinct_exact"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_narrowed"),
        F.coalesce(F.sum(F.when(F.col("exact_values") > 1, F.col("rows"))), F.lit(0)).cast("bigint").alias(
            "rows_affected"
        ),
    )


def port_day_counts(arrivals: DataFrame) -> DataFrame:
    return (
        arrivals.select("cicid", F.col("i94port").alias("port_code"), arrival_date().alias("arrival_date"))
        .where(F.col("arrival_date").isNotNull())
        .groupBy("port_code", "arrival_date")
        .agg(distinct_records().alias("count"))
    )


def port_day_outliers(arrivals: DataFrame, threshold: int = 3) -> DataFrame:
    """Port-days whose record count is more than ``threshold`` deviations from the port's mean.

    Counts are whole numbers, so the test is made exactly: with n days, sum S
    and sum of squares Q per port, a day's count c is flagged when
    (n*c - S)^2 > threshold^2 * (n*Q - S^2), in decimal arithmetic, so a day
    sitting exactly on the boundary is never flagged by rounding. The per-port
    window runs over per-day counts (at most one row per day), not raw rows.
    """
    days = port_day_counts(arrivals)
    port = Window.partitionBy("port_code")
    exact = "decimal(38,0)"
    stats = days.select(
        "*",
        F.count(F.lit(1)).over(port).cast(exact).alias("_n"),
        F.sum("count").over(port).cast(exact).alias("_s"),
        F.sum(F.col("count") * F.col("count")).over(port).cast(exact).alias("_q"),
    )
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    gap = F.col("_n") * F.col("count").cast(exact) - F.col("_s")
    flagged = stats.where((spread > 0) & (gap * gap > F.lit(threshold * threshold).cast(exact) * spread))
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    sd = F.sqrt(spread.cast("double")) / F.col("_n").cast("double")
    return flagged.select("port_code", "arrival_date", "count", mean.alias("mean"), ((F.col("count") - mean) / sd).alias("z"))


def port_rank_within_state(arrivals: DataFrame, city_code: DataFrame) -> DataFrame:
    """Domestic ports ranked (dense) by distinct records within the state their label names."""
    ports = domestic_ports(city_code)
    counts = arrivals.groupBy(F.col("i94port").alias("_port")).agg(distinct_records().alias("_n"))
    joined = ports.join(counts, ports["port_code"] == counts["_port"], "left")
    with_counts = joined.select("state_code", "port_code", F.coalesce("_n", F.lit(0)).alias("arrivals"))
    rank = F.dense_rank().over(Window.partitionBy("state_code").orderBy(F.desc("arrivals")))
    return with_counts.select("state_code", "port_code", "arrivals", rank.cast("int").alias("rank"))


def cumulative_arrivals_by_state(arrivals: DataFrame) -> DataFrame:
    """Distinct records per state and day with a running total per state."""
    daily = (
        arrivals.select("cicid", F.col("i94addr").alias("state_code"), arrival_date().alias("arrival_date"))
        .where(F.col("state_code").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("state_code", "arrival_date")
        .agg(distinct_records().alias("arrivals"))
    )
    running = Window.partitionBy("state_code").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("*", F.sum("arrivals").over(running).cast("bigint").alias("cumulative_arrivals"))


def port_month_over_month(arrivals: DataFrame) -> DataFrame:
    """Distinct records per port and month next to the calendar month before."""
    monthly = port_month_counts(arrivals)
    by_port = Window.partitionBy("port_code").orderBy("arrival_month")
    with_prev = monthly.select(
        "*",
        F.lag("arrival_month").over(by_port).alias("_prev_month"),
        F.lag("arrivals").over(by_port).alias("_prev_n"),
    )
    previous = F.when(F.col("_prev_month") == F.add_months("arrival_month", -1), F.col("_prev_n")).otherwise(F.lit(0))
    out = with_prev.select("port_code", "arrival_month", "arrivals", previous.cast("bigint").alias("previous"))
    change = F.when(F.col("previous") > 0, (F.col("arrivals") - F.col("previous")) * 100.0 / F.col("previous"))
    return out.select("*", change.alias("change_pct"))


def busiest_flights(arrivals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flights with the most distinct records on one day.

    ``orderBy(...).limit(k)`` plans as a top-k in every task and a final merge
    of k rows per task; only those rows are ranked.
    """
    counts = (
        arrivals.select("cicid", "airline", F.col("fltno").alias("flight_number"), arrival_date().alias("arrival_date"))
        .where(F.col("airline").isNotNull() & F.col("flight_number").isNotNull() & F.col("arrival_date").isNotNull())
        .groupBy("airline", "flight_number", "arrival_date")
        .agg(distinct_records().alias("arrivals"))
    )
    order = [F.desc("arrivals"), F.asc("airline"), F.asc("flight_number"), F.asc("arrival_date")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def airline_monthly_volume(arrivals: DataFrame) -> DataFrame:
    """Distinct records and distinct flights per carrier and arrival month."""
    return (
        arrivals.where(F.col("airline").isNotNull())
        .groupBy("airline", arrival_month().alias("arrival_month"))
        .agg(distinct_records().alias("arrivals"), F.count_distinct("fltno").alias("flights"))
    )


def age_gender_profile(arrivals: DataFrame) -> DataFrame:
    """Distinct records by ten-year age band at arrival and recorded sex."""
    age = F.when(is_present("i94yr") & is_present("biryear"), (F.col("i94yr") - F.col("biryear")).try_cast("int"))
    band = F.when(age.between(0, 120), (F.floor(age / 10) * 10).cast("int"))
    return arrivals.groupBy(band.alias("age_band"), F.col("gender")).agg(distinct_records().alias("arrivals"))


def top_visa_type_per_citizenship(arrivals: DataFrame) -> DataFrame:
    """The admission class with the most distinct records per citizenship (ties: smallest class)."""
    counts = (
        arrivals.select("cicid", number_to_int("i94cit").alias("citizen_country"), F.col("visatype").alias("visa_type"))
        .where(F.col("citizen_country").isNotNull() & F.col("visa_type").isNotNull())
        .groupBy("citizen_country", "visa_type")
        .agg(distinct_records().alias("arrivals"))
    )
    first = F.row_number().over(
        Window.partitionBy("citizen_country").orderBy(F.desc("arrivals"), F.asc("visa_type"))
    )
    ranked = counts.select("*", first.alias("_r"))
    return ranked.where(F.col("_r") == 1).select("citizen_country", "visa_type", "arrivals")


def residence_vs_citizenship(arrivals: DataFrame, country_code: DataFrame) -> DataFrame:
    """Distinct records per (citizenship, residence) pair that differ, with both names."""
    pairs = (
        arrivals.select(
            "cicid",
            number_to_int("i94cit").alias("citizen_country"),
            number_to_int("i94res").alias("residence_country"),
        )
        .where(
            F.col("citizen_country").isNotNull()
            & F.col("residence_country").isNotNull()
            & (F.col("citizen_country") != F.col("residence_country"))
        )
        .groupBy("citizen_country", "residence_country")
        .agg(distinct_records().alias("arrivals"))
    )
    cit = country_code.select(F.col("code").alias("_cit"), F.col("country").alias("citizen_name"))
    res = country_code.select(F.col("code").alias("_res"), F.col("country").alias("residence_name"))
    named = pairs.join(cit, pairs["citizen_country"].cast("string") == cit["_cit"], "left").join(
        res, pairs["residence_country"].cast("string") == res["_res"], "left"
    )
    return named.select("citizen_country", "residence_country", "citizen_name", "residence_name", "arrivals")


def late_filing_report(arrivals: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per reporting month: rows, rows that arrived in another month, rows filed late."""
    rows = arrivals.select(
        number_to_int("i94yr").alias("year"),
        number_to_int("i94mon").alias("month"),
        arrival_date().alias("arrival_date"),
        filed_date().alias("filed"),
    )
    other_month = F.col("arrival_date").isNotNull() & (
        (F.year("arrival_date") != F.col("year")) | (F.month("arrival_date") != F.col("month"))
    )
    filed_late = F.datediff("filed", "arrival_date") > late_after_days
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(other_month).alias("other_month_rows"),
        F.count_if(filed_late).alias("filed_late_rows"),
    )


def duplicate_cicid_conflicts(arrivals: DataFrame) -> DataFrame:
    """Record ids carried by two or more distinct raw rows, such as re-filings.

    Copies are first collapsed with a count (a partial aggregate over all
    columns), so the per-id step sees one row per distinct record.
    """
    records = arrivals.groupBy(*arrivals.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = records.groupBy("cicid").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("dtadfile").alias("n_filing_dates"),
    )
    return per_id.where(F.col("n_records") > 1).select(
        number_to_long("cicid").alias("cic_id"), "n_rows", "n_records", "n_filing_dates"
    )


def unknown_codes(arrivals: DataFrame, column: str, codes: DataFrame, out_name: str, skip_null: bool) -> DataFrame:
    """Values of ``column`` matching no code exactly, with raw rows and distinct records."""
    rows = arrivals.where(F.col(column).isNotNull()) if skip_null else arrivals
    counts = rows.groupBy(F.col(column).alias(out_name)).agg(
        F.count(F.lit(1)).alias("n_rows"), distinct_records().alias("arrivals")
    )
    known = codes.select(F.col("code").alias("_code"))
    return counts.join(known, counts[out_name] == known["_code"], "left_anti")


def unknown_port_codes(arrivals: DataFrame, city_code: DataFrame) -> DataFrame:
    return unknown_codes(arrivals, "i94port", city_code, "port_code", skip_null=False)


def invalid_state_codes(arrivals: DataFrame, state_code: DataFrame) -> DataFrame:
    return unknown_codes(arrivals, "i94addr", state_code, "state_code", skip_null=True)


def sas_date_audit(arrivals: DataFrame) -> DataFrame:
    """Null, NaN, undecodable and valid counts and the decoded range of arrdate and depdate."""
    parts = []
    # Two one-row aggregates over the same scan; the union is two rows.
    for name in ("arrdate", "depdate"):
        value = F.col(name)
        decoded = sas_days_to_date(name)
        parts.append(
            arrivals.agg(
                F.lit(name).alias("column_name"),
                F.count_if(value.isNull()).alias("n_null"),
                F.count_if(value.isNotNull() & F.isnan(value)).alias("n_nan"),
                F.count_if(is_present(value) & decoded.isNull()).alias("n_out_of_range"),
                F.count_if(decoded.isNotNull()).alias("n_valid"),
                F.min(decoded).alias("min_date"),
                F.max(decoded).alias("max_date"),
            )
        )
    return parts[0].unionByName(parts[1])


def arrivals_per_mode_name(facts: DataFrame, mode_code: DataFrame) -> DataFrame:
    """Fact rows per travel mode with its name from the format files (null name for unlisted modes)."""
    counts = facts.groupBy("mode").agg(F.count(F.lit(1)).alias("visits"))
    names = mode_code.select(F.col("code").alias("_code"), F.col(mode_code.columns[1]).alias("mode_name"))
    named = counts.join(names, counts["mode"].cast("string") == names["_code"], "left")
    return named.select("mode", "mode_name", "visits")


def port_state_mismatch(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Distinct records per domestic port whose state of stay differs from the port's own state.

    ``ports`` is the port dimension (``port_code``, ``state_code``, ``is_domestic``);
    it is joined to per-(port, state of stay) counts, not to raw rows.
    """
    counts = (
        arrivals.where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94port").alias("port_code"), F.col("i94addr").alias("stay_state"))
        .agg(distinct_records().alias("arrivals"))
    )
    domestic = ports.where(F.col("is_domestic")).select("port_code", F.col("state_code").alias("port_state"))
    joined = counts.join(domestic, "port_code")
    return joined.where(F.col("stay_state") != F.col("port_state")).select("port_code", "port_state", "stay_state", "arrivals")
