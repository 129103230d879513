"""Plans over the history and the length of stays: record versions, visitors present, overstay rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import mmddyyyy_to_date, number_to_int
from starmart.plans.arrivals import SURVIVOR_ORDER
from starmart.plans.fields import departure_date, filed_date

FILING = [c for c in SURVIVOR_ORDER if c != "filed_date"]


def arrival_record_versions(records: DataFrame) -> DataFrame:
    """Every filing of a record that changed it, with the dates between which it was the valid one.

    ``records`` has the columns of the keyed current table, with
    ``filed_date``. Of several filings of one day the greatest counts, as in
    the current table, so the current versions are that table's rows. Filings
    without a date come first.

    A record's filings of one day are merged map-side, so what the windows
    see per record is bounded by the days it was filed on.
    """
    of_day = records.where(F.col("cic_id").isNotNull()).groupBy("cic_id", "filed_date").agg(F.max(F.struct(*FILING)).alias("filing"))
    in_order = Window.partitionBy("cic_id").orderBy(F.asc_nulls_first("filed_date"))
    numbered = of_day.select("*", F.row_number().over(in_order).alias("_n"), F.lag("filing").over(in_order).alias("_before"))
    versions = numbered.where((F.col("_n") == 1) | (F.col("filing") != F.col("_before")))
    following = F.lead("_n").over(in_order)
    return versions.select(
        "cic_id", "filing.year", "filing.month", "filing.city_code", "filing.state_code", "filing.arrival_date", "filing.departure_date",
        "filing.mode", "filing.visa", F.col("filed_date").alias("valid_from"), F.lead("filed_date").over(in_order).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def visitors_present_per_day(current: DataFrame, first_day: str = "2016-01-01", last_day: str = "2016-12-31") -> DataFrame:
    """How many records of each state are present on each day, from arrival to departure, both days included.

    ``current`` has one row per record. An arrival adds one from its day on and
    a departure takes one away from the day after, so a stay costs two rows
    however long it lasts, and both are summed before anything is joined.
    Records that have not left are counted apart, in ``departure_unknown``.
    """
    first, last = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    known = F.col("departure_date").isNotNull()
    stays = current.where(F.col("arrival_date").isNotNull() & (~known | (F.col("departure_date") >= F.col("arrival_date"))))
    change = lambda day, present, unknown: F.struct(day.alias("day"), present.cast("long").alias("present"), unknown.cast("long").alias("unknown"))
    changes = F.array(
        change(F.col("arrival_date"), known, ~known), change(F.date_add("departure_date", 1), -known.cast("int"), F.lit(0))
    )
    moved = stays.select("state_code", F.inline(changes)).where(F.col("day") <= last)
    per_day = moved.groupBy("state_code", F.greatest("day", first).alias("day")).agg(F.sum("present").alias("_in"), F.sum("unknown").alias("_unknown"))
    days = current.select("state_code").distinct().select("state_code", F.explode(F.sequence(first, last)).alias("day"))
    joined = days.join(per_day, days["state_code"].eqNullSafe(per_day["state_code"]) & (days["day"] == per_day["day"]), "left")
    # One row per day and state.
    so_far = Window.partitionBy(days["state_code"]).orderBy(days["day"]).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0).cast("long"))
    return joined.select(days["state_code"], days["day"], total("_in").alias("present"), total("_unknown").alias("departure_unknown"))


def overstay_rate_by_visa_type(arrivals: DataFrame, as_of: str = "2017-03-31") -> DataFrame:
    """Share of records with a known outcome that stayed past their admitted-until date, per admission class and citizenship.

    Each record counts once, by its latest filing. An outcome is known once
    the visitor has left by ``as_of`` or has stayed too long by then.
    """
    cutoff = F.to_date(F.lit(as_of))
    order = F.struct(
        filed_date().alias("filed"), departure_date().alias("departed"), mmddyyyy_to_date("dtaddto").alias("until"),
        F.col("visatype").alias("visa_type"), number_to_int("i94cit").alias("citizen_country"),
    )
    latest = arrivals.groupBy("cicid").agg(F.max(order).alias("_last")).select("_last.*").where(F.col("until").isNotNull())
    overstayed = F.least("departed", cutoff) > F.col("until")
    known = latest.withColumn("over", overstayed.cast("long")).where((F.col("over") == 1) | (F.col("departed") <= cutoff))
    counts = known.groupBy("visa_type", "citizen_country").agg(F.count(F.lit(1)).alias("n_known"), F.sum("over").alias("n_overstayed"))
    return counts.select("*", (F.col("n_overstayed") / F.col("n_known")).alias("overstay_rate"))
