"""Counts that may be published: small ones are hidden, and enough others that totals don't reveal them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import number_to_int
from starmart.plans.fields import filed_date
from starmart.session import materialise

SMALLEST = 10
UNKNOWN, OTHER, ALL = "unknown", "other", "all"


def arrivals_by_citizenship_and_state(arrivals: DataFrame) -> DataFrame:
    """``(citizen_country, state_code, n)``: records by their latest filing.

    Codes of more than three digits and states other than two capital letters
    count as unknown, so there are at most 1,001 by 677 groups however large
    or dirty the input is.
    """
    country = number_to_int("i94cit")
    last = F.max(F.struct(filed_date().alias("filed"), country.alias("country"), F.col("i94addr").alias("state"))).alias("last")
    latest = arrivals.groupBy("cicid").agg(last).select("last.*")
    return latest.groupBy(
        F.when(F.col("country").between(0, 999), F.col("country").cast("string")).otherwise(UNKNOWN).alias("citizen_country"),
        F.when(F.col("state").rlike(r"^[A-Z]{2}\z"), F.col("state")).otherwise(UNKNOWN).alias("state_code"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _join_small_lines(counts: DataFrame, line: str, smallest: int) -> DataFrame:
    """Give lines whose total is small one name, together with the next larger ones until their sum is not small."""
    ascending = Window.orderBy("total", line)
    before = F.coalesce(F.sum("total").over(ascending.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Two at least, or the sum would be the small total itself.
    joined = (F.min("total").over(Window.partitionBy()) < smallest) & ((F.col("total") < smallest) | (before < smallest) | (F.row_number().over(ascending) <= 2))
    lines = counts.groupBy(line).agg(F.sum("n").alias("total")).select(line, F.when(joined, OTHER).otherwise(F.col(line)).alias("_name"))
    across = [c for c in counts.columns if c not in (line, "n")]
    return counts.join(F.broadcast(lines), line).groupBy(F.col("_name").alias(line), *across).agg(F.sum("n").alias("n"))


def hide_small_counts(counts: DataFrame, row: str, column: str, smallest: int = SMALLEST) -> DataFrame:
    """The table of ``counts`` (``row``, ``column``, ``n``) with its totals, fit for publication; hidden counts are null.

    Rows and columns with a small total become ``other``. Each count from 1 to
    ``smallest`` - 1 is hidden together with one other count of its row, one
    of its column, and the one where those two cross. The first of the four
    may then be larger by as much as the second and third hold, with the
    fourth larger and those two smaller, and every total stays the same: no
    reader can tell. The smallest counts that aren't small themselves are
    taken for it. Hidden places may be empty; empty places that are not
    hidden are left out. Totals are under ``all``; one that is small, as only
    a tiny table has, is hidden too.

    ``counts`` has a row per pair of codes: a size bounded by the codes, not
    by the records behind them.
    """
    cells = materialise(_join_small_lines(_join_small_lines(counts, row, smallest), column, smallest), "counts_to_publish")
    is_small = F.col("n") < smallest

    def partner(line: str, across: str):
        best_first = [is_small, F.when(is_small, -F.col("n")).otherwise(F.col("n")), across]
        ordered = Window.partitionBy(line).orderBy(*best_first)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.when(F.row_number().over(ordered) == 1, F.nth_value(across, 2).over(whole)).otherwise(F.first(across).over(whole))

    paired = cells.select(row, column, "n", partner(row, column).alias("_column"), partner(column, row).alias("_row")).where(is_small)
    place = lambda r, c: F.struct(F.col(r).alias(row), F.col(c).alias(column))
    places = F.array(place(row, column), place(row, "_column"), place("_row", column), place("_row", "_column"))
    hidden = paired.select(F.inline(places)).dropna().distinct().withColumn("_hidden", F.lit(True))
    shown = cells.join(hidden, [row, column], "full").select(row, column, F.when(F.col("_hidden").isNull() & ~is_small, F.col("n")).alias("n"))
    totals = cells.groupingSets([[F.col(row)], [F.col(column)], []], F.col(row), F.col(column)).agg(F.sum("n").alias("n")).where("n > 0")
    named = lambda c: F.coalesce(F.col(c), F.lit(ALL)).alias(c)
    return shown.unionByName(totals.select(named(row), named(column), F.when(~is_small, F.col("n")).alias("n")))


def publishable_arrival_counts(arrivals: DataFrame, smallest: int = SMALLEST) -> DataFrame:
    """Arrival records by citizenship and state of stay, fit for publication (see :func:`hide_small_counts`)."""
    return hide_small_counts(arrivals_by_citizenship_and_state(arrivals), "citizen_country", "state_code", smallest).withColumnRenamed("n", "n_records")
