"""How each monthly delivery of arrival records differs from the one before, to notice a changed source before loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.conversions import number_to_int
from starmart.session import materialise

COMPARED = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "visapost", "gender", "airline", "visatype")


def delivery_drift(arrivals: DataFrame, columns: tuple[str, ...] = COMPARED) -> DataFrame:
    """Per delivery but the first, and column: missing share, values never seen before, and the distance to the delivery before.

    A delivery is one reporting month. Null and NaN are missing. The distance
    is the share of rows that would have to change their value to make both
    deliveries alike: 0 for equal shares, 1 if no value is common.

    Rows are counted per value in the scanning tasks; all the rest works on
    those counts.
    """
    def text(c: str) -> Column:
        is_number = arrivals.schema[c].dataType.typeName() in ("double", "float")
        return (F.nanvl(c, F.lit(None)) if is_number else F.col(c)).cast("string")

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in columns])
    rows = arrivals.select(number_to_int("i94yr").alias("year"), number_to_int("i94mon").alias("month"), F.inline(values))
    counts = rows.where(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy("year", "month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A row per delivery and value; the windows see a row per delivery at most, or the values of one column in one delivery.
    counts = materialise(counts, "delivery_values")
    deliveries = counts.select("year", "month").distinct().select("year", "month", F.row_number().over(Window.orderBy("year", "month")).alias("delivery"))
    numbered = counts.join(F.broadcast(deliveries), ["year", "month"])
    first = F.min("delivery").over(Window.partitionBy("column_name", "value"))
    sizes = numbered.groupBy("delivery", "year", "month", "column_name").agg(F.sum("n").alias("n_rows"))
    shares = numbered.withColumn("is_new", F.col("value").isNotNull() & (first == F.col("delivery"))).join(
        F.broadcast(sizes.select("delivery", "column_name", "n_rows")), ["delivery", "column_name"]
    ).withColumn("share", F.col("n") / F.col("n_rows"))
    # A delivery's shares count for it and against the next one.
    sides = F.array(
        F.struct(F.col("delivery").alias("pair"), F.col("share").alias("change")), F.struct((F.col("delivery") + 1).alias("pair"), (-F.col("share")).alias("change"))
    )
    changes = shares.select("column_name", "value", F.inline(sides)).groupBy("column_name", "value", "pair").agg(F.abs(F.sum("change")).alias("change"))
    distances = changes.groupBy("column_name", F.col("pair").alias("delivery")).agg((F.sum("change") / 2).alias("distance"))
    facts = shares.groupBy("delivery", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("share")).otherwise(0.0)).alias("missing_share"), F.count_if("is_new").alias("new_values")
    )
    found = sizes.where("delivery > 1").join(facts, ["delivery", "column_name"]).join(distances, ["delivery", "column_name"])
    return found.select("year", "month", "column_name", "n_rows", "missing_share", "new_values", "distance")
