"""The star schema joined: one wide table of visits, and a check that its references meet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.conversions import digits_to_long, month_start
from starmart.plans.climate import only_value, state_month_temperatures
from starmart.plans.fields import arrival_month, distinct_records

TRAVELLER = ("citizen_country", "residence_country", "birth_year", "gender")
FLIGHT = ("airline", "visa_type")


def state_arrivals_per_month_with_climate(arrivals: DataFrame, us_temperatures: DataFrame) -> DataFrame:
    """Distinct records per state of stay and month next to the mean temperature of the state's cities in that month."""
    counts = arrivals.groupBy(F.col("i94addr").alias("state_code"), arrival_month().alias("arrival_month")).agg(distinct_records().alias("arrivals"))
    climate = state_month_temperatures(us_temperatures).withColumnRenamed("month", "arrival_month")
    joined = counts.where(F.col("state_code").isNotNull() & F.col("arrival_month").isNotNull()).join(climate, ["state_code", "arrival_month"], "left")
    return joined.select("state_code", "arrival_month", "arrivals", F.coalesce("n_cities", F.lit(0)).alias("n_cities"), "mean_temperature")


def country_names(country_code: DataFrame) -> DataFrame:
    """``(number, name)``: one label per country number; of codes that are one number ('12', '012') the greatest label."""
    return country_code.groupBy(digits_to_long("code").alias("number")).agg(F.max("country").alias("name")).where(F.col("number").isNotNull())


def visit_mart(
    fact: DataFrame, personal: DataFrame, airline: DataFrame, city_code: DataFrame, state_code: DataFrame, country_code: DataFrame,
    port_population: DataFrame, us_temperatures: DataFrame,
) -> DataFrame:
    """Every visit with its traveller, flight, place names, port population and weather; no visit is lost or repeated.

    ``personal`` and ``airline`` may hold several rows per record; an
    attribute counts only where all of them agree. Each is brought down to one
    row per record before the join, and every other table has one row per
    code, so a left join can't repeat a visit.
    """
    travellers = personal.groupBy("cic_id").agg(*[only_value(c).alias(c) for c in TRAVELLER])
    flights = airline.groupBy("cic_id").agg(*[only_value(c).alias(c) for c in FLIGHT])
    visits = fact.join(travellers, "cic_id", "left").join(flights, "cic_id", "left")
    visits = visits.withColumn("_month", month_start("arrival_date"))
    countries, weather = country_names(country_code), state_month_temperatures(us_temperatures)
    small = (
        (city_code.select(F.col("code").alias("city_code"), F.col("city").alias("port_name")), ["city_code"]),
        (state_code.select(F.col("code").alias("state_code"), F.col("state").alias("state_name")), ["state_code"]),
        (port_population.select(F.col("port_code").alias("city_code"), F.col("total_population").alias("port_population")), ["city_code"]),
        (weather.select("state_code", F.col("month").alias("_month"), F.col("mean_temperature").alias("state_temperature")), ["state_code", "_month"]),
        (countries.select(F.col("number").alias("citizen_country"), F.col("name").alias("_citizen")), ["citizen_country"]),
        (countries.select(F.col("number").alias("residence_country"), F.col("name").alias("_residence")), ["residence_country"]),
    )
    joined = reduce(lambda left, right: left.join(right[0], right[1], "left"), small, visits)
    return joined.select(
        "immigration_id", "cic_id", "arrival_date", "departure_date", "port_name", "state_name",
        F.col("_citizen").alias("citizen_country"), F.col("_residence").alias("residence_country"),
        "birth_year", "gender", "airline", "visa_type", "port_population", "state_temperature",
    )


# Table and column, and the table and column it points to.
REFERENCES = (
    ("fact_immigration", "city_code", "city_code", "code"),
    ("fact_immigration", "state_code", "state_code", "code"),
    ("dim_immigration_personal", "citizen_country", "country_code", "code"),
    ("dim_immigration_personal", "residence_country", "country_code", "code"),
    ("fact_immigration", "cic_id", "dim_immigration_personal", "cic_id"),
    ("fact_immigration", "cic_id", "dim_immigration_airline", "cic_id"),
)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference: null values, rows whose value has no partner, and the distinct values among those.

    Rows are counted per value before the join, so a value that very many
    rows share is one row there. A numeric column meets codes written as text
    by their number.
    """

    def check(table: str, column: str, target: str, key: str) -> DataFrame:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        partner = F.col(key)
        if values.schema["value"].dataType.typeName() != "string" and tables[target].schema[key].dataType.typeName() == "string":
            partner = digits_to_long(key)
        known = tables[target].select(partner.alias("value")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("value").isNotNull() & F.col("known").isNull()
        count = lambda condition, n: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")
        return values.join(known, "value", "left").agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
            count(F.col("value").isNull(), F.col("n")).alias("null_rows"), count(orphan, F.col("n")).alias("orphan_rows"),
            count(orphan, F.lit(1)).alias("orphan_values"),
        )

    return reduce(DataFrame.unionByName, [check(*r) for r in REFERENCES])
