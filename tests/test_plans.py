"""Physical plans: pushdown, pruning, no Python evaluation, no single-task windows over raw rows."""

from __future__ import annotations

from starmart.plans import arrivals as arrival_plans
from starmart.plans import star
from starmart.sources import inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(star.dim_immigration_temperature(inputs.read_temperatures(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,United States)]" in plan


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_text(arrival_plans.fact_rows(inputs.read_arrivals(spark, sf0001)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mon:double,i94port:string,arrdate:double,i94mode:double,i94addr:string,depdate:double,i94visa:double>" in plan


def test_builders_have_no_python_evaluation(spark, sf0001):
    arrivals = inputs.read_arrivals(spark, sf0001)
    for df in (arrival_plans.fact_rows(arrivals), arrival_plans.top_ports_per_month(arrivals)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dense_ids_read_fixed_positions(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_text(star.dim_immigration_personal(inputs.read_arrivals(spark, sf0001)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # Positions are written once before numbering, and the offsets table is broadcast.
    assert "dense_id-" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
