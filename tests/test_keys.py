"""Dense ids: 0 to n-1 in column order, whatever the input partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import same_rows
from starmart.operators import keys
from starmart.operators.keys import distinct_with_dense_id, last_value_per_key, with_dense_id
from starmart.plans import star
from starmart.session import materialise
from starmart.sources import inputs
from tests.compare import diff


def _key(v):
    return (v is not None, v if v is not None else 0)


def sample_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(
            (
                rng.choice(["a", "b", "B", None, "é", ""]),
                rng.choice([None, rng.randint(-5, 5)]),
                rng.choice([None, rng.random()]),
            )
        )
    return rows + rows[:50]  # some exact copies


def test_ids_do_not_depend_on_partitioning(spark):
    rows = sample_rows()
    base = spark.createDataFrame(rows, "s string, i int, d double")
    expected = None
    for parts in (1, 3, 7):
        df = base.repartition(parts)
        got = with_dense_id(df, "id", ["s", "i", "d"], deduplicate=True)
        result = sorted((_key(r["s"]), _key(r["i"]), _key(r["d"]), r["id"]) for r in got.collect())
        if expected is None:
            expected = result
        assert result == expected
    ids = [r[3] for r in expected]
    assert sorted(ids) == list(range(len(ids)))


def test_ids_follow_row_number_over_ordered_columns(spark):
    df = spark.createDataFrame(sample_rows(), "s string, i int, d double").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("s", "i", "d")]
    oracle = df.select("*", (F.row_number().over(Window.orderBy(*order)) - 1).alias("id"))
    got = with_dense_id(df.repartition(5), "id", ["s", "i", "d"])
    assert same_rows(got.collect(), oracle.collect())


def test_last_value_per_key(spark):
    df = spark.createDataFrame(
        [("A", "old", "f1", 3), ("A", "new", "f2", 1), ("B", "only", "f1", 9), ("A", "mid", "f1", 7)],
        "code string, label string, file_name string, line_no int",
    )
    got = {r["code"]: r["label"] for r in last_value_per_key(df, ["code"], "label", ["file_name", "line_no"]).collect()}
    assert got == {"A": "new", "B": "only"}


def test_range_shuffle_is_the_last_exchange_before_numbering(spark, sf0001):
    arrivals = inputs.read_arrivals(spark, sf0001)
    raw = [f"_raw_{c}" for c in star.FACT_SOURCE_COLUMNS]
    rows = arrivals.select(*star.fact_visit_expressions(), *[F.col(c).alias(r) for c, r in zip(star.FACT_SOURCE_COLUMNS, raw)])
    order = [c for c in star.FACT_IMMIGRATION.columns if c != "immigration_id"]
    keys = [F.col(c).asc_nulls_first() for c in order]
    positioned = rows.distinct().drop(*raw).repartitionByRange(*keys).sortWithinPartitions(*keys)
    plan = positioned._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.index("Exchange")
    assert plan[first_exchange:].startswith("Exchange rangepartitioning")


def test_distinct_rows_are_numbered_after_one_shuffle(spark, monkeypatch):
    written = []
    monkeypatch.setattr(keys, "materialise", lambda df, purpose: written.append(df) or materialise(df, purpose))
    values = {"i": F.col("d").cast("int"), "s": F.col("s")}
    rows = [(1.2, "b"), (1.1, "b"), (1.1, "b"), (0.0, None), (-0.0, None), (None, "a"), (2.0, "a"), (float(2), "a")] * 3
    df = spark.createDataFrame(rows, "d double, s string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r["id"], r["i"], r["s"]) for r in distinct_with_dense_id(df, "id", values, apart=["d", "s"]).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [(0, None, "a"), (1, 0, None), (2, 1, "b"), (3, 1, "b"), (4, 2, "a")]
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan[plan.index("Exchange"):].startswith("Exchange rangepartitioning")
