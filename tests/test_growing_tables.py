"""Tables that grow by deliveries: monthly loads and the merging of their small files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import deliveries
from starmart.plans import star
from starmart.sinks import compaction
from starmart.sources import inputs
from tests.compare import same_rows

DIMENSIONS = (star.DIM_IMMIGRATION_PERSONAL, star.DIM_IMMIGRATION_AIRLINE)
SPECS = (star.FACT_IMMIGRATION, *DIMENSIONS)


def files_of(root):
    """Every data file with its time of change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    months = inputs.read_arrivals(spark, sf0001).where("i94mon > 9")
    # Made-up row with a month that is no number.
    return months.unionByName(months.limit(1).withColumn("i94mon", F.lit(float("nan"))))


def test_monthly_loads_add_up_to_the_whole(spark, arrivals, tmp_path):
    root = str(tmp_path)
    deliveries.load_by_month(arrivals, root)
    tables = {s.name: deliveries.read_loaded(spark, root, s).collect() for s in SPECS}
    builders = (star.fact_immigration, star.dim_immigration_personal, star.dim_immigration_airline)
    for spec, build in zip(SPECS, builders, strict=True):
        rows = tables[spec.name]
        assert sorted(r[spec.id_col] for r in rows) == list(range(len(rows)))
        others = [c for c in spec.columns if c != spec.id_col]
        assert same_rows([[r[c] for c in others] for r in rows], build(arrivals).select(*others).collect()), spec.name
    assert max(tables["fact_immigration"], key=lambda r: r["immigration_id"])["month"] is None


def test_loading_again_or_after_a_stop(spark, arrivals, tmp_path):
    root = str(tmp_path)
    one, two = arrivals.where("i94mon = 10"), arrivals.where("i94mon = 11")
    deliveries.load_delivery(one, root, "a")
    first = {s.name: deliveries.read_loaded(spark, root, s).collect() for s in SPECS}
    deliveries.load_delivery(two, root, "b")
    whole, files = {s.name: deliveries.read_loaded(spark, root, s).collect() for s in SPECS}, files_of(root)
    for name, rows in first.items():
        assert set(rows) <= set(whole[name])
    deliveries.load_delivery(two, root, "b")
    assert files_of(root) == files
    # As if the load had stopped before the fact table was finished.
    os.remove(os.path.join(root, "fact_immigration", "delivery-b", "_SUCCESS"))
    assert same_rows(deliveries.read_loaded(spark, root, star.FACT_IMMIGRATION).collect(), first["fact_immigration"])
    deliveries.load_delivery(two, root, "b")
    for spec in SPECS:
        assert same_rows(deliveries.read_loaded(spark, root, spec).collect(), whole[spec.name])


KEY = "state_partition"


@pytest.fixture
def small_files(spark, tmp_path):
    """A made-up table of four loads; one state's name needs escaping in a path, another's is a number."""
    path = str(tmp_path / "table")
    for load in range(4):
        rows = [(load * 100 + i, state) for i in range(30) for state in ("A B", "x=y/%20", "07", None, "big")]
        rows += [(k, "big") for k in range(10_000 * load, 10_000 * load + 10_000)]
        spark.createDataFrame(rows, "id long, state string").withColumn(KEY, F.col("state")).repartition(2).write.mode("append").partitionBy(KEY).parquet(path)
    return path, spark.createDataFrame([], "id long, state string").schema


def rows_of(spark, path, schema):
    return compaction.read_compacted(spark, path, schema, KEY).select("id", "state").collect()


@pytest.mark.parametrize("target", [2**27, 50_000])
def test_compaction_keeps_every_row(spark, small_files, target):
    path, schema = small_files
    before = rows_of(spark, path, schema)
    report = {r[KEY]: r for r in compaction.compact(spark, path, schema, KEY, target).collect()}
    assert same_rows(rows_of(spark, path, schema), before) and same_rows(spark.read.parquet(path).select("id", "state").collect(), before)
    assert set(report) == {"A B", "x=y/%20", "07", None, "big"} and sum(r["n_rows"] for r in report.values()) == len(before)
    assert all(r["files_after"] == 1 < r["files_before"] for k, r in report.items() if k != "big")
    assert report["big"]["files_after"] == 1 if target > 2**20 else 1 < report["big"]["files_after"] < report["big"]["files_before"]
    files = files_of(path)
    again = compaction.compact(spark, path, schema, KEY, target).collect()
    assert files_of(path) == files and all(r["files_before"] == r["files_after"] for r in again)


def test_stopped_compactions_and_later_loads(spark, small_files):
    path, schema = small_files
    before = rows_of(spark, path, schema)
    compaction.compact(spark, path, schema, KEY)
    # As if the run had stopped before its list of replaced files was finished.
    os.remove(os.path.join(path, "_compacted-0", "replaced", "_SUCCESS"))
    assert same_rows(rows_of(spark, path, schema), before)
    compaction.compact(spark, path, schema, KEY)
    assert same_rows(rows_of(spark, path, schema), before)
    more = spark.createDataFrame([(-1, "07")], schema)
    more.withColumn(KEY, F.col("state")).write.mode("append").partitionBy(KEY).parquet(path)
    assert same_rows(rows_of(spark, path, schema), [*before, (-1, "07")])
    report = {r[KEY]: (r["files_before"], r["files_after"]) for r in compaction.compact(spark, path, schema, KEY).collect()}
    assert report["07"] == (2, 1) and report["A B"] == (1, 1)
    assert same_rows(rows_of(spark, path, schema), [*before, (-1, "07")])


def test_only_rows_that_may_be_equal_are_compared_with_the_table(spark, monkeypatch):
    schema, nan = "i int, d double, s string", float("nan")
    table = spark.createDataFrame([(1, 1.0, "a"), (2, nan, None), (3, 0.0, "c"), (4, None, "d"), (None, None, None)], schema)
    rows = spark.createDataFrame([(1, 1.0, "a"), (2, nan, None), (3, -0.0, "c"), (4, None, "e"), (4, None, "e"), (None, None, None), (None, 1.0, None)], schema)
    expected = {(4, None, "e"), (None, 1.0, None)}
    found = deliveries.missing_rows(rows, table).collect()
    assert len(found) == 2 and set(map(tuple, found)) == expected
    # Even if all rows had one hash, none would be taken for another.
    monkeypatch.setattr(F, "hash", lambda *_: F.lit(1))
    assert set(map(tuple, deliveries.missing_rows(rows, table).collect())) == expected
