"""Traveller linkage against a brute-force union-find, and sketch accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.checks import check_not_null
from starmart.operators.graph import component_sizes, connected_components, linked_components
from starmart.plans import approx
from starmart.sources import inputs
from tests.compare import duckdb_connection, normalise


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in pairs:
        find(node)
        if group is None or (isinstance(group, float) and math.isnan(group)):
            continue
        if group in by_group:
            a, b = find(node), find(by_group[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_group[group] = node
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_a_hot_component_is_split_over_tasks(spark):
    # Nine of ten nodes belong to component 1.
    labels = spark.range(0, 50_000, 1, 8).select(F.col("id").alias("node"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("component"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sized = component_sizes(labels)
        assert max(r["size"] for r in sized.collect()) == 45_000
        assert "skew=true" in sized._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def sf01_arrivals(spark, data_dir):
    return inputs.read_arrivals(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def duck(data_dir):
    return duckdb_connection(os.path.join(data_dir, "sf0.01"))


def test_distinct_estimates_within_five_percent(sf01_arrivals, duck):
    exact = dict(duck.execute("SELECT i94port, count(DISTINCT cicid) FROM arrivals GROUP BY 1").fetchall())
    got = {r["port_code"]: r["approx_arrivals"] for r in approx.approx_distinct_travellers_per_port(sf01_arrivals).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_column_profile(sf01_arrivals, duck):
    got = {r["column_name"]: r for r in approx.approx_column_profile(sf01_arrivals).collect()}
    assert set(got) == set(sf01_arrivals.columns)
    for c in sf01_arrivals.columns:
        n, nulls, distinct = duck.execute(f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM arrivals').fetchall()[0]
        assert got[c]["n_rows"] == n and got[c]["n_null"] == nulls
        assert abs(got[c]["approx_distinct"] - distinct) <= 0.05 * distinct, c


def test_stay_quantiles_are_data_values_of_the_right_rank(sf01_arrivals, duck):
    stays = duck.execute(
        """SELECT CAST(trunc(i94visa) AS INTEGER), floor(depdate) - floor(arrdate) FROM (SELECT DISTINCT * FROM arrivals)
           WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND depdate IS NOT NULL AND NOT isnan(depdate) AND depdate >= arrdate"""
    ).fetchall()
    by_visa = {}
    for v, s in stays:
        by_visa.setdefault(v, []).append(s)
    for r in approx.approx_stay_quantiles(sf01_arrivals).collect():
        values = by_visa[r["visa"]]
        assert r["n_with_stay"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x <= v for x in values) / len(values) >= q - 0.01
            assert sum(x < v for x in values) / len(values) <= q + 0.01


def test_median_temperature_is_the_middle_reading(spark):
    # Made-up series: an empty reading does not count, and two cities of a country are taken together.
    readings = [("A", "X", "1"), ("A", "X", "2"), ("A", "Y", "30"), ("A", "Y", None), ("B", "Z", "-4.5")]
    rows = [(f"2000-{month:02d}-01", value, "0.1", city, country, "1N", "1E") for month, (country, city, value) in enumerate(readings, 1)]
    temps = spark.createDataFrame(
        rows, "dt string, AverageTemperature string, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string"
    )
    got = {r["country"]: (r["n_readings"], r["approx_median"]) for r in approx.approx_median_temperature_per_country(temps).collect()}
    assert got == {"A": (3, 2.0), "B": (1, -4.5)}


def test_null_check_counts_each_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    assert {r["column_name"]: r["null_rows"] for r in check_not_null(df, ["a", "b"]).collect()} == {"a": 1, "b": 2}
    assert {r["null_rows"] for r in check_not_null(df.limit(0), ["a", "b"]).collect()} == {0}


def test_top_ports_threshold(sf01_arrivals, duck):
    total = duck.execute("SELECT count(*) FROM arrivals").fetchall()[0][0]
    counts = dict(duck.execute("SELECT i94port, count(*) FROM arrivals GROUP BY 1").fetchall())
    got = {r["port_code"]: r["approx_rows"] for r in approx.approx_top_ports(sf01_arrivals).collect()}
    assert all(p in got for p, n in counts.items() if n >= 0.01 * total)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.05 * counts[p] for p in got)


def test_sample_rate_per_state(sf01_arrivals):
    sample = approx.sample_arrivals_by_state(sf01_arrivals, 0.01, seed=42)
    again = approx.sample_arrivals_by_state(sf01_arrivals, 0.01, seed=42)
    assert normalise(sample.collect()) == normalise(again.collect())
    sizes = {r["i94addr"]: r["count"] for r in sample.groupBy("i94addr").count().collect()}
    for r in sf01_arrivals.groupBy("i94addr").count().collect():
        n = r["count"]
        assert abs(sizes.get(r["i94addr"], 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_long_chain_converges_in_few_rounds(spark):
    # A made-up chain 0-1-2-...-300 where consecutive ids share a group; ids are shuffled so order gives no hint.
    n = 301
    order = list(range(n))
    rng = random.Random(3)
    rng.shuffle(order)
    memberships = [(order[i], i) for i in range(n - 1)] + [(order[i + 1], i) for i in range(n - 1)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges = spark.createDataFrame(memberships, "node long, group long")
    labels = connected_components(nodes, edges, max_rounds=25)
    assert {r["component"] for r in labels.collect()} == {0}


def test_samples_do_not_depend_on_how_files_are_split(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    drawn = []
    try:
        for split in ("128m", "256k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            drawn.append(sorted(map(repr, approx.sample_arrivals_by_state(inputs.read_arrivals(spark, root)).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0] == drawn[1] != []


def test_only_nodes_that_share_a_group_are_linked(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (5, None), (6, "d"), (6, "e")]
    memberships = spark.createDataFrame(rows, "node long, group string")
    assert sorted(map(tuple, linked_components(memberships).collect())) == [(2, 2), (3, 2), (4, 2)]
    everyone = connected_components(memberships.select("node"), memberships).collect()
    assert sorted(map(tuple, everyone)) == [(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6)]
