"""Hard negatives against plain inner products of every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string, slot string"


def plain(rows, is_anchor, positives=5, count=5):
    whole = []
    for vec_id, vector, label, *_ in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole.append((vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for a, label, v in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, own) for i, own, w in whole)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            hard = [(n, j) for n, j, own in scored if own != label and 80 * -p <= 100 * -n <= 100 * -p][:count]
            found += [(a, i, k, j, -p, -n) for k, (n, j) in enumerate(hard, 1)]
    return sorted(found)


def odd_vectors():
    """Made-up vectors: ties, copies, nulls, other lengths, and components that are no numbers."""
    random = np.random.default_rng(4)
    rows = [(i, random.normal(0, 0.3, 20).tolist(), i % 3) for i in range(120)]
    rows += [(200 + i, rows[i % 4][1], i % 2) for i in range(40)]  # copies under other ids
    rows += [(300, rows[0][1], None), (301, None, 1), (302, [], 1), (303, [0.5], 2), (304, [None] * 20, 0)]
    rows += [(305, [float("nan")] * 20, 0), (306, [float("inf")] * 20, 1), (307, [-1.0, 1.0] * 10, 1), (308, [3.7] * 20, 2)]
    return [(*r, "x", "y", "z") for r in rows]


@pytest.mark.parametrize("block_bytes", [negatives.TABLE_BYTES, 20_000])
def test_every_pair_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(negatives, "TABLE_BYTES", block_bytes)  # the small one makes several blocks
    rows = odd_vectors()
    items = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.mine_hard_negatives(items, F.col("vec_id") % 5 == 0)
    expected = plain(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected
    assert len(expected) > 50


def test_repeated_rows_are_rows_of_their_own(spark):
    rows = [(*r, "", "", "") for r in [(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (3, [0.9], 1), (3, [0.9], 1)]]
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    assert [(r["positive_id"], r["negative_id"], r["rank"]) for r in sorted(got)] == [(2, 3, 1), (2, 3, 1), (2, 3, 2), (2, 3, 2)]


@pytest.mark.parametrize("keep", ["false", "vec_id = 301", "vec_id < 100"])
def test_tables_without_vectors_or_anchors_give_no_rows(spark, keep):
    items = spark.createDataFrame(odd_vectors(), SCHEMA).where(keep)
    assert negatives.mine_hard_negatives(items, F.col("vec_id") > 100).count() == 0


def test_embeddings_of_the_corpus(spark, sf0001):
    items = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in items.collect()]
    got = negatives.mine_hard_negatives(items, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 20 == 0)


def test_components_beyond_64_bits_are_refused(spark):
    items = spark.createDataFrame([(1, [1e30], 0, "", "", "")], SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        negatives.mine_hard_negatives(items, F.lit(True))
