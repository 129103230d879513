"""Rendezvous hashing: shares, moves when shards are added, and places inside shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, sharding
from tests.llm.odd_rows import documents


def shards(spark, weights, n=20_000):
    keys = spark.range(n).select("id", sharding.shard_of(F.col("id"), weights).alias("shard"))
    return {r["id"]: r["shard"] for r in keys.collect()}


def test_shares_follow_the_weights(spark):
    held = Counter(shards(spark, [1, 2, 5]).values())
    assert all(abs(held[s] / 20_000 - share) < 0.015 for s, share in enumerate([0.125, 0.25, 0.625]))


def test_a_new_shard_takes_records_only_into_itself(spark):
    before, after = shards(spark, [1] * 7), shards(spark, [1] * 7 + [2])
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {7}
    assert abs(len(moved) / len(before) - 2 / 9) < 0.02


def test_a_heavier_shard_only_gains(spark):
    before, after = shards(spark, [1, 1, 1]), shards(spark, [1, 3, 1])
    assert {after[k] for k in before if before[k] != after[k]} == {1}


@pytest.mark.parametrize("weights", [[], [1, 0], [1, -2]])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), weights)


@pytest.mark.parametrize("partitions", [1, 5])
def test_slots_have_no_gaps(spark, partitions):
    placed = spark.range(1000).repartition(partitions).select("id", (F.col("id") % 3).alias("shard"), F.lit(9).alias("slot"))
    slots = defaultdict(list)
    for r in sharding.with_slots(placed, ["id"]).collect():
        slots[r["shard"]].append(r["slot"])
    assert {s: sorted(x) for s, x in slots.items()} == {0: list(range(334)), 1: list(range(333)), 2: list(range(333))}


def test_written_shards_hold_every_record(spark, tmp_path):
    docs = documents(spark).withColumn("shard", F.lit("replaced"))
    sharding.write_shards(docs, "doc_id", [1, 1, 1], str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    placed = docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1, 1, 1]))
    assert sorted(map(repr, back.select(placed.columns).collect())) == sorted(map(repr, placed.collect()))


def test_sharded_rows_of_odd_documents(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sharded_documents(spark, str(tmp_path)).collect()
    plain = [(r["doc_id"], len((r["text"] or "").encode()) + 8, crc32((r["text"] or "").encode())) for r in docs.collect()]
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in rows), key=repr) == sorted(plain, key=repr)
    assert len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1
    assert all(0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24) and r["law"] == "key" for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_no_documents_give_no_shards(spark, tmp_path):
    documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.sharded_documents(spark, str(tmp_path)).count() == 0
