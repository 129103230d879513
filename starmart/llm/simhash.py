"""Near-copy detection: SimHash fingerprints linked within a few differing bits by BK-trees.

A BK-tree keeps each fingerprint under its parent by their Hamming distance,
so a search follows only edges within the radius. One tree over everything
would be searched almost whole, as most fingerprints are about equally far
apart. So fingerprints are first dealt into shards that agree on some bits:
of four parts of 16 bits, two fingerprints within three bits of each other
share at least one part whole, and again one of four parts of the bits that
are left. Each shard has its own tree. A shard with too many fingerprints is
dealt out further in the same way, until its size is bounded by the bits
left, so no shard outgrows a task and no link is lost. Only distinct
fingerprints take part: copies, however many, are one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import small
from starmart.llm.text import row_key
from starmart.operators.graph import connected_components
from starmart.session import materialise

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints that one tree may hold before its shard is dealt out further.
SHARD_BITS = 10


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, over the hashes of all runs of ``size`` words; 0 without words."""
    words = text.lower().split()  # on bytes, both know ASCII only
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)] if words else []
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        votes += np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs``, the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", size) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def tree_links(values: list[int], radius: int) -> list[int]:
    """Link the distinct ``values`` within ``radius`` bits of each other: each one's smallest linked place, followed through."""
    # A node is its place in the list and its children by their distance to it.
    root: tuple[int, dict] = (0, {})
    leader = list(range(len(values)))

    def lead(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    for i in range(1, len(values)):
        value, open_nodes = values[i], [root]
        while open_nodes:
            at, children = open_nodes.pop()
            distance = (values[at] ^ value).bit_count()
            if distance <= radius and (a := lead(at)) != (b := lead(i)):
                leader[max(a, b)] = min(a, b)
            open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        at, children = root
        while (distance := (values[at] ^ value).bit_count()) in children:
            at, children = children[distance]
        children[distance] = (i, {})
    return [lead(i) for i in range(len(values))]


def _submasks(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` shares of its missing bits added, for each share."""
    free = [b for b in range(64) if not mask >> b & 1]
    signed = lambda m: m - 2**64 if m >> 63 else m
    return [signed(mask | sum(1 << int(b) for b in share)) for share in np.array_split(free, parts)]


def _shards(distinct: DataFrame, radius: int) -> DataFrame:
    """Bounded shards ``(mask, bits, members)`` of which one at least holds any two fingerprints within ``radius`` bits."""
    parts = radius + 1
    masks = [m for first in _submasks(0, parts) for m in _submasks(first % 2**64, parts)]
    dealt = distinct.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    done = []
    while True:
        dealt = dealt.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sizes = materialise(sizes, "shard_sizes")
        small = (F.col("n") <= 2**SHARD_BITS) | (64 - F.bit_count("mask") <= SHARD_BITS)
        done.append(dealt.join(sizes.where(small), ["mask", "bits"]).groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members")))
        large = sizes.where(~small)
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]  # at most 4, 16, 64 ... of them
        if not masks:
            break
        finer = [_submasks(m % 2**64, parts) for m in masks]
        deal = distinct.sparkSession.createDataFrame(pa.table({"mask": pa.array(masks, pa.int64()), "finer": pa.array(finer, pa.list_(pa.int64()))}))
        finer_shards = dealt.join(large, ["mask", "bits"]).join(F.broadcast(deal), "mask").select("fingerprint", F.explode("finer").alias("mask"))
        dealt = materialise(finer_shards.distinct(), "finer_shards")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def _clusters(shards: DataFrame, radius: int) -> DataFrame:
    """``(node, group)``: fingerprints linked inside a shard, grouped by the first of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, groups = [], []
            for members in batch.column("members").to_pylist():
                members.sort()
                leads = tree_links([m % 2**64 for m in members], radius)
                for i, lead in enumerate(leads):
                    if lead != i:
                        nodes += [members[i], members[lead]]
                        groups += [members[lead]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(groups, pa.int64())], ["node", "group"])

    return shards.select("members").mapInArrow(run, "node long, group long").distinct()


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id among all documents reached by links
    of ``radius`` differing bits or fewer. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. Rows without
    an id take part; a component of such rows alone has no id.
    """
    marked = materialise(fingerprints(docs, size), "fingerprints")
    distinct = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = materialise(_clusters(_shards(distinct, radius), radius), "fingerprint_links")
    linked = connected_components(links.select("node"), links).withColumnRenamed("node", "fingerprint")
    firsts = linked.join(distinct, "fingerprint")
    smallest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    # Written out, so that the join below can split the rows of a fingerprint that very many documents share.
    named = materialise(
        distinct.join(of_linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "components",
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, the same one however the rows are ordered.

    Rows are told apart by id and text together, so a text stays even if
    another one has its id, and rows without an id are treated like any other.
    """
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    copies = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"))
    first = copies.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
