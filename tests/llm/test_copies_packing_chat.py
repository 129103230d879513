"""Near copies, packing and chat formatting against plain versions."""

from __future__ import annotations

import os
import random
import re

import xxhash
from pyspark.sql import functions as F

from starmart.llm import chat, packing, simhash
from tests.llm.odd_rows import documents


def linked_by_brute_force(marks, radius=3):
    smallest = {}
    for start in sorted(marks):
        if start not in smallest:
            reached, rest = {start}, [start]
            while rest:
                at = rest.pop()
                near = {i for i in marks if i not in reached and (marks[i] ^ marks[at]).bit_count() <= radius}
                reached |= near
                rest += near
            smallest |= dict.fromkeys(reached, start)
    return smallest


def test_components_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = simhash.near_copies(docs).collect()
    marks = {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == linked_by_brute_force(marks)
    assert simhash.keep_one_of_each(docs).count() == len({r["component_id"] for r in rows})


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    # Made-up fingerprints close to a few centres, so that many share most bits.
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in draw.sample(range(24), draw.randint(0, 6))) for c in centres for _ in range(60)}
    monkeypatch.setattr(simhash, "SHARD_BITS", 3)
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    shards = simhash._shards(spark.createDataFrame(signed, "fingerprint long"), 3).collect()
    together = {frozenset((a, b)) for s in shards for a in s["members"] for b in s["members"] if a < b}
    near = {frozenset((a[0], b[0])) for a in signed for b in signed if a < b and ((a[0] ^ b[0]) % 2**64).bit_count() <= 3}
    assert near and near <= together


def test_near_copies_of_odd_rows(spark):
    rows = simhash.near_copies(documents(spark)).collect()
    assert len(rows) == 11
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    assert {r["component_id"] for r in rows if r["doc_id"] in (5, 6, None)} == {5}


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)})) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_vote(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").unionByName(documents(spark).select("doc_id", "text"))
    expected = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    got = [(r["doc_id"], r["fingerprint"] % 2**64) for r in simhash.fingerprints(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_one_of_each_component_stays(spark):
    other = "A made up text about sailing boats that cross the bay at night without any light. " * 5
    docs = documents(spark).unionByName(documents(spark).where("doc_id = 5").withColumn("text", F.lit(other)))
    left = simhash.keep_one_of_each(docs)
    assert left.columns == docs.columns
    # Blank texts are one component; the prose of ids 5, 6 and none is another, and the other text under id 5 stays.
    texts = sorted((r["text"] or "").strip()[:9] for r in left.collect())
    assert texts == sorted(["", "one", "Rivers ca", "A made up", "Été à l'é", "word word", "$$$ *** |"])
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def plain_best_fit(lengths, size):
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits, key=room.__getitem__)] -= n
        else:
            room.append(size - n)
    return sorted(room)


def test_plan_equals_best_fit_one_by_one():
    draw = random.Random(1)
    for size in (10, 37, 64):
        for _ in range(40):
            lengths = [draw.randint(1, size) for _ in range(draw.randint(0, 80))]
            counts = {n: lengths.count(n) for n in lengths}
            used = {}
            for length, _, n, first, each, _ in packing.plan_best_fit(counts, size):
                for k in range(n):
                    used[first + k // each] = used.get(first + k // each, 0) + length
            assert sorted(size - u for u in used.values()) == plain_best_fit(lengths, size)


def test_sequences_hold_every_token_once(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").unionByName(documents(spark).select("doc_id", "text"))
    pieces = packing.token_pieces(docs)
    placed = packing.pack(pieces.drop("ids")).collect()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    tokens = pieces.agg(F.sum("length")).first()[0]
    assert sum(r["length"] for r in placed) == tokens
    assert packing.packed_sequences(pieces).agg(F.sum(F.octet_length("ids"))).first()[0] == 4 * tokens


def test_words_give_the_tokenizer_s_own_ids():
    import numpy as np

    known = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "It's ÉTÉ, naïve!! x²½ ΑΣ. 12,3 a\tb\r\nc 日本 --’s ... ŒUVRE"
    ids = np.array(known.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) == ids


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?")]
    chosen = [*shared, (1, 2, "assistant", "Good day."), (1, 3, "user", "Bye."), (2, 0, "user", "Same"), (None, 0, "user", "lost")]
    rejected = [*shared, (1, 2, "assistant", "Go away."), (2, 0, "user", "Same")]
    frame = lambda rows: spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.format_preferences(frame(chosen), frame(rejected)).collect()}
    one = got[1]
    assert one["prompt_turns"] == 2 and one["prompt"] == "<|system|>\nBe kind.<|end|>\n<|user|>\nHello?<|end|>\n"
    assert [one["chosen"][s["start"] : s["end"]] for s in one["chosen_spans"]] == ["Good day.<|end|>\n"]
    assert [one["rejected"][s["start"] : s["end"]] for s in one["rejected_spans"]] == ["Go away.<|end|>\n"]
    assert set(got) == {1, 2} and got[2]["chosen"] == got[2]["rejected"] == ""


def test_a_worker_keeps_its_words_between_tasks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    first = packing.word_ids(path)
    first["Kept"]
    assert packing.word_ids(path) is first and "Kept" in first
