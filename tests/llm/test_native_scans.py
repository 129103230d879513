"""Decontamination, licence scan and quality rules against plain Python versions."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import decontaminate, licenses, queries, rules
from starmart.llm.text import lower_ascii
from tests.llm.odd_rows import PASSAGE, PROSE, documents

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_words(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def plain_contamination(documents, benchmark, size=13):
    windows = {}
    for item, text in benchmark:
        w = plain_words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in documents:
        w = plain_words(text)
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    items |= found
                    hit |= set(range(i, i + n))
        out.append((doc_id, len(w), len(hit), sorted(items)))
    return sorted(out, key=repr)


BENCHMARK = [(1, PASSAGE), (2, PASSAGE), (3, "été À"), (4, "one"), (5, None), (6, "..."), (7, "the water turns slow and wide"), (7, "the water turns slow and wide")]


@pytest.mark.parametrize("items", [BENCHMARK, BENCHMARK[:2], []])
def test_contamination_equals_a_scan_of_every_window(spark, items):
    docs = documents(spark)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_contamination([(r["doc_id"], r["text"]) for r in docs.collect()], items)
    got = decontaminate.contamination(docs, benchmark)
    assert rows_of(got, "doc_id", "n_words", "n_hit", "items") == expected


def test_contamination_of_the_corpus(spark, sf0001):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    pairs = lambda df, key: [(r[key], r["text"]) for r in df.collect()]
    expected = plain_contamination(pairs(read("documents"), "doc_id"), pairs(read("benchmark"), "item_id"))
    got = decontaminate.contamination(read("documents"), read("benchmark"))
    assert rows_of(got, "doc_id", "n_words", "n_hit", "items") == expected
    assert any(r[2] for r in expected)


def test_large_benchmarks_are_scanned_in_blocks(spark, monkeypatch):
    docs, benchmark = documents(spark), spark.createDataFrame(BENCHMARK, "item_id long, text string")
    whole = rows_of(decontaminate.contamination(docs, benchmark), "doc_id", "n_hit", "items", "spans")
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 5)
    assert rows_of(decontaminate.contamination(docs, benchmark), "doc_id", "n_hit", "items", "spans") == whole


@pytest.mark.parametrize("stretch", [1, 5, 12, 40])
def test_stretches_of_a_text_lose_no_window(spark, monkeypatch, stretch):
    monkeypatch.setattr(decontaminate, "STRETCH_WORDS", stretch)
    test_contamination_equals_a_scan_of_every_window(spark, BENCHMARK)


def test_digest_of_contaminated_documents(spark, sf0001):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).collect()
    plain = plain_contamination([(r["doc_id"], r["text"]) for r in read("documents")], [(r["item_id"], r["text"]) for r in read("benchmark")])
    digest = lambda items: sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
    expected = [(i, n, hit, len(items), digest(items), hit > 0 and 20 * hit >= n) for i, n, hit, items in plain]
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows_of(queries.benchmark_contamination(spark, sf0001), *columns) == sorted(expected, key=repr)


def test_clean_texts_stay_when_they_share_an_id(spark):
    docs = spark.createDataFrame([(1, PASSAGE, "x"), (1, PROSE, "x"), (None, PASSAGE, "x"), (None, None, "x")], "doc_id long, text string, _bad string")
    left = decontaminate.remove_contaminated(docs, spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, None), (1, PROSE)]


def test_documents_and_spans_are_removed(spark):
    docs = documents(spark)
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    left = decontaminate.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9]
    text = spark.createDataFrame([("(A) b, c. d!", [(1, 3)])], "text string, spans array<struct<at: int, end: int>>")
    assert text.select(decontaminate.remove_spans(F.col("text"), F.col("spans"))).first()[0] == "(A. d!"


def test_lower_ascii_leaves_other_letters(spark):
    df = spark.createDataFrame([("AZÉß",), ("AZ",), (None,)], "t string")
    assert [r[0] for r in df.select(lower_ascii(F.col("t"))).collect()] == ["azÉß", "az", None]


def test_phrases_equal_a_plain_search(spark, sf0001):
    def plain(text):
        w = plain_words(text)
        found = [(i, label) for i in range(len(w)) for phrase, label in licenses.PHRASES.items() if w[i : i + len(phrase.split())] == phrase.split()]
        return [len(w), found, sorted({label for _, label in found})]

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).unionByName(documents(spark), allowMissingColumns=True)
    expected = sorted(([r["doc_id"], *plain(r["text"])] for r in docs.collect()), key=repr)
    got = licenses.scan_licenses(docs).select("doc_id", "n_words", "places", "base_labels").collect()
    assert sorted(([r[0], r[1], [tuple(p) for p in r[2]], r[3]] for r in got), key=repr) == expected
    assert any(r[2] for r in expected)


def test_notices_match_by_containment(spark):
    notices = {label: set(licenses._notice_words(text)) for label, text in licenses.NOTICES.items()}
    blocks = [" ".join(sorted(tokens)[: len(tokens) - cut]) for tokens in notices.values() for cut in range(len(tokens))]
    blocks += [PROSE, "", f"{PROSE}\n \n{licenses.NOTICES['bsd']}"]
    docs = spark.createDataFrame(list(enumerate(blocks)), "doc_id long, text string")

    def plain(text):
        parts = [set(plain_words(b)) for b in re.split(licenses.BLANK_LINE, text)]
        best = {label: max(len(p & tokens) / len(tokens) for p in parts) for label, tokens in notices.items()}
        return sorted(label for label, share in best.items() if share >= licenses.MIN_CONTAINMENT)

    got = {r["doc_id"]: sorted(set(r["labels"]) - set(r["base_labels"])) for r in licenses.scan_licenses(docs).collect()}
    phrases = {i: {label for phrase, label in licenses.PHRASES.items() if phrase in " ".join(plain_words(t))} for i, t in enumerate(blocks)}
    assert got == {i: [x for x in plain(t) if x not in phrases[i]] for i, t in enumerate(blocks)}


def test_notices_with_a_few_words_changed(spark):
    words = {
        "isc": "permission to use copy modify and or distribute this software for any purpose with without fee is hereby granted",
        "bsd": "redistribution and use in source binary forms with or without modification are permitted provided that the following conditions met",
    }
    texts = [(label, " ".join(w for w in text.split() if w not in left_out)) for label, text in words.items() for left_out in (["use"], ["with", "or"], ["and", "use", "with"])]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(found) == len(texts) and all(r["labels"] == [r["doc_id"]] for r in found)


def test_notices_stand_in_one_place(spark):
    notice = licenses.NOTICES["unlicense"]
    scattered = " ".join(w + " river" * 100 for w in notice.split())
    inside = [f"{'river ' * before}{notice}{' river' * 200}" for before in range(0, 130, 3)]
    docs = spark.createDataFrame(list(enumerate([scattered, *inside])), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert found.pop(0) == []
    assert len(found) == len(inside) and all(labels == ["unlicense"] for labels in found.values())


def plain_rules(text):
    text = text or ""
    w = SPACED.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_rule_counts_equal_plain_counts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).unionByName(documents(spark), allowMissingColumns=True)
    expected = sorted(((r["doc_id"], *plain_rules(r["text"])) for r in docs.collect()), key=repr)
    got = rules.quality_rules(docs)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected


def test_repeats_in_very_long_texts(spark):
    # Made-up words, all different but for two passages that come again at the end.
    long = [f"w{k}" for k in range(140_000)]
    text = " ".join([*long, *long[5:9], "new", *long[70_000:70_003]])
    got = rules.text_counts(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")).first()
    assert got["n_repeat_words"] == plain_rules(text)[4] == 14


def test_rules_reject_another_shape_of_text(spark):
    # Made-up texts of one language, the last one mostly of symbols.
    prose = [(i, " ".join(f"the w{chr(97 + k % 26)}{'abcdefgh'[k // 26]}{'xyz'[i % 3]}" for k in range(200)), "en") for i in range(30)]
    junk = [(99, " ".join(f"{k}$$#{k}%%" for k in range(300)), "en")]
    kept = {r["doc_id"]: r["kept"] for r in rules.quality_rules(spark.createDataFrame(prose + junk, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99)
    assert all(kept.values())


def test_jensen_shannon_distance(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5])], "p array<double>, q array<double>")
    assert [r[0] for r in df.select(rules.jensen_shannon_distance(F.col("p"), F.col("q"))).collect()] == [1.0, 0.0]


def scan_for_passage(docs):
    return decontaminate.contamination(docs, docs.sparkSession.createDataFrame([(1, PASSAGE)], "item_id long, text string"))


@pytest.mark.parametrize("operator", [licenses.scan_licenses, rules.quality_rules, scan_for_passage])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0


def test_queries_cover_every_document(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    for query in (queries.benchmark_contamination, queries.license_scan, queries.document_quality_rules):
        assert query(spark, sf0001).count() == n
