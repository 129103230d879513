"""Language, toxicity, quality and token models on small made-up corpora with known answers."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import batches, language, lm, quality, toxicity
from starmart.llm.text import id_remainder
from tests.llm.odd_rows import documents

ODD_ROWS = 11


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_of_held_out_documents(spark, corpus):
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language.train_language_model(corpus.where(~held_out))
    found = language.identify_languages(corpus.where(held_out), model).join(corpus, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify_languages(documents(spark), model).collect()
    assert len(odd) == ODD_ROWS
    assert {r["doc_id"]: r["lang_pred"] for r in odd}.items() >= {1: "und", 2: "und", 3: "und", 9: "und"}.items()
    kept = language.keep_identified(documents(spark), model)
    assert kept.columns == documents(spark).columns and kept.count() <= ODD_ROWS


def test_fractions_and_powers_are_no_letters():
    model = language.LanguageModel(["en"], np.ones(language.FEATURES), np.ones((language.FEATURES, 1)))
    named, scores = model.predict(["½ ²", "", "12 €!", "é", "½a", "字"])
    assert named == ["und", "und", "und", "en", "en", "en"] and scores[:3].tolist() == [0, 0, 0]


def test_arrays_are_summed_in_one_step_and_in_two(spark, monkeypatch):
    size = batches.BLOCK + 10

    def arrays(found):
        for batch in found:
            for i in batch.column("id").to_pylist():
                array = np.zeros(size, np.float32)
                array[i], array[-1] = i, 1
                yield array

    for few in (batches.FEW_SHARES, 0):
        monkeypatch.setattr(batches, "FEW_SHARES", few)
        sums = batches.sum_arrays(spark.range(50).repartition(9), arrays, size)
        assert np.allclose(sums[:50], np.arange(50), rtol=1e-3) and sums[-1] == 50 and not sums[50:-1].any()
    assert not batches.sum_arrays(spark.range(0), arrays, size).any()


def test_toxic_sentences_are_located(spark):
    # Made-up documents: those that hold the word "vile" are labelled toxic.
    rows = [(i, f"The house number {i} stood there. " + ("You vile thing. " if i % 3 == 0 else "") + "It rained all day.", int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity_model(docs, docs.select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= toxicity.MIN_PROBABILITY) == bool(label) for i, _, label in rows)
    found = {r["doc_id"]: r["sentences"] for r in toxicity.offending_sentences(docs, model).collect()}
    assert [s.strip() for s in found[3]] == ["You vile thing."] and found[4] == []
    assert toxicity.score_toxicity(documents(spark), model).count() == ODD_ROWS


def test_quality_of_held_out_documents(spark):
    # Made-up documents: good ones are sentences, bad ones are marks and repeats.
    good = "the river bends near a mill where people trade grain and tell old stories".split()
    rows = [(i, " ".join(good[(i * k) % len(good)] for k in range(1, 40)) if i % 2 else f"$$ {i % 7} ## buy buy buy !! " * 9, i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train_quality_model(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[300:])
    assert quality.score_quality(documents(spark), model).count() == ODD_ROWS
    assert quality.keep_good(documents(spark), None).count() == ODD_ROWS


def test_quality_of_words_that_no_labelled_document_holds(spark):
    # Made-up documents: words ga and gb stand together, as do ba and bb, but the labelled ones hold only ga and ba.
    def text(kinds, i):
        return " ".join(f"{kinds[k % len(kinds)]}{(i * 7 + k * k) % 20}" for k in range(60))

    labelled = [(i, text(["ga"] if i % 2 else ["ba"], i), i % 2) for i in range(300)]
    others = [(i, text(["ga", "gb", "gb"] if i % 2 else ["ba", "bb", "bb"], i), None) for i in range(300, 900)]
    unseen = [(i, text(["gb"] if i % 2 else ["bb"], i), None) for i in range(900, 940)]
    docs = spark.createDataFrame(labelled + others + unseen, "doc_id long, text string, label int")
    model = quality.train_quality_model(docs, docs.select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.where("doc_id >= 900"), model).collect()}
    assert all((score >= 0.5) == bool(i % 2) for i, score in scores.items())


def test_token_scores(spark, corpus):
    docs = corpus.select("doc_id", "text").unionByName(documents(spark).select("doc_id", "text"))
    rows = lm.score_documents(docs, id_remainder(F.col("doc_id"), 7) == 2).collect()
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    counts = Counter()
    held = {r["doc_id"] for r in rows if r["held_out"]}
    for r in docs.collect():
        if r["doc_id"] not in held:
            counts.update(lm.tokens((r["text"] or "").encode()))
    total, base = sum(counts.values()), {}
    for doc_id, text in texts:
        words = lm.tokens((text or "").encode())
        base.setdefault(doc_id, []).append(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    assert len(rows) == docs.count() and {r["train_tokens"] for r in rows} == {total}
    assert all(any(math.isclose(r["base_score"], b, rel_tol=1e-9) for b in base[r["doc_id"]]) for r in rows)
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_model_probabilities_add_up_to_one():
    score = lm.LogBilinear(np.full(20, 0.05)).scorer()
    total = np.exp(score(np.full(20, 5), np.full(20, 3), np.arange(20))).sum()
    assert math.isclose(total, 1, rel_tol=1e-4)


def test_less_frequent_words_are_told_apart(spark):
    # Made-up texts of 2,000 equally frequent words, in which each is followed by one of its own.
    rows = [(i, " ".join(f"a{(i * 37 + k * 11) % 1000} b{(i * 37 + k * 11) % 1000}" for k in range(100))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    held_out = lm.score_documents(docs, F.col("doc_id") % 10 == 0).where("held_out")
    gain = held_out.select(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    assert gain > 0.5


def test_every_round_visits_every_word_equally_often(spark, monkeypatch):
    random = np.random.default_rng(1)
    texts = [random.integers(0, 50, 300).astype("<u4").tobytes() for _ in range(40)]
    visited = []

    def fit_here(_, fit, size):
        visited.append(Counter())
        return sum(fit(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["words"])])))

    def learner(model, random):
        return lambda *triples: visited[-1].update(zip(*(x.tolist() for x in triples), strict=True))

    monkeypatch.setattr(lm, "sum_arrays", fit_here)
    monkeypatch.setattr(lm.LogBilinear, "learner", learner)
    lm.train(spark.createDataFrame([(b"",)], "words binary"), np.full(50, 0.02), 0)
    held = Counter(zip(*lm._in_context(texts, 0).tolist(), strict=True))
    for found in visited:
        assert found.keys() == held.keys()
        assert len({found[t] / n for t, n in held.items()}) == 1
    assert len(visited) == lm.ROUNDS


def test_training_leaves_no_copy_of_the_model_on_disk(spark):
    def large_files() -> set[Path]:
        return {f for f in Path(spark.sparkContext._temp_dir).rglob("*") if f.is_file() and f.stat().st_size > 2_000_000}

    before, words = large_files(), np.arange(1000, dtype="<u4").tobytes()
    model = lm.train(spark.createDataFrame([(words,)] * 4, "words binary"), np.full(20_000, 1 / 20_000), 0)
    assert model.flat().nbytes > 2_000_000
    assert large_files() <= before


def test_training_tasks_hold_few_copies_of_the_model(spark, monkeypatch):
    words, peaks = np.arange(1000, dtype="<u4").tobytes(), []

    def fit_here(_, fit, size):
        tracemalloc.start()
        try:
            changes = list(fit(iter([pa.RecordBatch.from_arrays([pa.array([words], pa.binary())], ["words"])])))
            peaks.append(tracemalloc.get_traced_memory()[1] / (4 * size))
        finally:
            tracemalloc.stop()
        return sum(changes)

    monkeypatch.setattr(lm, "sum_arrays", fit_here)
    lm.train(spark.createDataFrame([(b"",)], "words binary"), np.full(200_000, 1 / 200_000), 0)
    assert max(peaks) < 5


def test_rows_of_one_place_are_added_up():
    at, rows = np.array([7, 2, 7, 0, 2, 7]), np.arange(12, dtype=np.float32).reshape(6, 2)
    places, sums = lm._sum_rows(at, rows)
    assert dict(zip(places.tolist(), sums.tolist(), strict=True)) == {0: [6, 7], 2: [10, 12], 7: [14, 17]}


def test_empty_tables(spark):
    nothing = documents(spark).limit(0)
    assert language.identify_languages(nothing, language.train_language_model(nothing)).count() == 0
    assert lm.score_documents(nothing, F.lit(False)).count() == 0
    labels = nothing.select("doc_id", F.lit(1).alias("label"))
    assert toxicity.score_toxicity(nothing, toxicity.train_toxicity_model(nothing, labels)).count() == 0
    assert quality.score_quality(nothing, quality.train_quality_model(nothing, labels)).count() == 0
