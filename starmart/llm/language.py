"""Language identification: a linear model over TF-IDF weighted character n-grams.

Runs of one to three characters of the lower-cased text are hashed into a
fixed number of features. How many training documents hold each feature is
counted over all of them; the classifier is then fitted on a bounded sample
by the follow-the-regularised-leader rule with an elastic-net penalty, which
leaves most weights at exactly zero. A last part of the sample sets the
temperature that turns scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import filter_texts, fit_temperature, labelled_sample, score_texts, small

FEATURES = 2**16
# Documents of each language that the classifier is fitted on.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed run of one, two or three characters stands in ``text``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed, runs = np.uint32(0), []
    for n in range(1, min(3, len(codes)) + 1):
        hashed = (hashed[:-1] if n > 1 else hashed) * np.uint32(0x01000193) ^ codes[n - 1 :] * np.uint32(0x9E3779B1)
        runs.append((hashed ^ hashed >> 15) * np.uint32(0x85EBCA6B) >> 16)
    return np.bincount(np.concatenate(runs), minlength=FEATURES) if runs else np.zeros(FEATURES, np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each feature
    weights: np.ndarray  # features x languages
    temperature: float = 1.0

    def vector(self, text: str) -> np.ndarray:
        weighted = (ngram_counts(text) * self.rarity).astype(np.float32)
        return weighted / max(float(np.sqrt(weighted @ weighted)), 1e-9)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its probability; ``und`` and 0 for texts without a letter."""
        named, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not self.languages or not any(map(str.isalpha, text)):
                named.append(UNDETERMINED)
                continue
            z = self.vector(text) @ self.weights / self.temperature
            p = np.exp(z - z.max())
            best = int(p.argmax())
            named.append(self.languages[best])
            scores[i] = p[best] / p.sum()
        return named, scores


def feature_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all of ``docs``."""

    def held_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(FEATURES + 1, np.int64), 0
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                held[:FEATURES] += ngram_counts(text or "") > 0
                n += 1
        held[FEATURES] = n  # the last place counts the documents
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["feature", "n"])

    # At most one row per feature comes back.
    sums = docs.select("text").mapInArrow(held_by, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(FEATURES + 1)
    for r in sums:
        held[r["feature"]] = r["n"]
    return np.log((1 + held[FEATURES]) / (1 + held[:FEATURES])) + 1


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    epochs: int = 3, rate: float = 1.0, lasso: float = 0.002, ridge: float = 0.001,
) -> np.ndarray:
    """Weights of a multinomial logistic regression fitted one sparse row (features, values) at a time."""
    drift, seen = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = drift[at]
        return np.where(np.abs(z) <= lasso, 0.0, -(z - np.sign(z) * lasso) / ((1 + np.sqrt(seen[at])) / rate + ridge))

    for _ in range(epochs):
        for (at, x), label in zip(rows, labels, strict=True):
            w = weights(at)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            step = (np.sqrt(seen[at] + g * g) - np.sqrt(seen[at])) / rate
            drift[at] += g - step * w
            seen[at] += g * g
    return weights(slice(None)).astype(np.float32)


def train_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); rows without a language or an id teach nothing."""
    known = docs.where(F.col("lang").isNotNull())
    texts, labels, counts = labelled_sample(known, known.select("doc_id", F.col("lang").alias("label")), per_language)
    languages = sorted(counts)
    if not texts:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)))
    blank = LanguageModel(languages, feature_rarity(known), np.zeros((FEATURES, len(languages))))
    rows = [(at := np.flatnonzero(x), x[at]) for x in map(blank.vector, texts)]
    target = np.searchsorted(languages, labels)
    cut = max(1, len(rows) * 4 // 5)
    weights = follow_the_leader(rows[:cut], target[:cut], len(languages))
    logits = np.array([x @ weights[at] for at, x in rows[cut:]]).reshape(-1, len(languages))
    return LanguageModel(languages, blank.rarity, weights, fit_temperature(logits, target[cut:]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; null, empty and letterless texts are ``und`` with score 0."""
    return score_texts(docs, model.predict, "lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """``docs`` whose language the model can tell with a probability of ``min_score`` or more."""
    return filter_texts(docs, lambda texts: model.predict(texts)[1] >= min_score)
