"""Toxicity: learn from whole documents' labels which sentences offend.

Only documents are labelled, but it is a sentence that offends. Each
sentence gets a probability from its words; a document is toxic unless all
of its sentences are harmless (noisy-or). Fitting that to the documents'
labels teaches the words' weights, which then also point out the sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.batches import labelled_sample, score_texts

# Labelled documents of each class that the word weights are fitted on.
SAMPLE_PER_CLASS = 3000
MIN_PROBABILITY = 0.7
# Words, and what ends a sentence.
_TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]?")
_ENDS = frozenset(".!?\n")


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def offends(self, words: set[str]) -> float:
        """The probability that a sentence of these words offends: 0 if none of them has a weight."""
        known = words & self.weights.keys()
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, known))))) if known else 0.0

    def sentence_scores(self, text: str) -> list[tuple[str, float]]:
        """The sentences of ``text``, each with the probability that it offends."""
        return [(s, self.offends(set(_TOKEN.findall(s.lower())))) for s in _SENTENCE.findall(text) if s.strip()]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic: that not all of its sentences are harmless."""
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            # Most texts hold no weighted word at all and need no look at their sentences.
            if not self.weights.keys().isdisjoint(_TOKEN.findall(text := text.lower())):
                out[i] = 1 - np.prod([1 - self.offends(set(_TOKEN.findall(s))) for s in _SENTENCE.findall(text)])
        return out


def fit_sentences(texts: list[str], labels: np.ndarray, min_count: int = 5, steps: int = 150, rate: float = 0.1, lasso: float = 2e-4) -> ToxicityModel:
    """Fit word weights by noisy-or over sentences; weights that do not earn their keep become zero."""
    bags = [[ws for s in _SENTENCE.findall(t.lower()) if (ws := set(_TOKEN.findall(s)) - _ENDS)] or [set()] for t in texts]
    counts = Counter(w for bag in bags for w in set().union(*bag))
    places = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= min_count))}
    sentence_doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    sentences = [s for b in bags for s in b]
    word = np.array([places[w] for s in sentences for w in s if w in places], np.int64)
    owner = np.repeat(np.arange(len(sentences)), [sum(w in places for w in s) for s in sentences])
    w, bias = np.zeros(len(places)), -6.0
    mean, square = np.zeros(len(places) + 1), np.zeros(len(places) + 1)
    for step in range(1, steps + 1):
        z = np.clip(bias + np.bincount(owner, w[word], len(sentences)), -30, 30)
        harmless = np.bincount(sentence_doc, np.logaddexp(0, z), len(bags))
        toxic = np.clip(-np.expm1(-harmless), 1e-6, 1)
        # Of -log P(label): harmless documents push every sentence down, toxic ones pull up the likeliest.
        pull = np.where(labels == 1, 1 - 1 / toxic, 1.0)
        g = pull[sentence_doc] / (1 + np.exp(-z)) / len(bags)
        grad = np.append(np.bincount(word, g[owner], len(places)), g.sum())
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad**2 - square)
        move = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        delta = move * mean / (1 - 0.9**step)
        w = w - delta[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - move[:-1] * lasso, 0)
        bias -= delta[-1]
    return ToxicityModel({k: float(w[i]) for k, i in places.items() if abs(w[i]) > 0.05}, float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1)."""
    texts, y, _ = labelled_sample(docs, labels, per_class)
    return fit_sentences(texts, y) if len(set(y)) == 2 else ToxicityModel({}, -6.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: probability that the text is toxic; 0 for null and empty texts."""
    return score_texts(docs, lambda texts: [model.score(texts)], "score double")


def offending_sentences(docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5) -> DataFrame:
    """``(doc_id, sentences)``: the sentences of each text that offend with ``min_probability`` or more."""

    def find(texts: list[str]) -> list:
        return [[[s for s, p in model.sentence_scores(t) if p >= min_probability] for t in texts]]

    return score_texts(docs, find, "sentences array<string>")
