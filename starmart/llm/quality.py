"""Quality classifier: random-indexing word vectors, pooled per document, into a small neural network.

Every word has a place in a table by its hash, and every place a fixed sparse
random index vector. The context vector of a place is the sum of the index
vectors of the words around it, over all documents; it is summed where the
texts are, and only the table travels. A document is the mean of its words'
vectors, with its length and the mean rarity of its words; a two-layer
network, fitted on a bounded sample of labelled documents, turns that into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import filter_texts, fit_temperature, labelled_sample, score_texts, small, sum_arrays

DIMENSIONS = 64
HIDDEN = 32
NONZERO = 6
# Places of the table of word vectors. Rare words may share one.
PLACES = 2**17
# Places worked on at a time, to save memory.
SLICE = 2**13
# Words on each side that count as around a word.
REACH = 2
# Labelled documents of each class that the network is fitted on.
SAMPLE_PER_CLASS = 3000
MIN_PROBABILITY = 0.3
# Words, and runs of other marks.
_TOKEN = re.compile(r"\w+|[^\w\s]+")


@lru_cache(maxsize=2**17)
def place(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass")) % PLACES


def places(text: str) -> np.ndarray:
    return np.fromiter(map(place, _TOKEN.findall(text)), np.int32)


def index_vectors() -> np.ndarray:
    """The random vector of each place, a few plus and minus ones, and a last one of zeros."""
    random = np.random.default_rng(5)
    vectors = np.zeros((PLACES + 1, DIMENSIONS), np.int8)
    for k in range(0, PLACES, SLICE):
        at = random.random((SLICE, DIMENSIONS), np.float32).argpartition(NONZERO, axis=1)[:, :NONZERO]
        np.put_along_axis(vectors[k : k + SLICE], at, random.choice(np.array([-1, 1], np.int8), at.shape), axis=1)
    return vectors


@dataclass(frozen=True)
class WordVectors:
    vectors: np.ndarray  # in half precision
    rarity: np.ndarray  # minus the log of each place's share of all words

    def pool(self, text: str) -> np.ndarray:
        at = places(text)
        if not len(at):
            return np.zeros(DIMENSIONS + 2, np.float32)
        return np.concatenate([self.vectors[at].mean(0, np.float32), [np.log1p(len(at)) / 5, self.rarity[at].mean() / 5]])


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Vectors and rarity of the words of all ``docs``."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        own, gap = index_vectors(), np.full(REACH, PLACES, np.int32)
        context, counts = np.zeros((PLACES + 1, DIMENSIONS), np.float32), np.zeros(PLACES + 1, np.int64)
        for batch in small(batches, 100):
            at = np.concatenate([gap, *(x for t in batch.column("text").to_pylist() for x in (places(t or ""), gap))])
            index, word = own[at], at[REACH:-REACH]
            around = sum(index[k : k + len(word)] for k in range(2 * REACH + 1) if k != REACH)
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            context[word[order][first]] += np.add.reduceat(around[order], first, dtype=np.int32)
            counts += np.bincount(word, minlength=PLACES + 1)
        yield np.concatenate([context[:PLACES].ravel(), counts[:PLACES].astype(np.float32)])

    sums = sum_arrays(docs.select("text"), contexts, PLACES * (DIMENSIONS + 1))
    context, counts = sums[: PLACES * DIMENSIONS].reshape(PLACES, DIMENSIONS), sums[PLACES * DIMENSIONS :]
    index, vectors = index_vectors(), np.empty((PLACES, DIMENSIONS), np.float16)
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
    for k in range(0, PLACES, SLICE):
        vectors[k : k + SLICE] = unit(index[k : k + SLICE].astype(np.float32)) + unit(context[k : k + SLICE])
    rarity = np.log((counts.sum(dtype=np.float64) + PLACES) / (counts + 1))
    return WordVectors(vectors, rarity.astype(np.float32))


@dataclass(frozen=True)
class QualityModel:
    words: WordVectors
    layers: tuple[np.ndarray, ...]
    shift: float = 0.0  # from the sample's share of each class to that of all labelled documents
    temperature: float = 1.0

    def score(self, texts: list[str]) -> np.ndarray:
        z = network(np.array([self.words.pool(t) for t in texts]), self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(z / self.temperature + self.shift, -50, 50)))


def network(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Activations of the hidden layer, and the output before its sigmoid."""
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.005, decay: float = 1e-4) -> tuple[np.ndarray, ...]:
    """Fit by Adam on shuffled batches."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            hidden, z = network(x[at], tuple(layers))
            error = (1 / (1 + np.exp(-z)) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for p, m, s, g in zip(layers, mean, square, (x[at].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)), strict=True):
                g = g + decay * p
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1); null without both classes."""
    texts, y, counts = labelled_sample(docs, labels, per_class)
    if len(set(y)) < 2:
        return None
    words = learn_word_vectors(docs)
    x, cut = np.array([words.pool(t) for t in texts]), len(y) * 4 // 5
    layers = fit_network(x[:cut], y[:cut])
    z = network(x[cut:], layers)[1]
    temperature = fit_temperature(np.stack([np.zeros_like(z), z], 1), y[cut:].astype(int))
    odds = lambda n: np.log(max(n[1], 1) / max(n[0], 1))
    return QualityModel(words, layers, float(odds(counts) - odds(np.bincount(y.astype(int)))), temperature)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)``: probability of good quality. Null texts count as empty; without a model all score 0.5."""
    return score_texts(docs, lambda texts: [model.score(texts) if model else np.full(len(texts), 0.5)], "score double")


def keep_good(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` that score ``min_probability`` or more; all of them without a model."""
    return filter_texts(docs, lambda texts: model.score(texts) >= min_probability) if model else docs
