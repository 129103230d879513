"""Language-model scores: a log-bilinear neural model over a unigram base.

Tokens are counted over all training texts. Every frequent one is a word of
the neural model; rare ones share words by their hash and are told apart by
their counts, and the number of such shared words grows with the number of
rare tokens. The model predicts a word from the two before it: first its
class, then the word among those of the class. There are about as many
classes as words in a class, so the exact normalisers of both cost the square
root of the vocabulary, and the probabilities of all words add up to one.

The model is fitted by noise-contrastive estimation. Every core fits a copy to
its own share of the corpus, and the copies are averaged, each vector weighted
by how often the task has seen its word, so all training text takes part and
only parameters travel.

Counts of frequent tokens, a bounded number, are sent to every task. Rare
tokens meet their counts in a join; none of them is frequent enough to be a
hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import small, sum_arrays
from starmart.session import materialise

# Tokens whose counts every task holds, and how often one must stand in the training texts to have vectors of its own.
FREQUENT_TOKENS = 200_000
LEAST_COUNT = 3
DIMENSIONS = 24
NOISE = 64
BATCH = 4096
# Words scored at a time.
SCORED = 262144
ROUNDS = 2
# Small shares of a corpus are read again until a round has so many steps.
LEAST_STEPS = 100
_REMEMBERED = 400_000
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    return [*(text or b"").lower().split(), END]  # on bytes, both know ASCII only


def _key(token: bytes) -> int:
    """A token's 64-bit hash as a signed long; it stands for the token in tables."""
    h = xxh64_intdigest(token)
    return h - 2**64 if h >> 63 else h


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(key, n)``: how often each token stands in the texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = [pa.array(map(_key, counts), pa.int64()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(found, ["key", "n"])

        for batch in small(batches):
            for text in _texts(batch):
                counts.update(tokens(text))
                if len(counts) > _REMEMBERED:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Frequent(dict):
    """Places of tokens in the table of frequent ones, most frequent first; rare tokens have the place after the last."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def __missing__(self, token: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        key = _key(token)
        at = int(np.searchsorted(self.keys, key))
        found = at < len(self.keys) and self.keys[at] == key
        self[token] = place = int(self.order[at]) if found else len(self.keys)
        return place


def frequent_tokens(counts: DataFrame, most: int = FREQUENT_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the most frequent tokens, at most ``most``, cut where counts fall below a common bound."""
    step = F.floor(8 * F.log2("n")).cast("int")
    steps = {r["step"]: r["tokens"] for r in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("tokens")).collect()}
    total, least = 0, None
    for s in sorted(steps, reverse=True):
        if (total := total + steps[s]) > most:
            break
        least = s
    if least is None:
        return np.array([], np.int64), np.array([], np.int64)
    found = counts.where(step >= least).toArrow()
    keys, n = (found.column(c).to_numpy() for c in ("key", "n"))
    order = np.lexsort((keys, -n))
    return keys[order], n[order]


@dataclass(frozen=True)
class Vocabulary:
    """The neural model's words: frequent tokens, most frequent first, then words that rare tokens share by their hash."""

    keys: np.ndarray  # of the tokens that are a word each
    shares: np.ndarray
    shared_logs: np.ndarray  # log10 of the counts that the tokens of each shared word divide among them

    def words(self, keys: np.ndarray) -> np.ndarray:
        """The shared words of rare tokens."""
        return len(self.keys) + keys % len(self.shared_logs)


def build_vocabulary(counts: DataFrame, distinct: int, keys: np.ndarray, frequent: np.ndarray) -> Vocabulary:
    """``keys`` and ``frequent`` are the most frequent tokens of ``counts``, which has ``distinct`` rows."""
    named = int((frequent >= LEAST_COUNT).sum())
    shared = isqrt(distinct - named) + 1
    # One row per shared word.
    sums = counts.groupBy(F.pmod("key", F.lit(shared)).alias("at")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    held = np.ones(shared)  # a token never seen has a place in each
    held[sums.column("at").to_numpy()] += sums.column("n").to_numpy()
    held -= np.bincount(keys[:named] % shared, frequent[:named] + 1.0, shared)
    mass = np.append(frequent[:named] + 1.0, held)
    return Vocabulary(keys[:named], mass / mass.sum(), np.log10(held))


def encode(docs: DataFrame, keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> DataFrame:
    """Each text as the model's words (unsigned 32-bit numbers), what its frequent tokens add to the scores, and its rare tokens."""
    logs = np.append(np.log10(counts + 1.0), 0.0)
    named = len(vocabulary.keys)
    word_at = np.concatenate([np.arange(named), vocabulary.words(keys[named:]), [0]]).astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Frequent(keys)
        for batch in small(batches):
            columns: list[list] = [[], [], [], [], [], []]
            for text in _texts(batch):
                words = tokens(text)
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                rare = np.flatnonzero(at == len(keys))
                rare_keys = np.fromiter((_key(words[i]) for i in rare), np.int64, len(rare))
                own = word_at[at]
                own[rare] = vocabulary.words(rare_keys)
                values = (len(words), own.tobytes(), logs[at[at < named]].sum(), logs[at[at >= named]].sum(), len(words) - len(rare), rare_keys)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            types = (pa.int64(), pa.binary(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()))
            added = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("row", "doc_id", "held_out")] + added, names)

    names = ["row", "doc_id", "held_out", "n_tokens", "words", "named_log", "other_log", "n_frequent", "rare"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, words binary, named_log double, other_log double, n_frequent long, rare array<long>"
    return docs.select("row", "doc_id", "held_out", "text").mapInArrow(run, types)


class LogBilinear:
    """Vectors of words as context and as prediction, those of classes, and one matrix for each of the two context places.

    Predicted vectors end in a bias. The most frequent words are a class each;
    the others are dealt to classes of one size in order of frequency.
    """

    def __init__(self, shares: np.ndarray, flat: np.ndarray | None = None) -> None:
        n, d = len(shares), DIMENSIONS
        alone = isqrt(n)
        self.starts = np.unique(np.concatenate([np.arange(alone), np.linspace(alone, n, alone + 1).astype(np.int64)]))
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        self.reach = np.cumsum(shares)
        logs = [np.log(s).astype(np.float32) for s in (shares, np.add.reduceat(shares, self.starts[:-1]))]
        self.odds = [x + np.float32(np.log(NOISE)) for x in logs]
        self.shapes = [(n, d), (n, d + 1), (d, d), (d, d), (len(logs[1]), d + 1)]
        if flat is None:
            random = np.random.default_rng(3)
            start = [random.normal(0, 0.1, s) for s in self.shapes]
            start[1][:, -1], start[4][:, -1] = logs
            flat = np.concatenate([p.ravel() for p in start])
        self._flat = np.asarray(flat, np.float32)
        self.parts = self._split(self._flat)

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([int(np.prod(s)) for s in self.shapes])[:-1]
        return [p.reshape(s) for p, s in zip(np.split(flat, cuts), self.shapes, strict=True)]

    def flat(self) -> np.ndarray:
        """All parameters as one array; it is the model's own, not a copy."""
        return self._flat

    def weights(self, seen: np.ndarray) -> np.ndarray:
        """What each parameter of a copy counts for in the average, after it has seen each word so many times."""
        weights = np.full(len(self._flat), seen.sum(), np.float32)
        context, target, *_ = self._split(weights)
        context[:] = target[:, :-1] = seen[:, None]
        return weights

    def learner(self, random: np.random.Generator, rate: float = 0.05) -> Callable[[np.ndarray, np.ndarray, np.ndarray], None]:
        """Noise-contrastive estimation: tell each word, and its class, from words drawn by frequency alone.

        The function takes any number of triples and makes a step for every
        ``BATCH`` of them. Their vectors are copied side by side meanwhile, as
        the processor's cache holds those, but not the whole model.
        """
        squares = [np.full(s, 1e-6, np.float32) for s in self.shapes]

        def learn(before: np.ndarray, last: np.ndarray, word: np.ndarray) -> None:
            drawn = random.random((-(-len(word) // BATCH), NOISE)) * self.reach[-1]
            noise = np.minimum(np.searchsorted(self.reach, drawn, side="right"), len(self.reach) - 1)
            needed = np.zeros(len(self.reach), bool)
            for at in (before, last, word, noise):
                needed[at] = True
            words, place = np.flatnonzero(needed), np.cumsum(needed) - 1
            parts, sums = ([p[0][words], p[1][words], *p[2:]] for p in (self.parts, squares))
            step = _stepper(parts, sums, [self.odds[0][words], self.odds[1]], self.class_of[words], rate)
            before, last, word, noise = (place[at] for at in (before, last, word, noise))
            for k, some in enumerate(noise):
                step(*(at[k * BATCH : (k + 1) * BATCH] for at in (before, last, word)), some)
            for whole, part in ((self.parts, parts), (squares, sums)):
                whole[0][words], whole[1][words] = part[:2]

        return learn

    def scorer(self) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Natural-log probabilities of words after the two before them."""
        context, target, near, far, head = self.parts
        after_last, after_before = context @ near, context @ far

        def score(before: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
            # Many words follow the same two; what does not depend on the word is worked out once.
            pairs, at = np.unique(before * len(context) + last, return_inverse=True)
            hidden = np.ones((len(pairs), DIMENSIONS + 1), np.float32)
            hidden[:, :-1] = after_last[pairs % len(context)] + after_before[pairs // len(context)]
            own = self.class_of[word]
            found = np.einsum("ij,ij->i", hidden[at], head[own]) - _log_sums(hidden, head)[at]
            order = np.argsort(own, kind="stable")
            order = order[np.diff(self.starts)[own[order]] > 1]
            for some in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(order) else ():
                first, end = self.starts[own[some[0]]], self.starts[own[some[0]] + 1]
                rows = hidden[at[some]]
                found[some] += np.einsum("ij,ij->i", rows, target[word[some]]) - _log_sums(rows, target[first:end])
            return found

        return score


def _stepper(parts: list[np.ndarray], squares: list[np.ndarray], odds: list[np.ndarray], class_of: np.ndarray, rate: float) -> Callable[..., None]:
    """Steps that change ``parts`` of a model, and ``squares``, the sums of their squared gradients, in place."""
    context, target, near, far, head = parts
    every = np.arange(DIMENSIONS)

    def descend(part: int, at: np.ndarray, g: np.ndarray) -> None:
        s = g * g
        s += squares[part].take(at, 0)
        squares[part][at] = s
        g /= np.sqrt(s, out=s)
        g *= np.float32(-rate)
        g += parts[part].take(at, 0)
        parts[part][at] = g

    def step(before: np.ndarray, last: np.ndarray, word: np.ndarray, noise: np.ndarray) -> None:
        a, b = context.take(last, 0), context.take(before, 0)
        hidden = np.ones((len(word), DIMENSIONS + 1), np.float32)
        np.add(a @ near, b @ far, out=hidden[:, :-1])
        told = ((1, target, odds[0], word, noise), (4, head, odds[1], class_of[word], class_of[noise]))
        # Both kinds of noise in one product; the odds go into the biases.
        away = np.concatenate([vectors[drawn] for _, vectors, _, _, drawn in told])
        biased = away.copy()
        biased[:, -1] -= np.concatenate([chance[drawn] for _, _, chance, _, drawn in told])
        false = _sigmoid(hidden @ biased.T)
        false /= len(word)
        back, pushed, found = false @ away[:, :-1], np.split(false.T @ hidden, 2), []
        for (part, vectors, chance, own, drawn), push in zip(told, pushed, strict=True):
            to = vectors.take(own, 0)
            real = ((_sigmoid(np.einsum("ij,ij->i", hidden, to) - chance[own]) - 1) / len(word))[:, None]
            back += real * to[:, :-1]
            found.append((part, *_sum_rows(np.concatenate([own, drawn]), np.concatenate([real * hidden, push]))))
        found.append((0, *_sum_rows(np.concatenate([last, before]), np.concatenate([back @ near.T, back @ far.T]))))
        for part, at, g in (*found, (2, every, a.T @ back), (3, every, b.T @ back)):
            descend(part, at, g)

    return step


def _sigmoid(z: np.ndarray) -> np.ndarray:
    """Worked out in the place of ``z``."""
    with np.errstate(over="ignore"):  # one through infinity is the zero wanted
        np.exp(np.negative(z, out=z), out=z)
    z += 1
    return np.reciprocal(z, out=z)


def _log_sums(hidden: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each row, the logarithm of the summed exponentials of its products with ``vectors``."""
    found, ones = np.empty(len(hidden), np.float32), np.ones(len(vectors), np.float32)
    # No product is above that of the lengths; most models' are too small to overflow.
    large = np.sqrt((hidden**2).sum(1).max() * (vectors**2).sum(1).max()) > 80
    for k in range(0, len(hidden), 256):  # small enough for the processor's cache
        z = hidden[k : k + 256] @ vectors.T
        most = z.max(1) if large else np.float32(0)
        if large:
            z -= most[:, None]
        found[k : k + 256] = np.log(np.exp(z, out=z) @ ones) + most
    return found


def _sum_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of ``at`` and the sum of the rows of each."""
    order, latest = np.arange(len(at)), np.empty(at.max() + 1, np.int64)
    latest[at] = order
    same = latest[at]  # one of the rows that share a place stands for all of them
    chosen = same == order
    cells = ((np.cumsum(chosen) - 1)[same] * rows.shape[1])[:, None] + np.arange(rows.shape[1])
    sums = np.bincount(cells.ravel(), rows.ravel())
    return at[chosen], sums.reshape(-1, rows.shape[1]).astype(np.float32)


def _in_context(texts: list[bytes], end: int) -> np.ndarray:
    """Three rows: the word two before, the word before, and each word of the texts; texts begin after an end."""
    found = []
    for words in texts:
        own = np.concatenate([[end, end], np.frombuffer(words, "<u4")]).astype(np.int64)
        found.append(np.stack([own[:-2], own[1:-1], own[2:]]))
    return np.concatenate(found, 1)


def train(encoded: DataFrame, shares: np.ndarray, end: int, rounds: int = ROUNDS) -> LogBilinear:
    """Fit copies of the model to the shares of ``encoded`` that tasks hold, and average them, ``rounds`` times.

    Every round visits every word of the texts. There is a copy for each core
    at most, so what travels does not grow with the texts. Every machine keeps
    the model that a round starts from on its disk, for that round only.
    """
    context = encoded.sparkSession.sparkContext
    model, texts = LogBilinear(shares), encoded.select("words").coalesce(context.defaultParallelism)

    def fit(sent: Broadcast, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            shares, start = sent.value
            own, random, seen = LogBilinear(shares, start.copy()), np.random.default_rng(seed), np.zeros(len(shares))
            learn, steps, again = own.learner(random), 0, []

            def visit(triples: np.ndarray) -> int:
                learn(*triples[:, random.permutation(triples.shape[1])])
                return -(-triples.shape[1] // BATCH)

            for batch in small(batches):
                triples = _in_context(batch.column("words").to_pylist(), end)
                seen += np.bincount(triples[2], minlength=len(seen))
                steps += visit(triples)
                again = [*again, triples] if steps < LEAST_STEPS else []
            while again and steps < LEAST_STEPS:
                steps += sum(map(visit, again))
            if steps:
                # The model is large, and every core has one: no copy more than needed.
                del learn
                change = np.concatenate([own.flat(), seen], dtype=np.float32)
                change[: len(start)] -= start
                change[: len(start)] *= own.weights(seen)
                yield change

        return run

    for r in range(rounds):
        start = model.flat()
        sent = context.broadcast((shares, start))
        try:
            sums = sum_arrays(texts, fit(sent, r), len(start) + len(shares))
        finally:
            sent.destroy()
        weights = model.weights(sums[len(start) :])
        model = LogBilinear(shares, start + sums[: len(start)] / np.maximum(weights, 1))
    return model


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``), learned from those that are not ``held_out``.

    ``base_score`` is that of smoothed token counts alone, ``score`` the
    neural model's. Tokens never seen in training share one place, in both.
    ``n_known`` counts the tokens seen in training, ``train_tokens`` all
    training tokens. A null or empty text is its end alone. Repeated rows are
    scored one by one.
    """
    marked = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    counts = materialise(count_tokens(marked.where(~F.col("held_out"))), "token_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    keys, frequent = frequent_tokens(counts)
    vocabulary = build_vocabulary(counts, distinct, keys, frequent)
    encoded = materialise(encode(marked, keys, frequent, vocabulary), "encoded")

    named, shared_logs = len(vocabulary.keys), vocabulary.shared_logs
    ends = np.flatnonzero(vocabulary.keys == _key(END))
    end = int(ends[0]) if len(ends) else int(vocabulary.words(np.array([_key(END)]))[0])
    model = train(encoded.where(~F.col("held_out")), vocabulary.shares, end)

    shares, parameters = vocabulary.shares, model.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = LogBilinear(shares, parameters).scorer()
        for batch in small(batches):
            triples = _in_context(batch.column("words").to_pylist(), end)
            logs = np.concatenate([score(*triples[:, k : k + SCORED]) for k in range(0, triples.shape[1], SCORED)]) / np.log(10)
            shared = triples[2] >= named
            logs[shared] -= shared_logs[triples[2][shared] - named]
            # Every text has its end at least.
            first = np.cumsum([0, *batch.column("n_tokens").to_pylist()[:-1]])
            kept = batch.select(["row", "doc_id", "held_out", "n_tokens", "named_log", "other_log", "n_frequent"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.add.reduceat(logs.astype(np.float64), first))], [*kept.schema.names, "model_log"])

    scored = encoded.drop("rare").mapInArrow(run, encoded.drop("rare", "words").schema.simpleString()[7:-1].replace(":", " ") + ", model_log double")
    rare = encoded.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_log"), F.count("n").alias("n_rare_known")
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("named_log") + F.col("other_log") + rare_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model_log") + F.col("other_log") + rare_log).alias("score"),
    )
