"""Sequence packing: fill training sequences of fixed length by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is worked out on
the count of each length, at most one number per length, however many pieces
there are: the longest go first, each into the open sequence with the least
room that still holds it, found by a segment tree over the room left. The
plan says which ranks of each length go where; every piece finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import small
from starmart.session import materialise

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# What a run of equal placements says besides its length.
RUN_FIELDS = ("rank", "n", "first", "each", "offset")
# Words whose token ids a Python worker remembers.
REMEMBERED_WORDS = 300_000
# Plain words: Latin letters, then marks other than the apostrophe, which may part a word in other places.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# How byte-level vocabularies spell bytes: visible ones as themselves, the rest as the characters from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLED = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _VISIBLE))}


class WordIds(dict):
    """Token ids of single words as little-endian unsigned 32-bit numbers.

    For a tokenizer that never looks across white space, lower-cases its
    input and takes letters and marks apart. A plain word goes straight to
    its model, which is several times faster than a full call.
    """

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if plain := _PLAIN.fullmatch(word):
            spelled = plain[1].lower().encode().decode("latin-1").translate(_SPELLED)
            ids = [t.id for t in self.model.tokenize(spelled)]
            marks = self[plain[2]] if plain[2] else b""
        else:
            ids, marks = self.tokenizer.encode(word, add_special_tokens=False).ids, b""
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids) + marks
        return found


@lru_cache(maxsize=1)
def word_ids(tokenizer_path: str) -> WordIds:
    """The words a Python worker knows, kept from one task to its next."""
    return WordIds(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Texts as token ids, each text ended by id 0 and cut after every ``size`` tokens.

    Returns per piece ``doc_id``, ``piece`` and ``start`` (its number and the
    tokens before it, from 0), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers). A null or empty text is its end alone. The tokenizer
    file must lie at the same path on every machine; by default it is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in small(batches):
            rows, ids = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                for piece, at in enumerate(range(0, len(tokens), 4 * size)):
                    ids.append(tokens[at : at + 4 * size])
                    rows.append((row, piece, at // 4, len(ids[-1]) // 4))
            row, piece, start, length = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class OpenRoom:
    """Segment tree over the room left in open sequences, to find the tightest that still holds a piece."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.any_open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.any_open[at] = is_open
        while at > 1:
            at //= 2
            self.any_open[at] = self.any_open[2 * at] or self.any_open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open room of ``length`` or more."""
        at = length + self.leaves
        while not self.any_open[at]:
            while at % 2:  # a right child: what lies further right hangs from an ancestor
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any_open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Returns runs of equal placements: length, rank of the first piece, number
    of pieces, first sequence, pieces in each sequence, offset of the first
    piece in each.
    """
    plan, room = [], OpenRoom(size)
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room left: runs of sequences (first, how many)
    sequences = 0

    def put(left: int, first: int, n: int) -> None:
        if n and left:
            open_runs.setdefault(left, []).append((first, n))
            room.set(left, True)

    for length in sorted(counts, reverse=True):
        rank, left_over = 0, counts[length]
        while left_over:
            tightest = room.tightest(length)
            if tightest is None:
                tightest, first, n = size, sequences, -(-left_over // (size // length))
                sequences += n
            else:
                first, n = open_runs[tightest].pop()
                room.set(tightest, bool(open_runs[tightest]))
            # The piece just placed leaves its sequence the tightest, so each one is filled before the next.
            each = tightest // length
            used = min(n, -(-left_over // each))
            placed = min(left_over, used * each)
            plan.append((length, rank, placed, first, each, size - tightest))
            full, rest = divmod(placed, each)
            put(tightest - each * length, first, full)
            put(tightest - rest * length, first + full, 1 if rest else 0)
            put(tightest, first + used, n - used)
            rank, left_over = rank + placed, left_over - placed
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to ``size``) with their ``sequence_id`` and ``offset``.

    The pieces are written out once, so that their ranks hold still. Pieces
    straight from :func:`token_pieces` are best written out before, or each
    task holds two Python workers at a time, one to cut and one to rank.
    """

    def rank_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - first + seen[length[order]]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "_place"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = materialise(pieces.mapInArrow(rank_in_task, f"{columns}, _place long").withColumn("_task", F.spark_partition_id()), "pieces")
    in_task = ranked.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("_task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # One number per length, then a few runs per length: both are bounded by the sequence length.
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs: dict[int, list] = {}
    for length, *run in plan_best_fit(counts, size):
        runs.setdefault(length, []).append(dict(zip(RUN_FIELDS, run, strict=True)))
    run_type = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])
    # An Arrow table reaches Spark without Python workers; a list of rows would start some.
    plan = pieces.sparkSession.createDataFrame(
        pa.table({"length": pa.array(runs, pa.int64()), "_runs": pa.array(runs.values(), pa.list_(run_type))})
    )
    placed = ranked.join(before, ["_task", "length"]).join(F.broadcast(plan), "length").withColumn("_rank", F.col("_before") + F.col("_place"))
    run = F.filter("_runs", lambda r: (r["rank"] <= F.col("_rank")) & (F.col("_rank") < r["rank"] + r["n"]))[0]
    nth = F.col("_rank") - F.col("_run.rank")
    return placed.withColumn("_run", run).select(
        *pieces.columns,
        (F.col("_run.first") + F.floor(nth / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.offset") + nth % F.col("_run.each") * F.col("length")).alias("offset"),
    )


def packed_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, their token ``ids`` and the offset at which each piece begins."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = pack(pieces.select("length", "ids"), size).groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return whole.select("sequence_id", joined.alias("ids"), F.transform("parts", lambda p: p["offset"]).alias("starts"))
