"""Running Python models over texts in Arrow batches, and drawing labelled samples to fit them on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers of an array that travel together, and how many of one block a task may add up.
BLOCK = 16384
FEW_SHARES = 256


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds few texts as Python strings at a time."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def score_texts(docs: DataFrame, score: Callable[[list[str]], list], fields: str) -> DataFrame:
    """``doc_id`` and, per row, the values that ``score`` gives for a batch of texts (null: empty).

    ``fields`` names and types the new columns, in the order of the arrays that ``score`` returns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            scored = [pa.array(x) for x in score([t or "" for t in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *scored], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(f.split()[0] for f in fields.split(","))]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {fields}")


def filter_texts(docs: DataFrame, keep: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose texts ``keep`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield batch.filter(pa.array(keep([t or "" for t in batch.column("text").to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def sum_arrays(df: DataFrame, arrays: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``arrays`` makes of the shares of ``df``, one share for each core.

    So what travels grows with the cluster, not with ``df``. Arrays travel in
    blocks of half-precision numbers beside a scale; blocks of zeros stay
    where they are. With many cores blocks are summed in two steps, so that
    no task gets one from each of them.
    """
    names = ["at", "share", "scale", "block"]
    shares = df.sparkSession.sparkContext.defaultParallelism
    groups = isqrt(shares) if shares > FEW_SHARES else 1

    def pack(at: int, share: int, block: np.ndarray) -> pa.RecordBatch:
        scale = float(np.abs(block).max())
        packed = (block / (scale or 1.0)).astype("<f2").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (at, share, scale, packed)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = TaskContext.get().partitionId() % groups
        for array in arrays(batches):
            for at in range(0, size, BLOCK):
                if (block := array[at : at + BLOCK]).any():
                    yield pack(at, share, block)

    def add(blocks: pa.Table) -> pa.Table:
        pairs = zip(blocks.column("scale").to_pylist(), blocks.column("block"), strict=True)
        total = sum(np.frombuffer(b.as_py(), "<f2").astype(np.float32) * np.float32(scale) for scale, b in pairs)
        return pa.Table.from_batches([pack(blocks.column("at")[0].as_py(), 0, total)])

    types = "at long, share long, scale double, block binary"
    found = df.coalesce(shares).mapInArrow(cut, types)
    for keys in (["at", "share"], ["at"]) if groups > 1 else (["at"],):
        found = found.groupBy(*keys).applyInArrow(add, types)
    sums = np.zeros(size, np.float32)
    for row in found.toLocalIterator():
        block = np.frombuffer(row["block"], "<f2")
        sums[row["at"] : row["at"] + len(block)] = block.astype(np.float32) * np.float32(row["scale"])
    return sums


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[list[str], np.ndarray, dict]:
    """Texts and labels of about ``per_class`` documents of each label, and the count of each label.

    ``labels`` holds ``doc_id`` and ``label``; rows without either are left
    out. A hash of the id decides who is drawn, so the same tables give the
    same sample. Only the ids drawn, a bounded number, are sent to the scan
    of the texts.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return [], np.array([]), counts
    place: Column = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = F.lit(False)
    for label, n in counts.items():
        drawn |= (F.col("label") == F.lit(label)) & (place < per_class / n)
    chosen = known.where(drawn).select("doc_id", "label").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["text"] or ""))
    return [r["text"] or "" for r in rows], np.array([r["label"] for r in rows]), counts


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``logits`` (one column per class) that makes the probabilities of ``labels`` most likely."""

    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), labels]).mean())

    return min(np.geomspace(0.05, 20, 61), key=loss) if len(labels) else 1.0
