"""Hard negatives for contrastive training: rows of another label that score almost as high as a row of the same label.

Scores are inner products of whole numbers and exact. They are looked up, not
multiplied out. For every eight dimensions of an anchor there is a table with
the sum of each of the 256 subsets of its components. A candidate's components
are stored as bit planes, so eight dimensions of one plane are one byte, and
that byte is the place in the table. The sums found for a plane are shifted
by its weight and added up.

Anchors are taken in blocks whose tables have a fixed size. Every block is
compared with all candidates where they are stored; only the best few of each
task travel. A block takes two passes: one for the positives, which set the
limits for the negatives, and one for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_id
from starmart.session import materialise, scratch_path

# Whole steps in a component of 1.0.
STEPS = 256
# Bytes of all tables of one block of anchors.
TABLE_BYTES = 2**26
# Anchors and candidates that are scored together, few enough for a core's own cache.
TILE, ROWS = 128, 512

_FOUND = "anchor long, rank int, id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(items: DataFrame, is_anchor: Column) -> DataFrame:
    """``(vec_id, label, components, is_anchor)`` of the rows that have a label and a vector of finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
    return items.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "label", steps.alias("components"), is_anchor.alias("is_anchor"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``; what a shorter list lacks is 0."""
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def bit_planes(components: np.ndarray, planes: int) -> np.ndarray:
    """Rows of whole numbers as bytes ``[row, plane, group of eight]``, in two's complement."""
    bits = components[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the components whose bits are set, for all ``anchors``."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def look_up_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``[candidate, anchor]`` from the anchors' tables and the candidates' bit planes."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    top = planes.shape[1] - 1
    for plane in range(top, -1, -1):
        total <<= 1
        for group in range(len(sums)):
            np.take(sums[group], planes[:, plane, group], axis=0, out=found, mode="clip")
            if plane == top:  # the sign
                total -= found
            else:
                total += found
    return total


@dataclass(frozen=True)
class Anchors:
    """One block of anchors."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray


def _first(found: np.ndarray, most: int) -> np.ndarray:
    """Of the rows ``(slot, score, id)``, the first ``most`` of each slot by score, ties by id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    return found[np.arange(len(found)) - np.repeat(starts, np.diff(starts, append=len(found))) < most]


def best_matches(packed: DataFrame, planes: int, anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """``(slot, score, id)``: for every anchor and each of its ranges, the first ``most`` rows that score in the range.

    ``low`` and ``high`` have a row per anchor and a column per range, both
    ends included; slots count through them. Rows have the anchor's label or,
    without ``same_label``, another one; an anchor's own id never matches in
    its own label.
    """
    ranges, groups = low.shape[1], anchors.components.shape[1] // 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [slice(k, k + TILE) for k in range(0, len(anchors.ids), TILE)]
        tables = [subset_sums(anchors.components[t]) for t in tiles]
        floor, best = low.copy(), [np.empty((0, 3), np.int64) for _ in tiles]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            data = np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint8).reshape(-1, planes, groups)
            for k in range(0, len(ids), ROWS):
                rows = slice(k, k + ROWS)
                for n, tile in enumerate(tiles):
                    scores = look_up_scores(tables[n], data[rows])
                    fits = (labels[rows, None] == anchors.labels[tile]) == same_label
                    fits &= (scores >= floor[tile].min(1)) & (scores <= high[tile].max(1))
                    if same_label:
                        fits &= ids[rows, None] != anchors.ids[tile]
                    row, anchor = np.nonzero(fits)
                    score, anchor = scores[row, anchor].astype(np.int64), anchor + tile.start
                    at, of = np.nonzero((score[:, None] >= floor[anchor]) & (score[:, None] <= high[anchor]))
                    if not len(at):
                        continue
                    new = np.stack([anchor[at] * ranges + of, score[at], ids[rows][row[at]]], 1)
                    best[n] = _first(np.concatenate([best[n], new]), most)
                    # Whatever scores below the last of a full slot can't enter it any more.
                    ends = best[n][most - 1 :]
                    full = ends[ends[:, 0] == best[n][: len(ends), 0]]
                    floor.reshape(-1)[full[:, 0]] = full[:, 1]
        found = np.concatenate(best)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["slot", "score", "id"])

    found = packed.mapInArrow(run, "slot long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(
    items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label that score nearly as high.

    ``items`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    anchors are the rows for which ``is_anchor`` holds. A score is the inner
    product of components rounded down to 1/256, in units of 1/65536; higher
    scores come first, ties by the smaller id. Positives are the first rows of
    the anchor's label with another id. Negatives score between ``least`` and
    ``most`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without a label or a
    vector, or with a null or infinite component, take no part. A shorter
    vector counts as filled up with zeros. Repeated rows are rows of their own.
    Anchors without positives, and positives without negatives, have no rows.
    """
    spark = items.sparkSession
    whole = whole_vectors(items, is_anchor)
    largest = F.greatest(F.array_max(F.transform("components", F.abs)), F.lit(0))
    width, reach = whole.agg(F.max(F.size("components")), F.max(largest)).first()
    if not width or reach is None:
        return spark.createDataFrame([], _RESULT)
    width = -(-width // 8) * 8
    if width * reach**2 >= 2**63:
        raise ValueError(f"scores of components up to {reach / STEPS:g} do not fit into 64 bits")
    number = np.int32 if width * (reach + 1) ** 2 < 2**30 else np.int64
    planes = int(reach).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = bit_planes(_matrix(batch.column("components"), width), planes)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in data], pa.binary())], ["vec_id", "label", "planes"])

    label_type = whole.schema["label"].dataType.simpleString()
    packed = materialise(whole.select("vec_id", "label", "components").mapInArrow(pack, f"vec_id long, label {label_type}, planes binary"), "bit_planes")
    anchors = materialise(with_dense_id(whole.where("is_anchor").drop("is_anchor"), "number", ["vec_id", "label", "components"]), "anchors")
    per_block = max(1, TABLE_BYTES // (256 * width // 8 * np.dtype(number).itemsize))

    folder, blocks = scratch_path(spark, "hard_negatives"), -(-anchors.count() // per_block)
    for block in range(blocks):
        rows = anchors.where((F.col("number") >= block * per_block) & (F.col("number") < (block + 1) * per_block)).toArrow().combine_chunks()
        ids, labels, components = (rows.column(c).combine_chunks() for c in ("vec_id", "label", "components"))
        own = Anchors(np.arange(len(ids)), ids.to_numpy(), labels.to_numpy(), _matrix(components, width).astype(number))
        everything = np.full((len(ids), 1), np.iinfo(number).max, np.int64)
        found = best_matches(packed, planes, own, -everything, everything, True, positives).toArrow()
        slot, rank, score, positive = (found.column(c).to_numpy() for c in ("slot", "rank", "score", "id"))
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        low[slot, rank - 1], high[slot, rank - 1] = -(-least * score // 100), most * score // 100
        pairs = pa.table({"slot": slot * positives + rank - 1, "anchor_id": own.ids[slot], "positive_id": positive, "positive_score": score})
        matches = best_matches(packed, planes, own, low, high, False, negatives)
        named = matches.join(F.broadcast(spark.createDataFrame(pairs)), "slot")
        named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
    return spark.read.schema(_RESULT).parquet(folder).select(*[c.split()[0] for c in _RESULT.split(", ")]) if blocks else spark.createDataFrame([], _RESULT)
