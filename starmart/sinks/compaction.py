"""Fewer, larger files for tables that many small loads have filled, without deleting or moving a file.

A compaction writes the rows of the small files to a new folder inside the
table, beside a list of the files it replaces. The list is written last, and
a compaction counts once that write has finished. From then on
:func:`read_compacted` reads the new files in place of those on the list.
Wherever a run stops, readers therefore see every row once: before the list
is finished from the old files, after it from the new ones. Loads may go on
adding files; they are on no list, so they are read as well.

Names of the new folders begin with an underscore, which Spark's own readers
skip: read plainly, the table is what it was. Files on a list are no longer
needed by :func:`read_compacted`; the owner of the storage may remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.session import materialise
from starmart.sinks.folders import children, is_finished

TARGET_BYTES = 128 * 2**20
MOST_TASKS = 10_000
PREFIX = "_compacted-"
FILES, REPLACED = "files", "replaced"


def _finished(spark: SparkSession, path: str) -> list[str]:
    """Folders of the finished compactions, in order."""
    numbers = sorted(int(n.removeprefix(PREFIX)) for n in children(spark, path) if n.startswith(PREFIX))
    return [f for n in numbers if is_finished(spark, f"{(f := f'{path}/{PREFIX}{n}')}/{REPLACED}")]


def read_compacted(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """All rows of the Parquet table at ``path`` (one folder per value of ``key``), each from its newest file.

    ``key`` is read as text. The driver holds the names of replaced files,
    which Spark leaves out before it plans any task.
    """
    path = path.rstrip("/")
    typed = StructType([*[f for f in schema.fields if f.name != key]]).add(key, StringType())
    done = _finished(spark, path)
    replaced = [r[0] for r in spark.read.schema("path string").parquet(*[f"{d}/{REPLACED}" for d in done]).collect()] if done else []
    parts = [spark.read.schema(typed).parquet(p) for p in (path, *[f"{d}/{FILES}" for d in done])]
    kept = [p.where(~F.col("_metadata.file_path").isin(replaced)) if replaced else p for p in parts]
    return reduce(DataFrame.unionByName, [k.withColumn("_file", F.col("_metadata.file_path")).withColumn("_bytes", F.col("_metadata.file_size")) for k in kept])


def data_files(table: DataFrame, key: str) -> DataFrame:
    """``(key, file, bytes, n_rows)`` of every file that :func:`read_compacted` reads; only row counts are read."""
    return table.groupBy(key, F.col("_file").alias("file"), F.col("_bytes").alias("bytes")).agg(F.count(F.lit(1)).alias("n_rows"))


def compact(spark: SparkSession, path: str, schema: StructType, key: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files of each folder into files of about ``target_bytes``.

    Returns ``(key, n_rows, files_before, files_after)`` per folder. Only
    files under half the target are rewritten, and all files of a folder that
    together are smaller than it, so a second run finds nothing to do.
    """
    path = path.rstrip("/")
    before = materialise(data_files(read_compacted(spark, path, schema, key), key), "files_before")
    # One row per file from here on.
    folder_of, total = Window.partitionBy(key), F.sum("bytes")
    candidates = before.withColumn("_total", total.over(folder_of)).where((F.col("_total") < target_bytes) | (F.col("bytes") < target_bytes / 2))
    pieces = F.greatest(F.floor(total.over(folder_of) / target_bytes), F.lit(1))
    merged = candidates.select("file", pieces.alias("pieces"), F.count(F.lit(1)).over(folder_of).alias("_n")).where("_n > pieces")
    chosen = materialise(merged.drop("_n"), "files_to_merge")
    if chosen.limit(1).count():
        folder = f"{path}/{PREFIX}{max([-1, *(int(n.removeprefix(PREFIX)) for n in children(spark, path) if n.startswith(PREFIX))]) + 1}"
        names = [r[0] for r in chosen.select("file").collect()]
        rows = read_compacted(spark, path, schema, key).where(F.col("_file").isin(names))
        dealt = rows.join(F.broadcast(chosen), rows["_file"] == chosen["file"]).drop("file", "_bytes")
        # A piece is dealt by the row's content and goes to one task. A task writes one file for all its pieces of a
        # folder, so there may be fewer files than pieces, but never more.
        piece = F.pmod(F.xxhash64(*[c for c in schema.names if c != key]), F.col("pieces"))
        dealt.withColumn("pieces", piece).repartition(min(len(names), MOST_TASKS), key, "pieces").drop("_file", "pieces").write.partitionBy(key).parquet(f"{folder}/{FILES}")
        chosen.select(F.col("file").alias("path")).coalesce(1).write.parquet(f"{folder}/{REPLACED}")
    after = data_files(read_compacted(spark, path, schema, key), key)
    both = before.withColumn("is_before", F.lit(True)).unionByName(after.withColumn("is_before", F.lit(False)))
    return both.groupBy(key).agg(
        F.sum(F.when(F.col("is_before"), F.col("n_rows"))).alias("n_rows"),
        F.count_if("is_before").alias("files_before"),
        F.count_if(~F.col("is_before")).alias("files_after"),
    )
