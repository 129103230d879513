"""Operators over numbered text lines of format files.

Files arrive whole (one row per file). Lines are numbered with ``posexplode``
inside the task that holds the file, so numbering never depends on the order
in which Spark returns rows. Block membership needs the lines of one file in
order; that is a window partitioned by file, so different files are handled
in parallel and a file is never split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.labels import block_name, ends_statement, entry_code, entry_label, is_entry


def split_lines(body: Column) -> Column:
    """Array of a text's lines: split at CR LF or LF; a final line end starts no new line."""
    without_final_end = F.regexp_replace(body, r"\r?\n$", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(without_final_end, r"\r?\n"))


def lines_from_bodies(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """One row per line of each file: ``file_name``, ``line_no`` (from 1) and ``line``."""
    exploded = files.select(
        F.col(name_col).alias("file_name"),
        F.posexplode(split_lines(F.col(body_col))).alias("_pos", "line"),
    )
    return exploded.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def slice_lines(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Keep lines ``first`` to ``last`` (inclusive, counted from 1) of every file."""
    return lines.where(F.col("line_no").between(first, last))


def tag_blocks(lines: DataFrame) -> DataFrame:
    """Add ``block``: the value block a line belongs to, or null.

    A block runs from its ``value NAME`` line to the first line whose trimmed
    text ends in ';' (that line included).
    """
    upto_here = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before_here = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    marked = lines.withColumn("_start", block_name("line")).withColumn("_ends", ends_statement("line"))
    tagged = marked.select(
        "*",
        F.last("_start", ignorenulls=True).over(upto_here).alias("_block"),
        F.max(F.when(F.col("_start").isNotNull(), F.col("line_no"))).over(upto_here).alias("_start_line"),
        F.max(F.when(F.col("_ends"), F.col("line_no"))).over(before_here).alias("_closed_line"),
    )
    open_block = F.col("_start_line").isNotNull() & (
        F.col("_closed_line").isNull() | (F.col("_closed_line") < F.col("_start_line"))
    )
    return tagged.select(*lines.columns, F.when(open_block, F.col("_block")).alias("block"))


def label_entries(lines: DataFrame) -> DataFrame:
    """Every ``CODE = 'LABEL'`` entry inside a value block.

    Columns: ``file_name``, ``block`` (as written), ``line_no``, ``code``, ``label``.
    Lines that are not entries (blank lines, comments, the ``value`` line) are skipped.
    """
    tagged = tag_blocks(lines)
    entries = tagged.where(F.col("block").isNotNull() & is_entry("line"))
    return entries.select(
        "file_name",
        "block",
        "line_no",
        entry_code("line").alias("code"),
        entry_label("line").alias("label"),
    )


def latest_label_per_code(entries: DataFrame, block: str, label_name: str) -> DataFrame:
    """One row per code of one block; the label of its last occurrence by (file_name, line_no) wins."""
    in_block = entries.where(F.col("block") == block)
    return in_block.groupBy("code").agg(
        F.max_by("label", F.struct("file_name", "line_no")).alias(label_name)
    )


def tag_comments(lines: DataFrame) -> DataFrame:
    """Add ``comment``: the opening line of the ``/* ... */`` comment a line lies in, or null.

    A comment runs from a line containing ``/*`` to the next line containing
    ``*/`` (both included); one-line comments are their own opening line.
    """
    upto_here = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before_here = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("line").contains("/*")
    closes = F.col("line").contains("*/")
    tagged = lines.select(
        "*",
        F.max(F.when(opens, F.col("line_no"))).over(upto_here).alias("_opened"),
        F.max(F.when(closes, F.col("line_no"))).over(before_here).alias("_closed"),
        F.last(F.when(opens, F.col("line")), ignorenulls=True).over(upto_here).alias("_opening"),
    )
    inside = F.col("_opened").isNotNull() & (F.col("_closed").isNull() | (F.col("_closed") < F.col("_opened")))
    return tagged.select(*lines.columns, F.when(inside, F.col("_opening")).alias("comment"))
