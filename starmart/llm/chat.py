"""Preference formatting: pairs of a chosen and a rejected conversation as one prompt and two completions.

The turns that both conversations open with are rendered once, as the prompt.
What follows in each is a completion, with the spans of it that a model
should learn from: what the assistant says, with the mark that ends the turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
ASSISTANT = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as ``role`` and ``text``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Rows
    without an id belong to no conversation. Exact repeats of a turn count
    once; turns with the same number are ordered by role, then text. A null
    role or text counts as empty.
    """
    part = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    told = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_set(part)).alias("turns"))
    return told.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def _learned(turns: Column) -> Column:
    """Character spans ``(start, end)`` of what the assistant says in the rendered ``turns``."""
    before = lambda i: F.length(_render(F.slice(turns, 1, i)))
    span = lambda t, i: F.struct(
        (before(i) + F.length(_header(t))).alias("start"),
        (before(i) + F.length(_header(t)) + F.length(t["text"]) + len(END)).alias("end"),
    )
    return F.array_compact(F.transform(turns, lambda t, i: F.when(t["role"] == ASSISTANT, span(t, i))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation id found in both tables of turns (see :func:`conversations`).

    Returns ``conv_id``, ``prompt_turns`` (how many both open with),
    ``prompt``, and for either side its completion and the spans to learn
    from, counted in characters of the completion. Conversations that are the
    same throughout have empty completions.
    """
    sides = conversations(chosen).withColumnRenamed("turns", "a").join(conversations(rejected).withColumnRenamed("turns", "b"), "conv_id")
    both = F.least(F.size("a"), F.size("b"))
    differs = F.filter(F.sequence(F.lit(0), both), lambda i: (i == both) | (F.get("a", i) != F.get("b", i)))
    split = sides.withColumn("prompt_turns", F.array_min(differs))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    apart = split.select("conv_id", "prompt_turns", F.slice("a", 1, F.col("prompt_turns")).alias("shared"), rest("a").alias("a"), rest("b").alias("b"))
    return apart.select(
        "conv_id",
        "prompt_turns",
        _render(F.col("shared")).alias("prompt"),
        _render(F.col("a")).alias("chosen"),
        _learned(F.col("a")).alias("chosen_spans"),
        _render(F.col("b")).alias("rejected"),
        _learned(F.col("b")).alias("rejected_spans"),
    )
