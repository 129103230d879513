"""Benchmark decontamination: find benchmark passages inside training texts and take them out.

The benchmark's word windows are a broadcast hash set. Scanning every word
position of every text against it would hash each word many times over, so a
text is probed only at every seventh word: any 13-word window spans one such
probe of 7 words whole, wherever it starts. Probes that meet the probe set
are then verified against the windows themselves, word for word.

A benchmark too large for one broadcast is taken in blocks, each within the
bound, and the hits of all blocks are put together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import NOT_ALPHANUMERIC, lower_ascii, row_key, words

WINDOW_WORDS = 13
# Windows and ids of items in them that one broadcast may hold. A window takes some 200 bytes for its words, and
# up to seven probes of 20.
BROADCAST_WINDOWS = 500_000
# Words of a text that are scanned together; longer texts are taken in stretches, so that the time grows with their length.
STRETCH_WORDS = 4096


def _probe_words(length: int) -> int:
    """Words in a probe for windows of ``length`` words; probes start ``length - probe + 1`` words apart."""
    return (length + 1) // 2


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of ``size`` words with the items it occurs in: ``(window, length, items)``.

    An item of fewer words is one window; an item without words has none.
    """
    own = benchmark.select("item_id", words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    windows = own.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
    return windows.groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))


def _probes(length: int) -> Column:
    """The probes of column ``w`` for windows of ``length`` words: structs of length, start (from 0) and hash."""
    probe = _probe_words(length)
    step = length - probe + 1
    last = F.greatest(F.size("w") - probe, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last, F.lit(step)),
        lambda i: F.struct(F.lit(length).alias("length"), i.alias("start"), F.xxhash64(F.slice("w", i + 1, probe)).alias("hash")),
    )


def _inner_probes(length: int) -> Column:
    """Hashes of all runs of a probe's length inside column ``window``."""
    probe = _probe_words(length)
    return F.transform(F.sequence(F.lit(1), F.lit(length - probe + 1)), lambda i: F.xxhash64(F.slice("window", i, probe)))


def _block_hits(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Per row of ``texts`` at least one row; those with ``items`` hold a window found at word ``start``."""
    of_length = [windows.where(F.col("length") == n).select("length", F.explode(_inner_probes(n)).alias("hash")) for n in lengths]
    probe_set = reduce(DataFrame.unionByName, of_length).distinct().withColumn("met", F.lit(True))
    probed = texts.select("*", F.inline(F.flatten(F.array(*[_probes(n) for n in lengths]))))
    # The first probe of a text stays, met or not, so that every text is reported.
    first = (F.col("start") == 0) & (F.col("length") == lengths[0])
    met = probed.join(F.broadcast(probe_set), ["length", "hash"], "left").where(first | F.col("met"))
    # A window that spans the probe starts up to `step - 1` words before it.
    back = F.col("length") - F.floor((F.col("length") + 1) / 2).cast("int")
    spans = F.sequence(F.greatest(F.col("start") - back, F.lit(0)), F.col("start"))
    candidates = F.when(F.col("met"), F.transform(spans, lambda i: F.struct(i.alias("at"), F.slice("w", i + 1, F.col("length")).alias("window"))))
    return (
        met.select("row", "doc_id", "n_words", "before", "length", F.explode_outer(candidates).alias("c"))
        .select("row", "doc_id", "n_words", (F.col("before") + F.col("c.at")).alias("at"), "length", F.col("c.window").alias("window"))
        .join(F.broadcast(windows), ["window", "length"], "left")
        .select("row", "doc_id", "n_words", F.when(F.col("items").isNotNull(), F.struct("at", (F.col("at") + F.col("length")).alias("end"))).alias("span"), "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """What each text shares with the benchmark.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``spans`` (contaminated runs of words, as ``at`` and ``end`` counted from
    0, merged and in order), ``n_hit`` (words in them) and ``items`` (ids of
    the benchmark items with a window in the text). Null and empty texts have
    no words; repeated rows and null ids are reported one by one; an empty
    benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark.select("item_id", "text"), size)
    per_length = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.sum(1 + F.size("items")).alias("n")).collect()}
    lengths = sorted(per_length) or [size]
    blocks = -(-max(sum(per_length.values()), 1) // BROADCAST_WINDOWS)
    whole = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w"))
    # Stretches overlap by a window less one word, so every window stands whole in one of them.
    stretch = lambda at: F.struct(at.alias("before"), F.slice("w", at + 1, STRETCH_WORDS + size - 1).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(STRETCH_WORDS))
    texts = whole.select("row", "doc_id", F.size("w").alias("n_words"), F.inline(F.transform(starts, stretch)))
    hits = reduce(
        DataFrame.unionByName,
        [_block_hits(texts, windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b) if blocks > 1 else windows, lengths) for b in range(blocks)],
    )
    found = hits.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    nothing = F.expr("cast(array() as array<struct<at: int, end: int>>)")
    merged = F.aggregate("found", nothing, _merge)
    return (
        found.select("doc_id", "n_words", "items", merged.alias("spans"))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["at"]))
        .select("doc_id", "n_words", "n_hit", "items", "spans")
    )


def _merge(done: Column, span: Column) -> Column:
    """Append ``span`` to the sorted spans ``done``, joined with the last one if they touch."""
    last = F.element_at(done, -1)
    joined = F.struct(last["at"].alias("at"), F.greatest(last["end"], span["end"]).alias("end"))
    touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["at"])
    return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A text is contaminated when hits make up a twentieth of its words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; a clean text stays even if a contaminated one has its id."""
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    found = contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("doc_id").alias("_key"))
    return keyed.join(bad, "_key", "left_anti").select(docs.columns)


def remove_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans`` (as :func:`contamination` reports them) and the separators before each of them."""
    separators = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    # Each piece is a word with the separators before it; the last one may be separators alone.
    pieces = F.split(text, rf"(?<!{separators})(?={separators})")
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["at"]) & (i < s["end"])))
    return F.array_join(kept, "")
