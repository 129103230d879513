"""Rule-based quality checks: counts every reader understands, and how far a text's shape is from its language.

The shape of a text is two histograms: its characters by class, and its
most common function words. Each language's reference is the mean histogram
of all its texts that pass the plain rules; a text is rejected when its
Jensen-Shannon distance to the reference of its language is too large. Short
texts have ragged histograms, so each comparison asks for a minimum length.

Counts are taken inside each row; only one small table of counts per text is
written and read again for the references, so texts are read once and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import WHITE_SPACE, let, words
from starmart.session import materialise

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was "
    "der die und den von zu mit das des ist "
    "le les et du un une que pour dans est "
    "el los las del y una por con se la de"
).split()
# Character classes besides white space, each as the pattern of its runs; what is left (mostly lower-case letters) is the last class.
CHARACTER_CLASSES = (r"[#*$%&|<>]+", r"\p{Lu}+", r"\p{N}+", r"\p{P}+")
# Characters of none of those classes, taken out first so that the classes are sought in what little is left.
PLAIN_CHARACTERS = r"[\p{Ll}\x20\x09-\x0D]+"

MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MIN_CHARACTERS = 200
MAX_WORD_DISTANCE = 0.55
MIN_COMMON_TEST_WORDS = 100


def repeated_window_words(w: Column) -> Column:
    """Words of array ``w`` that stand in a 3-word window found at least twice in it."""
    # Each window is its hash and its place. Sorted, equal windows end up as neighbours. Both fit into one long, as
    # plain numbers sort fast, but in long texts too few bits would be left for the hash.
    n = F.size(w) - 2
    windows = F.arrays_zip(F.slice(w, 1, n), F.slice(w, 2, n), F.slice(w, 3, n))
    room = 2**17

    def starts(key: Callable[[Column, Column], Column], alike: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        keys = F.transform(windows, lambda x, i: key(F.xxhash64(x), i))
        pair = lambda s: F.transform(s, lambda x, j: F.when(alike(x, F.get(s, j + 1)), F.array(place(x), place(F.get(s, j + 1)))))
        equal = lambda p: F.slice(w, p[0] + 1, 3) == F.slice(w, p[1] + 1, 3)
        return F.sort_array(F.array_distinct(F.flatten(F.filter(F.array_compact(let(F.sort_array(keys), pair)), equal))))

    packed = starts(
        lambda h, i: h.bitwiseAND(2**63 - room).bitwiseOR(i),
        lambda x, y: y - x < room,  # or nearly; equality is checked in the end
        lambda x: x.bitwiseAND(room - 1).cast("int"),
    )
    apart = starts(lambda h, i: F.struct(h.alias("hash"), i.alias("place")), lambda x, y: x["hash"] == y["hash"], lambda x: x["place"])

    # A window covers three words, or as many as there are before the next repeated window.
    covered = lambda p: F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
    none = F.lit(0).cast("long")
    repeated = F.when(n < room, packed).otherwise(apart)
    return F.when(n > 0, F.aggregate(let(repeated, covered), none, lambda total, x: total + x)).otherwise(none)


def _common_word_counts(w: Column) -> Column:
    """Occurrences of each common word in array ``w``, then the number of all other words."""
    common = F.filter(w, lambda x: x.isin(COMMON_WORDS))
    # In a text of the common words alone, a word's replacement by nothing tells how often it stood there.
    count = lambda s, x: ((F.octet_length(s) - F.octet_length(F.replace(s, F.lit(f" {x} "), F.lit("")))) / (len(x) + 2)).cast("int")
    listed = F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" "))
    counts = let(listed, lambda s: F.array(*[count(s, x) for x in COMMON_WORDS]))
    return let(counts, lambda c: F.concat(c, F.array(F.size(w) - F.aggregate(c, F.lit(0), lambda total, x: total + x))))


def text_counts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``) with the plain counts and both histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        F.length(text).alias("n_chars"),
        words(text, WHITE_SPACE).alias("w"),
        F.regexp_replace(text, PLAIN_CHARACTERS, "").alias("marks"),
        F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
    )
    # Each class is taken out after the one before it, so a character counts once.
    left = list(accumulate(CHARACTER_CLASSES, lambda rest, p: F.regexp_replace(rest, p, ""), initial=F.col("marks")))
    in_class = [F.length(a) - F.length(b) for a, b in pairwise(left)]
    word_chars = F.length(F.array_join("w", ""))
    return split.select(
        "doc_id",
        "lang",
        F.size("w").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        in_class[0].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).alias("n_repeat_words"),
        F.array(F.col("n_chars") - word_chars, *in_class, word_chars - reduce(Column.__add__, in_class)).alias("classes"),
        _common_word_counts(F.col("w")).alias("common"),
    )


def _shares(counts: str) -> Column:
    return let(F.aggregate(counts, F.lit(0), lambda n, x: n + x), lambda total: F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance of two distributions given as arrays of shares: 0 for equal ones, 1 for disjoint ones."""
    against_mean = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (against_mean(x, y) + against_mean(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda n, x: n + x), F.lit(0.0)))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: fewer than 50 words, or more than half of them in
    repeated 3-word windows. ``kept``: not failed, and both histograms near
    the language's reference, where the text is long enough to tell. Null and
    empty texts have no words and fail. Texts without a language have a
    reference of their own; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = materialise(text_counts(docs).withColumn("base_failed", failed), "rule_counts")
    shares = counts.withColumns({"classes": _shares("classes"), "common": _shares("common")})
    bins = {"classes": len(CHARACTER_CLASSES) + 2, "common": len(COMMON_WORDS) + 1}
    means = [F.array(*[F.avg(F.get(c, F.lit(k))) for k in range(n)]).alias(f"{c}_mean") for c, n in bins.items()]
    # One row per language; written out, so that the planner knows how small it is.
    references = materialise(shares.where(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang")).agg(*means), "rule_references")
    joined = shares.join(references, shares["lang"].eqNullSafe(references["_lang"]), "left")
    n_chars = F.col("word_chars")
    odd_characters = (n_chars >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_COMMON_TEST_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    return (
        joined.withColumn("character_distance", jensen_shannon_distance(F.col("classes"), F.col("classes_mean")))
        .withColumn("word_distance", jensen_shannon_distance(F.col("common"), F.col("common_mean")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd_characters, F.lit(False)) & ~F.coalesce(odd_words, F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "character_distance", "word_distance",
        )
    )
