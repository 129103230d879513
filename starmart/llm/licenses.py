"""Licence scan: named licences and licence notices inside texts.

A licence is named by a fixed phrase, found word for word, or by a notice
such as the header of a source file, found by an exact set-similarity join:
a block of text matches a notice when it holds at least four fifths of the
notice's distinct words. Blocks are parted by blank lines, and long ones are
cut into overlapping runs of words, so that a match stands in one place. Words are ordered by how many blocks hold them,
rarest first; a block can only match if its rare words meet the notice's
rare words (prefix filter), it holds enough of the notices' vocabulary
(length filter), and enough words are left after the first one they share
(positional filter). What passes is verified in full.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import NOT_ALPHANUMERIC, let, lower_ascii, words
from starmart.session import materialise

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening notices of common licences, as their texts state them.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
MIN_CONTAINMENT = 0.8
# Blocks are parted by blank lines.
BLANK_LINE = r"\n[\x20\x09-\x0D]*\n"


def _notice_words(notice: str) -> list[str]:
    """The words of a notice, parted like those of the texts."""
    lower = notice.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return [w for w in re.split(NOT_ALPHANUMERIC, lower) if w]


def _phrase_at(w: Column, x: Column, i: Column) -> Column:
    """The label of the phrase whose words stand in ``w`` from word ``x`` at ``i`` on, or null."""
    label = F.lit(None).cast("string")
    for phrase, name in PHRASES.items():
        first, *rest = phrase.split()
        stands = reduce(lambda c, k: c & F.coalesce(F.get(w, i + k + 1) == rest[k], F.lit(False)), range(len(rest)), x == first)
        label = F.when(stands, F.lit(name)).otherwise(label)
    return label


def _matches(blocks: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """``(row, label, containment)`` for every block of ``(row, block, tokens)`` that matches a notice."""
    held = blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    # At most one row per word of the notices.
    frequency = {r["token"]: r["count"] for r in held.collect()}
    order = sorted({t for tokens in notices.values() for t in tokens}, key=lambda t: (frequency.get(t, 0), t))
    rank = {t: k for k, t in enumerate(order)}
    needed = {label: math.ceil(MIN_CONTAINMENT * len(tokens)) for label, tokens in notices.items()}
    least = min(needed.values())
    index = [
        (label, ranks, needed[label], position, ranks[position])
        for label, tokens in notices.items()
        for ranks in [sorted(rank[t] for t in tokens)]
        for position in range(len(ranks) - needed[label] + 1)
    ]
    prefixes = blocks.sparkSession.createDataFrame(index, "label string, notice array<int>, needed int, notice_at int, token int")
    ranked = blocks.where(F.size("tokens") >= least).select(
        "row", "block", F.sort_array(F.transform("tokens", lambda t: F.array_position(F.lit(order), t).cast("int") - 1)).alias("tokens")
    )
    probes = ranked.select("*", F.posexplode(F.slice("tokens", 1, F.size("tokens") - least + 1)).alias("at", "token"))
    left = F.least(F.size("notice") - F.col("notice_at"), F.size("tokens") - F.col("at"))
    candidates = probes.join(F.broadcast(prefixes), "token").where((F.size("tokens") >= F.col("needed")) & (left >= F.col("needed")))
    overlap = F.size(F.array_intersect("tokens", "notice"))
    return candidates.where(overlap >= F.col("needed")).select("row", "label", (overlap / F.size("notice")).alias("containment"))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Licences per row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``places`` (word position, from 0, and
    label of every phrase found), ``base_labels`` (labels of the phrases),
    ``labels`` (those and the labels of matching notices), both distinct and
    sorted, and ``score``: 1 where a phrase stands, else the largest share of
    a notice that a block holds, or 0 without a match. Null texts count as
    empty and have no licence; repeated rows and null ids are scanned one by
    one.
    """
    notice_words = {label: sorted(set(_notice_words(notice))) for label, notice in (notices or NOTICES).items()}
    longest = max(len(_notice_words(notice)) for notice in (notices or NOTICES).values())
    vocabulary = sorted({t for tokens in notice_words.values() for t in tokens})
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    split = docs.select(
        "doc_id", words(text, NOT_ALPHANUMERIC).alias("w"), F.split(text, BLANK_LINE).alias("blocks")
    )

    def runs(w: Column) -> Column:
        """The notices' words in runs of twice the longest notice, each of which begins in the middle of the one before."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - longest - 1, F.lit(0)), F.lit(longest))
        return F.transform(starts, lambda at: F.array_intersect(F.slice(w, at + 1, 2 * longest), F.lit(vocabulary)))

    # Most texts are one block, whose words are split already.
    block_tokens = F.when(F.size("blocks") == 1, runs(F.col("w"))).otherwise(
        F.flatten(F.transform("blocks", lambda b: let(words(b, NOT_ALPHANUMERIC), runs)))
    )
    # Runs with too few of these words match no notice.
    least = min(math.ceil(MIN_CONTAINMENT * len(tokens)) for tokens in notice_words.values())
    block_tokens = F.filter(block_tokens, lambda tokens: F.size(tokens) >= least)
    found = F.transform("w", lambda x, i: F.struct(i.cast("long").alias("at"), _phrase_at(F.col("w"), x, i).alias("label")))
    # One pass over the texts; everything after it reads this small table.
    scanned = materialise(
        split.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.filter(found, lambda x: x["label"].isNotNull()).alias("places"),
            block_tokens.alias("blocks"),
        ),
        "licence_scan",
    )
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    matches = _matches(blocks, notice_words).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    base = F.array_sort(F.array_distinct(F.transform("places", lambda x: x["label"])))
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        base.alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("more", F.expr("cast(array() as array<string>)")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
