"""Small made-up documents with the awkward rows every corpus operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, label string"

PASSAGE = (
    "A window of thirteen words has to stand here in one piece, or else nothing "
    "in this made up benchmark passage is ever reported by the scan at all."
)
PROSE = "Rivers carry fine sand past the old mill and leave it where the water turns slow and wide. " * 12


def documents(spark):
    """Null, empty, blank, tiny, long, repeated and accented texts; ids and languages may be null.

    ``row`` and ``label`` are extra columns whose names clash with ones that operators use inside.
    """
    texts = [
        (1, None, None),
        (2, "", "en"),
        (3, " \n\t ", "en"),
        (4, "one", "en"),
        (5, PROSE, "en"),
        (6, PROSE, "en"),
        (None, PROSE, None),
        (7, f"Été à l'école: {PASSAGE.upper()} ÉTÉ", "fr"),
        (7, f"Été à l'école: {PASSAGE.upper()} ÉTÉ", "fr"),
        (8, "word " * 30000, "en"),
        (9, "$$$ *** |||", "de"),
    ]
    rows = [(i, t, lang, "made-up", None if t is None else len(t), 1, "x") for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA)
