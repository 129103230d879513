"""Parsing of SAS ``proc format`` value-block lines as column expressions.

An entry line reads ``CODE = 'LABEL'`` with spaces or tabs around ``=`` and an
optional ``;`` terminator. The code may be quoted (``'QC '``) or bare
(``582``); the label is single-quoted, with ``''`` standing for one quote, and
may itself contain ``=`` or ``;``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.conversions import trim_space

# Group 1: the code, quoted or bare; group 2: the label text between its outer quotes.
ENTRY_PATTERN = r"^\s*('(?:[^']|'')*'|[^=']*?)\s*=\s*'((?:[^']|'')*)'\s*;?\s*$"
# A line opening a value block; group 1 is the block name as written ('$' kept).
BLOCK_START_PATTERN = r"(?i)^\s*value\s+([^\s;]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_entry(line: Column | str) -> Column:
    """True when a line is a ``CODE = 'LABEL'`` entry."""
    return _col(line).rlike(ENTRY_PATTERN)


def strip_quotes(c: Column | str) -> Column:
    """Trim white space, remove one pair of outer single quotes, trim again."""
    t = trim_space(c)
    unquoted = F.regexp_replace(t, r"^'(.*)'$", "$1")
    return trim_space(unquoted)


def entry_code(line: Column | str) -> Column:
    """The code of an entry line, unquoted and trimmed; never cast to a number."""
    return strip_quotes(F.regexp_extract(_col(line), ENTRY_PATTERN, 1))


def entry_label(line: Column | str) -> Column:
    """The label of an entry line: trimmed, with doubled quotes read as one."""
    inner = F.regexp_extract(_col(line), ENTRY_PATTERN, 2)
    return F.regexp_replace(trim_space(inner), "''", "'")


def split_key_value(line: Column | str) -> Column:
    """Split an entry line into ``struct(code, label)``; null when not an entry."""
    return F.when(is_entry(line), F.struct(entry_code(line).alias("code"), entry_label(line).alias("label")))


def block_name(line: Column | str) -> Column:
    """Block name when the line opens a ``value`` block, else null."""
    name = F.regexp_extract(_col(line), BLOCK_START_PATTERN, 1)
    return F.when(_col(line).rlike(BLOCK_START_PATTERN), name)


def ends_statement(line: Column | str) -> Column:
    """True when a line's trimmed text ends in ';' (closing the current block)."""
    return trim_space(line).endswith(";")
