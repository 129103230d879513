"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words of digits, a-z and characters outside ASCII (in text whose A-Z are lower-cased).
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# What separates words of anything but ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    # lower() would also change letters outside ASCII, but is much the faster one.
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column, separator: str) -> Column:
    """The words between runs of ``separator``, in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """The CRC-32 of the id's decimal text modulo ``modulus``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def row_key(doc_id: Column, text: Column) -> Column:
    """One key for rows that agree in id and text, null ids included; other rows have other keys."""
    named = F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit(""))
    return F.md5(F.concat(named, F.lit("\n"), F.coalesce(text, F.lit(""))).cast("binary"))
