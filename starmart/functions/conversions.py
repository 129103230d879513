"""Lenient conversions of raw values.

Every function returns a native Catalyst expression (no Python UDF) that
gives null for malformed input instead of failing, with ANSI mode on or off.
Conversions of whole numbers truncate toward zero; NaN and out-of-range
values become null rather than 0 or a clamped value.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# SAS stores dates as a day count from this epoch.
SAS_EPOCH = date(1960, 1, 1)
# Day counts of the first and last days that Spark's DateType covers (years 1 to 9999).
SAS_MIN_DAYS = (date(1, 1, 1) - SAS_EPOCH).days
SAS_MAX_DAYS = (date(9999, 12, 31) - SAS_EPOCH).days

# Plain decimal text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# An ISO calendar date with a one- or two-digit month and an optional day.
ISO_DATE_TEXT = r"^\d{4}-\d{1,2}(-\d{1,2})?$"
EIGHT_DIGITS = r"^\d{8}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_present(c: ColumnOrName) -> Column:
    """True when a double is neither null nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def number_to_long(c: ColumnOrName) -> Column:
    """double -> bigint, truncating toward zero; NaN or out of range gives null."""
    return _col(c).try_cast("bigint")


def number_to_int(c: ColumnOrName) -> Column:
    """double -> int, truncating toward zero; NaN or out of range gives null."""
    return _col(c).try_cast("int")


def number_to_float(c: ColumnOrName) -> Column:
    """double -> float, rounding to the nearest 32-bit value (loses precision)."""
    return _col(c).cast("float")


def text_to_int(c: ColumnOrName) -> Column:
    """Parse an integer from text, dropping any fraction.

    After trimming, the text must be an optional sign, digits and an optional
    fraction ('12.7' -> 12, '-12.7' -> -12, '.5' -> 0, '007' -> 7). Anything
    else, or a value outside 32-bit range, gives null.
    """
    t = trim_space(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("int"))


def digits_to_long(c: ColumnOrName) -> Column:
    """Parse a whole number written as digits only (after trimming); else null."""
    t = trim_space(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("bigint"))


def text_to_float(c: ColumnOrName) -> Column:
    """Parse decimal text to the nearest 32-bit float; malformed text gives null."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def text_to_double(c: ColumnOrName) -> Column:
    """Parse decimal text to a double; malformed text gives null."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def text_to_date(c: ColumnOrName) -> Column:
    """Parse ``YYYY-M[M]-D[D]`` or ``YYYY-M[M]`` (day 1) naming a real date; else null."""
    t = trim_space(c)
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def yyyymmdd_to_date(c: ColumnOrName) -> Column:
    """Parse eight digits ``YYYYMMDD`` naming a real date; else null."""
    x = _col(c)
    iso = F.concat_ws("-", x.substr(1, 4), x.substr(5, 2), x.substr(7, 2))
    return F.when(x.rlike(EIGHT_DIGITS), iso.try_cast("date"))


def mmddyyyy_to_date(c: ColumnOrName) -> Column:
    """Parse eight digits ``MMDDYYYY`` naming a real date; 'D/S' and the rest give null."""
    x = _col(c)
    iso = F.concat_ws("-", x.substr(5, 4), x.substr(1, 2), x.substr(3, 2))
    return F.when(x.rlike(EIGHT_DIGITS), iso.try_cast("date"))


def sas_days_to_date(c: ColumnOrName) -> Column:
    """SAS day count -> date: 1960-01-01 plus ``floor(days)`` days.

    Null, NaN, or a result outside years 1 to 9999 gives null. ``floor`` (not
    truncation) is used, so -0.5 is 1959-12-31. The guard matters because
    ``floor(NaN)`` is 0 and would silently decode to the epoch.
    """
    d = _col(c)
    in_range = is_present(d) & (d >= F.lit(float(SAS_MIN_DAYS))) & (d < F.lit(float(SAS_MAX_DAYS + 1)))
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), F.floor(d).cast("int")))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
