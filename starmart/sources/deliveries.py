"""Reading deliveries whose columns differ in order, spelling, type and number as one data set.

Each delivery is a folder of Parquet files with one layout. Folders of equal
layout are read by one scan, so the plan grows with the number of layouts and
not with the number of deliveries. Only schemas are looked at beforehand.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from starmart.sinks.folders import children
from starmart.sources.inputs import ARRIVAL_COLUMNS
from starmart.sources.readers import MissingColumns

log = logging.getLogger(__name__)

INTEGERS = (ByteType, ShortType, IntegerType, LongType)
NUMBERS = (*INTEGERS, DecimalType, FloatType, DoubleType)
# A double keeps any number of this many digits.
EXACT_DIGITS = 15
ARRIVAL_NUMBERS = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir", "i94visa", "count", "biryear", "admnum")
ARRIVAL_FIELDS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile",
    "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
)
ARRIVAL_SCHEMA = StructType([StructField(c, DoubleType() if c in ARRIVAL_NUMBERS else StringType()) for c in ARRIVAL_FIELDS])


class Difference(NamedTuple):
    """One column in which a delivery differs from the expected schema."""

    delivery: str
    column: str
    change: str  # added, missing or type
    stored_type: str | None


def _digits(text: Column) -> Column:
    """The significant digits of a number's text."""
    return F.regexp_replace(F.regexp_replace(text, r"[eE].*$|[^0-9]", ""), r"^0+|0+$", "")


def _text_to_double(text: Column) -> Column:
    """The number that ``text`` states, or null if a double can't hold it."""
    number = text.try_cast("double")
    digits = _digits(text)
    kept = (F.length(digits) <= EXACT_DIGITS) | (digits == _digits(number.cast("string")))
    in_range = (F.abs(number) != float("inf")) & ((number == 0) == (digits == ""))
    # A text without any digit, such as NaN or Infinity, names its value.
    return F.when(~text.rlike("[0-9]") | (kept & in_range), number)


def _converted(value: Column, stored: DataType, wanted: DataType) -> Column:
    """``value`` as the wanted type, null where that would change it."""
    if isinstance(wanted, DoubleType) and isinstance(stored, StringType):
        return _text_to_double(value)
    if isinstance(wanted, DoubleType) and isinstance(stored, FloatType):
        return value.cast("double")
    if isinstance(wanted, NUMBERS) and isinstance(stored, NUMBERS):
        number = value.try_cast(wanted)
        # Too large a double becomes the greatest long, which would look unchanged when cast back.
        in_range = value.cast("double") < 2.0**63 if isinstance(stored, LongType) or isinstance(wanted, LongType) else F.lit(True)
        return F.when(in_range & (number.try_cast(stored) == value), number)
    if isinstance(wanted, StringType) and isinstance(stored, INTEGERS):
        return value.cast("string")
    return F.lit(None).cast(wanted)


def _column(name: str, wanted: DataType, found: dict, source: Column) -> Column:
    if name.lower() not in found:
        return F.lit(None).cast(wanted).alias(name)
    field = found[name.lower()]
    value = F.col(f"`{field.name}`")
    if field.dataType == wanted:
        return value.alias(name)
    converted = _converted(value, field.dataType, wanted)
    message = F.concat(F.lit(f"column {name} holds a value that {wanted.simpleString()} can't keep: "), value.cast("string"), F.lit(" in "), source)
    return F.when(value.isNull() | converted.isNotNull(), converted).otherwise(F.raise_error(message).cast(wanted)).alias(name)


def differences(delivery: str, found: StructType, schema: StructType) -> list[Difference]:
    """Columns that a delivery adds, lacks or stores in another type; order and case don't count."""
    stored, wanted = ({f.name.lower(): f for f in s.fields} for s in (found, schema))
    return [
        *(Difference(delivery, f.name, "added", f.dataType.simpleString()) for n, f in stored.items() if n not in wanted),
        *(Difference(delivery, f.name, "missing", None) for n, f in wanted.items() if n not in stored),
        *(Difference(delivery, f.name, "type", stored[n].dataType.simpleString()) for n, f in wanted.items() if n in stored and stored[n].dataType != f.dataType),
    ]


def merge_deliveries(
    spark: SparkSession, path: str, schema: StructType = ARRIVAL_SCHEMA, required: tuple[str, ...] = ARRIVAL_COLUMNS
) -> tuple[DataFrame, list[Difference]]:
    """All rows of the delivery folders under ``path`` in one schema, and how each delivery differs from it.

    A missing column is null, or an error that names the delivery if it is
    ``required``. Columns outside ``schema`` are left out. Reading fails on a
    value that the wanted type can't hold unchanged; the message names the
    file. Without any delivery the result is empty. Names that start with an
    underscore or a dot are no deliveries.
    """
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    report = []
    for name in children(spark, path):
        if name.startswith(("_", ".")):
            continue
        folder = f"{path.rstrip('/')}/{name}"
        found = spark.read.parquet(folder).schema
        here = differences(name, found, schema)
        lost = [d.column for d in here if d.change == "missing" and d.column in required]
        if lost:
            raise MissingColumns(f"delivery {name} lacks required columns: {', '.join(lost)}")
        report += here
        layouts.setdefault(found.json(), (found, []))[1].append(folder)
    for d in report:
        log.warning("delivery %s: column %s %s%s", d.delivery, d.column, d.change, f" ({d.stored_type})" if d.stored_type else "")
    parts = []
    for found, folders in layouts.values():
        stored = {f.name.lower(): f for f in found.fields}
        rows = spark.read.schema(found).parquet(*folders)
        parts.append(rows.select(*[_column(f.name, f.dataType, stored, F.col("_metadata.file_path")) for f in schema.fields]))
    return (reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)), report
