r"""Tables as compressed delimited text with a manifest, for warehouses that read neither Parquet nor each other's types.

The text format is the default one of PostgreSQL's COPY and MySQL's LOAD
DATA: columns parted by tabs, ``\N`` for null, and a backslash before what
would break a line (``\\``, ``\t``, ``\n``, ``\r``, ``\0``). Each file begins
with a header. Numbers are written with all digits they need to be read back
the same; NaN is ``NaN``.

Every export is a new folder under one root, and the newest finished one
counts. Its manifest lists every file with its table, columns, rows and bytes
and is written last: an export that stopped has none, and readers keep to the
one before. Files of earlier exports are on no current manifest and in no
current folder; the owner of the storage may remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructField, StructType

from starmart.jobs.staging import run_concurrently
from starmart.session import materialise
from starmart.sinks.files import read_staged, table_location
from starmart.sinks.folders import children, is_finished

EXPORT, MANIFEST = "export-", "manifest"
MANIFEST_SCHEMA = "table_name string, file_name string, columns string, n_rows bigint, n_bytes bigint"
ROWS_PER_FILE = 5_000_000
# Backslashes come first, as the other escapes bring new ones.
ESCAPES = (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\0"))
NULL = r"\N"
# Values of these types are written without any character that needs an escape.
PLAIN = (NumericType, BooleanType, DateType)
LAYOUT = {"header": True, "sep": "\t", "quote": "", "encoding": "UTF-8", "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class MissingManifest(RuntimeError):
    """Raised when an export is read that never reached its end."""


class ChangedRows(RuntimeError):
    """Raised when exported files don't give back the rows they were written from."""


def _written(name: str) -> Column:
    value = F.col(f"`{name}`").cast("string")
    escaped = reduce(lambda text, pair: F.replace(text, *map(F.lit, pair)), ESCAPES, value)
    return F.coalesce(escaped, F.lit(NULL)).alias(name)


def _written_plain(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(NULL)).alias(name)


def _read(field: StructField) -> Column:
    # The reader gives an empty field as null.
    text = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))
    if isinstance(field.dataType, PLAIN):
        return F.when(text != NULL, text).cast(field.dataType).alias(field.name)
    plain = lambda piece: reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), ESCAPES[1:], piece)
    # Between doubled backslashes, every backslash begins another escape.
    value = F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")
    return F.when(~text.contains("\\"), text).when(text != NULL, value).cast(field.dataType).alias(field.name)


def _row_sums(names: list[str]) -> list[Column]:
    """Row count and a sum of row hashes, which tell apart tables whose rows differ in any order."""
    columns = [F.col(f"`{c}`") for c in names]
    # The hash skips nulls, so their places are hashed as well.
    hashed = F.xxhash64(*columns, *[c.isNull() for c in columns])
    # Halves, as the sum of whole hashes would not fit a long.
    halves = [F.sum(F.shiftright(hashed, 32)).alias("upper_hashes"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)).alias("lower_hashes")]
    return [F.count(F.lit(1)).alias("n_rows"), *halves]


def _missing_values(schema: StructType) -> list[Column]:
    """Nulls and empty texts in all columns together."""
    count = lambda conditions: F.sum(reduce(Column.__add__, [c.cast("long") for c in conditions], F.lit(0).cast("long")))
    nulls = [F.col(f"`{f.name}`").isNull() for f in schema.fields]
    empty = [F.coalesce(F.col(f"`{f.name}`") == "", F.lit(False)) for f in schema.fields if isinstance(f.dataType, StringType)]
    return [count(nulls).alias("n_nulls"), count(empty).alias("n_empty_texts")]


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted((int(n.removeprefix(EXPORT)) for n in children(spark, root) if n.startswith(EXPORT)), reverse=True)


def latest_export(spark: SparkSession, root: str) -> str:
    """Folder of the newest export that ran to its end."""
    for n in _numbers(spark, root):
        if is_finished(spark, f"{root}/{EXPORT}{n}/{MANIFEST}"):
            return f"{root}/{EXPORT}{n}"
    raise MissingManifest(f"{root} holds no finished export")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, file_name, columns, n_rows, n_bytes)`` of every file of an export."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def _read_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    # Compressed files are read by one task each anyway; read as a whole, lines of empty fields are kept.
    return spark.read.schema(as_text).options(**LAYOUT, multiLine=True, maxCharsPerColumn=-1).csv(paths)


def read_exported(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest export, read from the files on its manifest, with its own column types."""
    folder = latest_export(spark, root.rstrip("/"))
    files = read_manifest(spark, folder).where(F.col("table_name") == table).collect()
    if not files:
        raise MissingManifest(f"the manifest of {folder} lists no table {table}")
    schema = StructType.fromDDL(files[0]["columns"])
    return _read_files(spark, [f"{table_location(folder, table)}/{f['file_name']}" for f in files], schema).select(*[_read(f) for f in schema.fields])


def _export_table(rows: DataFrame, folder: str, table: str, rows_per_file: int) -> DataFrame:
    """Write one table, compare it with its rows, and return its files with what was found in them."""
    spark, path = rows.sparkSession, table_location(folder, table)
    text = rows.select(*[_written_plain(f.name) if isinstance(f.dataType, PLAIN) else _written(f.name) for f in rows.schema.fields])
    text.write.options(**LAYOUT, compression="gzip", maxRecordsPerFile=rows_per_file, emptyValue="").csv(path)
    found = _read_files(spark, [path], rows.schema).select(F.col("_metadata.file_name").alias("_file"), *[_read(f) for f in rows.schema.fields])
    counts = materialise(found.groupBy(F.col("_file").alias("file_name")).agg(*_row_sums(rows.columns), *_missing_values(rows.schema)), "exported_rows")
    if counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.sum("upper_hashes"), F.sum("lower_hashes")).first()[:] != rows.agg(*_row_sums(rows.columns)).first()[:]:
        raise ChangedRows(f"{path} does not give back the rows of {table}")
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("length").alias("n_bytes")
    )
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return materialise(sizes.join(counts, "file_name", "left").select(
        F.lit(table).alias("table_name"), "file_name", F.lit(columns).alias("columns"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_bytes", "n_nulls", "n_empty_texts"
    ), "exported_files")


def export_text(spark: SparkSession, staged_root: str, root: str, tables: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Export staged tables under ``root``, where the export takes the place of earlier ones.

    A file holds at most ``rows_per_file`` rows. Every table is read back and
    compared before the manifest is written. Returns per table ``n_rows``,
    ``n_nulls`` and ``n_empty_texts``, counted as its files were read back.
    """
    root = root.rstrip("/")
    folder = f"{root}/{EXPORT}{max([0, *_numbers(spark, root)]) + 1}"
    files = run_concurrently([lambda t=t: _export_table(read_staged(spark, staged_root, t), folder, t, rows_per_file) for t in tables])
    listed = reduce(DataFrame.unionByName, files)
    listed.drop("n_nulls", "n_empty_texts").coalesce(1).write.json(f"{folder}/{MANIFEST}")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_nulls", "n_empty_texts")]
    return listed.groupBy("table_name").agg(*sums)
