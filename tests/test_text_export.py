"""Staged tables exported as delimited text and read back by their manifest."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from starmart.jobs import text_export
from starmart.jobs.staging import STAR_TABLE_NAMES
from starmart.queries import tables
from starmart.sinks.files import read_staged, write_parquet_overwrite, write_parquet_partitioned
from tests.compare import normalise

# Texts made up to break a delimited file.
TEXTS = ["", " ", None, "a\tb", "a\nb", "\r\n", "\\", "\\\\", "\\N", "\\n", "\\\n", "\\\\n", "\\0", "\0", "\0\"a", '"', '"a"', '""', "#a", ",;|", "  é中 ", "\t", "NaN", "null", " ", "code"]
NUMBERS = [0.1, float("nan"), None, 1e300, -5e-324, 55881234567.0, 0.30000000000000004, float("inf")]


def text_rows():
    return [(t, TEXTS[(i * 7) % len(TEXTS)]) for i, t in enumerate(TEXTS)] + [("", ""), ("", ""), ("code", "label"), (None, None)]


@pytest.fixture
def staged(spark, tmp_path):
    root = str(tmp_path / "staged")
    write_parquet_overwrite(spark.createDataFrame(text_rows(), "code string, label string"), root, "texts")
    days = [dt.date(1, 1, 1), None, dt.date(9999, 12, 31)]
    rows = [(i, n, n and float(i), days[i % 3], "S" if i % 2 else None) for i, n in enumerate(NUMBERS)]
    write_parquet_partitioned(spark.createDataFrame(rows, "id bigint, size double, small float, day date, state string"), root, "numbers", "state")
    write_parquet_overwrite(spark.createDataFrame([], "id bigint, name string"), root, "nothing")
    return root


TABLES = ["texts", "numbers", "nothing"]


def test_exported_rows_come_back_unchanged(spark, staged, tmp_path):
    root = str(tmp_path / "out")
    for _ in range(2):
        summary = {r["table_name"]: tuple(r)[1:] for r in text_export.export_text(spark, staged, root, TABLES, rows_per_file=3).collect()}
    for table in TABLES:
        got, expected = text_export.read_exported(spark, root, table), read_staged(spark, staged, table)
        assert got.dtypes == expected.dtypes
        assert normalise(got.collect(), rounded=False) == normalise(expected.collect(), rounded=False), table
    flat = [v for row in text_rows() for v in row]
    assert summary["texts"] == (len(text_rows()), flat.count(None), flat.count("")) and summary["nothing"] == (0, 0, 0)

    latest = tmp_path / "out" / "export-2"
    assert text_export.latest_export(spark, root) == str(latest)
    manifest = text_export.read_manifest(spark, str(latest)).collect()
    on_disk = {(t, p.name): p for t in TABLES for p in (latest / t).glob("*.gz")}
    assert {(r["table_name"], r["file_name"]) for r in manifest} == set(on_disk)
    for r in manifest:
        file = on_disk[r["table_name"], r["file_name"]]
        lines = gzip.decompress(file.read_bytes()).decode().split("\n")
        assert r["n_bytes"] == file.stat().st_size and r["n_rows"] == max(0, len(lines) - 2) <= 3
    assert sum(r["table_name"] == "texts" for r in manifest) >= len(text_rows()) / 3


def test_a_stopped_export_has_no_manifest(spark, staged, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        # As if the files had lost what tells null from empty text.
        patch.setattr(text_export, "_written", lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c))
        with pytest.raises(text_export.ChangedRows):
            text_export.export_text(spark, staged, root, ["texts"])
        with pytest.raises(text_export.MissingManifest):
            text_export.read_exported(spark, root, "texts")
        text_export.export_text(spark, staged, root, ["nothing"])
        with pytest.raises(text_export.ChangedRows):
            text_export.export_text(spark, staged, root, ["nothing", "texts"])
    assert text_export.read_exported(spark, root, "nothing").count() == 0
    with pytest.raises(text_export.MissingManifest, match="no table texts"):
        text_export.read_exported(spark, root, "texts")
    text_export.export_text(spark, staged, root, ["texts"])
    first = next((tmp_path / "out" / "export-4" / "manifest").glob("*.json")).read_text().splitlines()[0]
    assert json.loads(first)["table_name"] == "texts"
    assert text_export.read_exported(spark, root, "texts").count() == len(text_rows())


def test_exported_files_are_read_once(spark, staged, tmp_path, monkeypatch):
    read, original = [], text_export._read_files
    monkeypatch.setattr(text_export, "_read_files", lambda spark, paths, schema: read.append(paths) or original(spark, paths, schema))
    summary = text_export.export_text(spark, staged, str(tmp_path / "out"), TABLES)
    assert {r["table_name"] for r in summary.collect()} == set(TABLES) and len(read) == len(TABLES)


def test_only_texts_are_escaped(spark, staged, tmp_path, monkeypatch):
    escaped, original = [], text_export._written
    monkeypatch.setattr(text_export, "_written", lambda name: escaped.append(name) or original(name))
    text_export.export_text(spark, staged, str(tmp_path / "out"), ["numbers"])
    assert escaped == ["state"]
