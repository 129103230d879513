"""Deliveries of differing layout read as one data set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.deliveries import Difference, merge_deliveries
from starmart.sources.readers import MissingColumns
from tests.compare import normalise

SCHEMA = StructType().add("id", "double").add("name", "string").add("size", "double").add("note", "string")


def write(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).write.parquet(str(path))


def test_order_case_types_and_columns_may_differ(spark, tmp_path):
    nan = float("nan")
    write(spark, [(1.0, " A ", nan, None), (1.0, " A ", nan, None)], SCHEMA, tmp_path / "m1")
    write(spark, [("x", 0.5, "é", 2.0)], "note string, size double, name string, id double", tmp_path / "m2")
    write(spark, [("1", "3.0", "b", "NaN", ""), ("1", "5.5881234567E10", None, None, "n"), ("1", "0.1", "c", "-0.30000000000000004", "n")],
          "extra string, id string, name string, size string, note string", tmp_path / "m3")
    write(spark, [(4, 7, 12)], "ID bigint, NAME int, SIZE int", tmp_path / "m4")
    (tmp_path / "_SUCCESS").touch()
    merged, report = merge_deliveries(spark, str(tmp_path), SCHEMA, ("id", "name"))
    assert merged.schema.simpleString() == SCHEMA.simpleString()
    expected = [
        (1.0, " A ", nan, None), (1.0, " A ", nan, None), (2.0, "é", 0.5, "x"), (3.0, "b", nan, ""), (55881234567.0, None, None, "n"),
        (0.1, "c", -0.30000000000000004, "n"), (4.0, "7", 12.0, None),
    ]
    assert normalise(merged.collect(), rounded=False) == normalise(expected, rounded=False)
    assert set(report) == {
        Difference("m3", "extra", "added", "string"), Difference("m3", "id", "type", "string"), Difference("m3", "size", "type", "string"),
        Difference("m4", "note", "missing", None), Difference("m4", "id", "type", "bigint"), Difference("m4", "name", "type", "int"),
        Difference("m4", "size", "type", "int"),
    }


@pytest.mark.parametrize(("value", "ddl"), [
    ("12345678901234567", "string"), ("seven", "string"), ("", "string"), ("1e-400", "string"), ("1e400", "string"), (2**53 + 1, "bigint"), (2**63 - 1, "bigint"), (True, "boolean"),
])
def test_values_that_would_change_stop_the_read(spark, tmp_path, value, ddl):
    write(spark, [(1.0, "a", 1.0, "n")], SCHEMA, tmp_path / "2016-01")
    write(spark, [(value, "a", 1.0, "n")], f"id {ddl}, name string, size double, note string", tmp_path / "2016-02")
    merged, _ = merge_deliveries(spark, str(tmp_path), SCHEMA, ("id",))
    with pytest.raises(Exception, match="(?s)column id holds a value.*2016-02"):
        merged.collect()


def test_a_required_column_may_not_be_missing(spark, tmp_path):
    write(spark, [(1.0,)], "id double", tmp_path / "2016-05")
    with pytest.raises(MissingColumns, match="2016-05 .*name"):
        merge_deliveries(spark, str(tmp_path), SCHEMA, ("id", "name"))


def test_no_delivery_gives_no_rows(spark, tmp_path):
    merged, report = merge_deliveries(spark, str(tmp_path), SCHEMA, ("id",))
    assert merged.count() == 0 and not report and merged.where(F.col("id") > 0).columns == SCHEMA.names
