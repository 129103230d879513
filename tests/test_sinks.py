"""Parquet and catalog sinks: partition round trips, replacement and loads by name."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.jobs.monthly import refresh_reporting_month
from starmart.plans.star import FACT_IMMIGRATION
from starmart.sinks.catalog import create_database_if_absent, create_table_if_absent, load_parquet_into_table
from starmart.sinks.files import read_staged, table_location, write_parquet_overwrite, write_parquet_partitioned
from starmart.sources import inputs

STATES = ["NY", None, "", "99", "a/b", " qa", "x.y"]


def fact_rows(spark, states):
    rows = [
        (i, 2016, 4, "P1", s, dt.date(2016, 4, 1), None, 1, 2, i, "United States") for i, s in enumerate(states)
    ]
    return spark.createDataFrame(rows, FACT_IMMIGRATION.schema)


def test_partitioned_write_round_trips_every_state(spark, tmp_path):
    root = str(tmp_path)
    write_parquet_partitioned(fact_rows(spark, STATES), root, "fact_immigration", "state_code")
    back = read_staged(spark, root, "fact_immigration", FACT_IMMIGRATION.columns)
    assert sorted((r["immigration_id"], r["state_code"]) for r in back.collect()) == list(enumerate(STATES))
    assert back.columns == list(FACT_IMMIGRATION.columns)


def test_rewrite_lacking_a_state_removes_its_folder(spark, tmp_path):
    root = str(tmp_path)
    write_parquet_partitioned(fact_rows(spark, ["NY", "CA"]), root, "fact_immigration", "state_code")
    write_parquet_partitioned(fact_rows(spark, ["NY"]), root, "fact_immigration", "state_code")
    folders = {p.name for p in (tmp_path / "fact_immigration").iterdir() if p.is_dir()}
    assert folders == {"state_code_partition=NY"}
    assert read_staged(spark, root, "fact_immigration").count() == 1


def test_staged_files_are_written_compactly(spark, tmp_path):
    root, rows = str(tmp_path), fact_rows(spark, ["NY", "CA"])
    write_parquet_partitioned(rows, root, "by_state", "state_code")
    write_parquet_overwrite(rows, root, "whole")
    for table in ("by_state", "whole"):
        found = [pq.ParquetFile(f).metadata for f in (tmp_path / table).rglob("*.parquet")]
        # A file without rows has no row group.
        assert {m.row_group(i).column(0).compression for m in found for i in range(m.num_row_groups)} == {"ZSTD"}


def test_load_matches_columns_by_name_and_appends(spark, tmp_path):
    root = str(tmp_path / "staged")
    rows = fact_rows(spark, ["NY", "CA", None])
    # Staged columns in another order than the table's.
    reordered = rows.select(*reversed(rows.columns))
    write_parquet_partitioned(reordered, root, "fact_immigration", "state_code")
    create_database_if_absent(spark, "sink_test", str(tmp_path / "warehouse"))
    create_table_if_absent(spark, "sink_test.fact_immigration", FACT_IMMIGRATION.schema)
    location = table_location(root, "fact_immigration")
    load_parquet_into_table(spark, "sink_test.fact_immigration", location, "overwrite")
    load_parquet_into_table(spark, "sink_test.fact_immigration", location, "overwrite")
    assert spark.table("sink_test.fact_immigration").count() == 3
    load_parquet_into_table(spark, "sink_test.fact_immigration", location, "append")
    table = spark.table("sink_test.fact_immigration")
    assert table.count() == 6
    assert "state_code_partition" not in table.columns
    got = sorted((r["immigration_id"], r["state_code"], r["country"]) for r in table.where(F.col("cic_id") == 0).collect())
    assert got == [(0, "NY", "United States")] * 2


def test_month_refresh_leaves_other_months_untouched(spark, sf0001, tmp_path):
    arrivals = inputs.read_arrivals(spark, sf0001)
    table = str(tmp_path / "by_month")
    refresh_reporting_month(arrivals, table, 2016, 5)
    may = {p.name: p.read_bytes() for p in (tmp_path / "by_month" / "report_year=2016" / "report_month=5").iterdir()}
    june = refresh_reporting_month(arrivals, table, 2016, 6).count()
    again = refresh_reporting_month(arrivals, table, 2016, 6).count()
    assert june == again > 0
    after = {p.name: p.read_bytes() for p in (tmp_path / "by_month" / "report_year=2016" / "report_month=5").iterdir()}
    assert after == may
    months = {p.name for p in (tmp_path / "by_month" / "report_year=2016").iterdir()}
    assert months == {"report_month=5", "report_month=6"}
