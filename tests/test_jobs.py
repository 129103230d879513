"""Staging jobs, checked loads and the command-line entry point."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from starmart.jobs import cli, monthly, staging, warehouse
from starmart.plans import star
from starmart.sinks.files import UnfinishedTable, read_staged
from starmart.sources import inputs


def manifest_dict(df):
    return {r["table_name"]: r["n_rows"] for r in df.collect()}


@pytest.fixture(scope="module")
def small_inputs(spark, sf0001):
    return inputs.read_inputs(spark, sf0001)


def test_stage_star_schema_is_repeatable(spark, small_inputs, tmp_path):
    root = str(tmp_path / "staged")
    first = manifest_dict(staging.stage_star_schema(small_inputs, root))
    assert set(first) == set(staging.STAR_TABLE_NAMES)
    snapshot = {t: read_staged(spark, root, t).collect() for t in staging.STAR_TABLE_NAMES}
    second = manifest_dict(staging.stage_star_schema(small_inputs, root))
    assert first == second
    for table in staging.STAR_TABLE_NAMES:
        assert same_rows(read_staged(spark, root, table).collect(), snapshot[table]), table


def test_csv_jobs_read_text_files(spark, sf0001, tmp_path):
    demo = str(tmp_path / "demographics_csv")
    spark.read.parquet(inputs.table_path(sf0001, "demographics")).write.option("header", True).option("sep", ";").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(demo)
    out = str(tmp_path / "out")
    got = manifest_dict(staging.job_demographics(spark, demo, out))
    direct = inputs.read_demographics(spark, sf0001)
    assert got == {
        "dim_city_population": star.dim_city_population(direct).count(),
        "dim_city_stats": star.dim_city_stats(direct).count(),
    }


def test_load_blocks_on_null_mandatory_column(spark, small_inputs, tmp_path):
    # Made-up arrival row whose cicid converts to a null cic_id.
    bad = small_inputs.arrivals.limit(1).withColumn("cicid", F.lit(float("nan")))
    broken = inputs.StarInputs(
        small_inputs.arrivals.unionByName(bad), small_inputs.demographics, small_inputs.temperatures, small_inputs.label_files
    )
    report = warehouse.load_star_schema(broken, str(tmp_path / "staged"), "blocked_db", "overwrite", str(tmp_path / "wh"))
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["fact_immigration"]["null_violations"] == 1
    assert not any(r["loaded"] for r in rows.values())
    assert not spark.catalog.tableExists("blocked_db.fact_immigration")


def test_load_then_append_refuses_repeated_keys(spark, small_inputs, tmp_path):
    root = str(tmp_path / "staged")
    loaded = warehouse.load_star_schema(small_inputs, root, "append_db", "overwrite", str(tmp_path / "wh"))
    rows = {r["table_name"]: r for r in loaded.collect()}
    assert all(r["loaded"] for r in rows.values())
    assert rows["dim_immigration_temperature"]["key_violations"] >= 0
    n_fact = spark.table("append_db.fact_immigration").count()
    assert n_fact == rows["fact_immigration"]["n_rows"]
    again = {r["table_name"]: r for r in warehouse.load_staged_star_schema(spark, root, "append_db", "append").collect()}
    assert again["fact_immigration"]["key_violations"] == n_fact
    assert again["fact_immigration"]["n_rows"] == 2 * n_fact
    assert not any(r["loaded"] for r in again.values())
    assert spark.table("append_db.fact_immigration").count() == n_fact


def test_cli_rejects_bad_arguments_before_reading(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.run(spark, ["nonsense", "--input_path", "x", "--output_path", "y"])
    with pytest.raises(SystemExit):
        cli.run(spark, ["immigration", "--output_path", str(tmp_path)])
    assert not os.listdir(tmp_path)


def test_cli_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    got = manifest_dict(
        cli.run(spark, ["immigration", "--input_path", inputs.table_path(sf0001, "arrivals"), "--output_path", out])
    )
    arrivals = inputs.read_arrivals(spark, sf0001)
    assert got == {
        "fact_immigration": star.fact_immigration(arrivals).count(),
        "dim_immigration_personal": star.dim_immigration_personal(arrivals).count(),
        "dim_immigration_airline": star.dim_immigration_airline(arrivals).count(),
    }


def test_label_job_counts_its_code_tables(spark, sf0001, tmp_path):
    label_files = inputs.read_label_files(spark, sf0001)
    folder = tmp_path / "formats"
    folder.mkdir()
    for r in label_files.collect():
        (folder / os.path.basename(r["file_name"])).write_text(r["body"], newline="")
    got = manifest_dict(staging.job_labels(spark, str(folder), str(tmp_path / "out")))
    builders = {"country_code": star.country_code, "city_code": star.city_code, "state_code": star.state_code}
    for name, build in builders.items():
        rows = build(label_files).collect()
        assert got[name] == len(rows)
        assert same_rows(read_staged(spark, str(tmp_path / "out"), name).collect(), rows)


def test_an_emptied_month_reads_back_empty(spark, small_inputs, tmp_path):
    arrivals, table = small_inputs.arrivals, str(tmp_path / "months")
    may = monthly.refresh_reporting_month(arrivals, table, 2016, 5).count()
    assert monthly.refresh_reporting_month(arrivals, table, 2016, 6).count() > 0 < may
    assert monthly.refresh_reporting_month(arrivals.where("i94mon != 6"), table, 2016, 6).count() == 0
    assert spark.read.parquet(table).where("report_month = 5").count() == may
    assert monthly.refresh_reporting_month(arrivals.limit(0), str(tmp_path / "new"), 2016, 1).count() == 0


def test_unfinished_tables_are_refused(spark, small_inputs, tmp_path):
    root = tmp_path / "staged"
    staging.stage_labels(small_inputs.label_files, str(root))
    (root / "city_code" / "_SUCCESS").unlink()
    with pytest.raises(UnfinishedTable):
        read_staged(spark, str(root), "city_code")


def test_undated_temperatures_are_set_aside(spark, small_inputs, tmp_path):
    # Made-up reading whose month names no date.
    bad = small_inputs.temperatures.limit(1).withColumns({"dt": F.lit("1850-13-01"), "Country": F.lit("United States")})
    more = replace(small_inputs, temperatures=small_inputs.temperatures.unionByName(bad))
    report = warehouse.load_star_schema(more, str(tmp_path / "staged"), "rejects_db", "overwrite", str(tmp_path / "wh"))
    row = next(r for r in report.collect() if r["table_name"] == "dim_immigration_temperature")
    assert row["loaded"] and row["null_violations"] > 0
    rejects = spark.table("rejects_db.dim_immigration_temperature_rejects")
    assert rejects.where("dt IS NOT NULL").count() == 0
    assert spark.table("rejects_db.dim_immigration_temperature").count() + rejects.count() == row["n_rows"]


def test_full_runs_need_all_their_arguments(spark, tmp_path):
    sources = [x for s in cli.SOURCES for x in (f"--{s}", "nowhere")]
    for bad in (["stage", *sources], ["load", *sources, "--output_path", "x"], ["load", *sources, "--output_path", "x", "--database", "d", "--mode", "merge"]):
        with pytest.raises(SystemExit):
            cli.run(spark, bad)
