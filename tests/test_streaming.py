"""Streaming jobs: many micro-batches, copies across batches, and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from starmart.plans import arrivals as arrival_plans
from starmart.plans import star
from starmart.plans.fields import filed_date
from starmart.plans.quality import rule_counts, with_failed_rules
from starmart.sources import inputs
from starmart.streaming import arrivals as streams


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    return inputs.read_arrivals(spark, sf0001)


def split_into_files(df, folder, parts):
    """Write rows as several Parquet files; copies land in different files."""
    df.withColumn("_part", (F.rand(11) * parts).cast("int")).repartition(parts, "_part").drop("_part").write.parquet(folder)


def stream_of(spark, arrivals, folder):
    return streams.arrivals_stream(spark, folder, arrivals.schema, max_files_per_trigger=2)


def test_stream_fact_removes_copies_across_batches(spark, arrivals, tmp_path):
    src = str(tmp_path / "src")
    split_into_files(arrivals.unionByName(arrivals), src, 6)
    got = streams.stream_fact_immigration(stream_of(spark, arrivals, src), str(tmp_path / "sink"), str(tmp_path / "ck"))
    expected = arrival_plans.fact_rows(arrivals)
    assert same_rows(got.collect(), expected.collect())


def test_stream_fact_restart_adds_no_duplicates(spark, arrivals, tmp_path):
    first, second = arrivals.randomSplit([0.5, 0.5], seed=3)
    src = tmp_path / "src"
    first.write.parquet(str(src / "part1"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    stream = streams.arrivals_stream(spark, str(src / "part1"), arrivals.schema)
    streams.stream_fact_immigration(stream, sink, ck)
    # Restart on the same checkpoint with more files: old files are not read again.
    second.write.mode("append").parquet(str(src / "part1"))
    first.write.mode("append").parquet(str(src / "part1"))
    got = streams.stream_fact_immigration(streams.arrivals_stream(spark, str(src / "part1"), arrivals.schema), sink, ck)
    assert same_rows(got.collect(), arrival_plans.fact_rows(arrivals).collect())


def test_stream_merge_equals_batch_upsert(spark, arrivals, tmp_path):
    src = str(tmp_path / "src")
    split_into_files(arrivals, src, 5)
    got = streams.stream_merge_refilings(stream_of(spark, arrivals, src), str(tmp_path / "table"), str(tmp_path / "ck"))
    expected = arrival_plans.latest_filing_per_record(arrival_plans.current_record_columns(arrivals))
    assert same_rows(got.collect(), expected.collect())


def test_keyed_merge_is_idempotent_and_order_free(spark, arrivals, tmp_path):
    table = streams.current_records_table(spark, str(tmp_path / "t"))
    records = arrival_plans.current_record_columns(arrivals)
    later, earlier = records.randomSplit([0.5, 0.5], seed=5)
    table.merge(later)
    table.merge(earlier)
    table.merge(later)
    expected = arrival_plans.latest_filing_per_record(records)
    assert same_rows(table.read().collect(), expected.collect())


def test_stream_counts_match_batch(spark, arrivals, tmp_path):
    src = str(tmp_path / "src")
    split_into_files(arrivals, src, 4)
    per_day = streams.stream_arrivals_per_port_day(stream_of(spark, arrivals, src), str(tmp_path / "r1"), str(tmp_path / "c1"))
    batch = arrival_plans.port_day_counts(arrivals).withColumnRenamed("count", "arrivals")
    assert same_rows(per_day.collect(), batch.select("port_code", "arrival_date", "arrivals").collect())
    first = streams.stream_first_filing_per_cicid(stream_of(spark, arrivals, src), str(tmp_path / "r2"), str(tmp_path / "c2"))
    assert first.count() == arrivals.select(F.col("cicid").cast("bigint")).distinct().count()


def test_stream_validate_equals_batch(spark, arrivals, sf0001, tmp_path):
    src = str(tmp_path / "src")
    split_into_files(arrivals, src, 4)
    label_files = inputs.read_label_files(spark, sf0001)
    ports, states = star.city_code(label_files), star.state_code(label_files)
    got = streams.stream_validate_arrivals(
        stream_of(spark, arrivals, src), ports, states, str(tmp_path / "out"), str(tmp_path / "ck")
    )
    expected = rule_counts(with_failed_rules(arrivals, ports, states))
    assert same_rows(got.collect(), expected.collect())
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == arrivals.count()
    assert written.where((F.col("outcome") == "quarantine") != (F.size("failed_rules") > 0)).count() == 0


def test_first_filing_matches_batch_and_survives_restart(spark, arrivals, tmp_path):
    first, second = arrivals.randomSplit([0.5, 0.5], seed=9)
    src = str(tmp_path / "src")
    first.write.parquet(src)
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    streams.stream_first_filing_per_cicid(streams.arrivals_stream(spark, src, arrivals.schema), table, ck)
    second.write.mode("append").parquet(src)
    got = streams.stream_first_filing_per_cicid(streams.arrivals_stream(spark, src, arrivals.schema, max_files_per_trigger=1), table, ck)
    expected = arrivals.groupBy(F.col("cicid").try_cast("bigint").alias("cic_id")).agg(
        F.min(filed_date()).alias("first_filed"), F.count_distinct(filed_date()).alias("n_filings")
    )
    assert same_rows(got.collect(), expected.collect())


def test_a_stopped_merge_loses_no_row(spark, arrivals, tmp_path):
    path = tmp_path / "t"
    table = streams.current_records_table(spark, str(path))
    records = arrival_plans.current_record_columns(arrivals)
    first, second = records.randomSplit([0.5, 0.5], seed=5)
    table.merge(first, 0)
    table.merge(second, 1)
    # As a merge leaves its folder when it is stopped half-way: some rows written, no success marker.
    (path / "merge-1" / "_SUCCESS").unlink()
    next((path / "merge-1").glob("part-*.parquet")).unlink()
    assert same_rows(table.read().collect(), arrival_plans.latest_filing_per_record(first).collect())
    table.merge(second, 1)
    expected = arrival_plans.latest_filing_per_record(records).collect()
    assert same_rows(table.read().collect(), expected)
    table.compact()
    table.merge(first)
    assert same_rows(table.read().collect(), expected)


def test_merges_count_after_older_folders_are_gone(spark, arrivals, tmp_path):
    records = arrival_plans.current_record_columns(arrivals)
    first, second = records.randomSplit([0.5, 0.5], seed=5)
    whole = streams.current_records_table(spark, str(tmp_path / "whole"))
    whole.merge(first)
    whole.compact()
    shutil.copytree(tmp_path / "whole" / "compacted-0", tmp_path / "left" / "compacted-0")
    left = streams.current_records_table(spark, str(tmp_path / "left"))
    left.merge(second)
    assert same_rows(left.read().collect(), arrival_plans.latest_filing_per_record(records).collect())
