"""Structured Streaming jobs over arrival records arriving as Parquet files.

Every job runs with a checkpoint location, so a restarted query resumes
after the last committed micro-batch. Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writes keyed by the
batch id, so a replayed batch overwrites its own output instead of adding to
it. Jobs run with ``availableNow``: they process everything present, in as
many micro-batches as ``max_files_per_trigger`` allows, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.plans.arrivals import CURRENT_COLUMNS, current_record_columns, latest_filing_per_record
from starmart.plans.fields import arrival_date, filed_date
from starmart.plans.quality import read_quarantine, rule_counts, with_failed_rules, write_outcomes
from starmart.plans.star import FACT_IMMIGRATION, FACT_SOURCE_COLUMNS, fact_visit_expressions
from starmart.sinks.files import PARTITION_SUFFIX
from starmart.sinks.keyed import KeyedTable
from starmart.session import materialise


def arrivals_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrival records as a stream of the Parquet files in ``folder`` (optionally matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed all input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_fact_immigration(stream: DataFrame, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Fact rows (no id) from a stream, with repeated raw records removed across the whole stream.

    ``dropDuplicates`` keeps every raw visit key seen in the state store, so a
    copy arriving any number of batches later is still dropped. Rows are
    appended to a file sink with one folder per state (keyed by a copy
    column, so the real ``state_code`` round-trips). Returns the sink's rows.
    """
    spark = stream.sparkSession
    kept = stream.select(*FACT_SOURCE_COLUMNS).dropDuplicates(list(FACT_SOURCE_COLUMNS))
    facts = kept.select(*fact_visit_expressions())
    copy = f"state_code{PARTITION_SUFFIX}"
    query = (
        facts.withColumn(copy, F.col("state_code"))
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(copy)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    columns = [c for c in FACT_IMMIGRATION.columns if c != "immigration_id"]
    return spark.read.parquet(sink_path).select(*columns)


def _write_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_arrivals_per_port_day(stream: DataFrame, result_path: str, checkpoint_path: str) -> DataFrame:
    """Running distinct record counts per port and arrival day; late records still count.

    The stream is reduced to distinct (port, day, record id) keys in state,
    then counted per (port, day); the full result is rewritten each batch.
    """
    spark = stream.sparkSession
    keys = stream.select(
        F.col("i94port").alias("port_code"), arrival_date().alias("arrival_date"), F.col("cicid")
    ).where(F.col("arrival_date").isNotNull())
    counts = keys.dropDuplicates(["port_code", "arrival_date", "cicid"]).groupBy("port_code", "arrival_date").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_result(result_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(result_path)


FIRST_FILING_SCHEMA = "cic_id bigint, first_filed date, n_filings bigint, _batch bigint"


def newest_batch_row(rows: DataFrame) -> DataFrame:
    """Per ``cic_id``, the row emitted by the latest micro-batch (it carries the full running aggregate)."""
    cols = [c for c in rows.columns if c != "cic_id"]
    latest = rows.groupBy("cic_id").agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return latest.select("cic_id", "_r.*")


def stream_first_filing_per_cicid(stream: DataFrame, table_path: str, checkpoint_path: str) -> DataFrame:
    """Per record id seen: first valid filing date and the number of distinct valid filing dates.

    The running aggregate lives in the state store; each micro-batch emits only
    the ids it changed (update mode) and merges them into a keyed table, so a
    batch costs in proportion to what it touched, not to all ids ever seen.
    A replayed batch replaces only what it wrote before.
    """
    spark = stream.sparkSession
    filings = stream.select(F.col("cicid").try_cast("bigint").alias("cic_id"), filed_date().alias("filed"))
    per_id = filings.dropDuplicates(["cic_id", "filed"]).groupBy("cic_id").agg(
        F.min("filed").alias("first_filed"), F.count("filed").alias("n_filings")
    )
    schema = spark.createDataFrame([], FIRST_FILING_SCHEMA).schema
    table = KeyedTable(spark, table_path, schema, newest_batch_row)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id)

    query = (
        per_id.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return table.read().drop("_batch")


def current_records_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed current table of arrival records (one row per ``cic_id``)."""
    schema = current_record_columns(spark.createDataFrame([], _raw_current_schema())).schema
    return KeyedTable(spark, path, schema, latest_filing_per_record)


def _raw_current_schema() -> str:
    return (
        "cicid double, i94yr double, i94mon double, i94port string, i94addr string, arrdate double, "
        "depdate double, i94mode double, i94visa double, dtadfile string"
    )


def stream_merge_refilings(stream: DataFrame, table_path: str, checkpoint_path: str) -> DataFrame:
    """Merge each micro-batch into the keyed current table; re-filings replace older filings.

    A batch replayed after a restart replaces only what it wrote before. Returns the table after all input is processed.
    """
    spark = stream.sparkSession
    table = current_records_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(current_record_columns(batch).select(*CURRENT_COLUMNS), batch_id)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return table.read()


def stream_validate_arrivals(
    stream: DataFrame,
    city_code: DataFrame,
    state_code: DataFrame,
    output_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Validate each micro-batch against the six rules; quarantine failing rows, keep passing ones.

    The code tables are fixed before the stream starts (written once). Each
    batch writes its rows once to ``batch_id=<n>/outcome=quarantine`` and
    ``batch_id=<n>/outcome=clean`` in overwrite mode, so a replayed batch
    replaces its own output. Returns the per-rule counts over everything
    quarantined.
    """
    spark = stream.sparkSession
    ports = materialise(city_code.select("code").distinct(), "port_codes")
    states = materialise(state_code.select("code").distinct(), "state_codes")

    def validate(batch: DataFrame, batch_id: int) -> None:
        write_outcomes(with_failed_rules(batch, ports, states), f"{output_path}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(validate)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return rule_counts(read_quarantine(spark, output_path))
