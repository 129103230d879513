"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables. What it returns is written as Parquet and
read again for the next one, so a lost executor costs no more than the stage
at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, language, quality, queries, simhash
from starmart.session import materialise
from starmart.sources.inputs import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the quality labels does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").cast("int").alias("label"))
    return quality.keep_good(docs, quality.train_quality_model(docs, labels))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs, language.train_language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not made up of benchmark passages."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return queries.place_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
