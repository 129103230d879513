"""The corpus pipeline from end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import PASSAGE, documents

TABLES = ("labels", "benchmark")


def folder_with(spark, source, docs, path):
    """A folder of inputs with ``docs`` in place of the documents of ``source``."""
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    for name in TABLES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(path, f"{name}.parquet"))
    return str(path)


def test_good_documents_are_packed_whole_and_once(spark, sf0001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    other = docs.where(F.length("text") > 500).orderBy("doc_id").limit(1).withColumn("text", F.concat(F.lit("Another text with the same number. "), F.reverse("text")))
    odd = documents(spark).select(docs.columns)
    root = folder_with(spark, sf0001, docs.unionByName(other).unionByName(odd), tmp_path)
    kept = docs.unionByName(other).unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, root)
        assert after.columns == docs.columns
        assert set(map(repr, after.collect())) <= set(map(repr, kept.collect()))
        kept = after
    assert kept.count() > 50
    assert kept.where(F.col("text").contains(PASSAGE.upper())).count() <= 1
    placed = corpus_pipeline.run(spark, root)
    assert sorted(r[0] or 0 for r in placed.where("piece = 0").select("doc_id").collect()) == sorted(r[0] or 0 for r in kept.select("doc_id").collect())


def test_no_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    assert corpus_pipeline.run(spark, folder_with(spark, sf0001, docs, tmp_path)).count() == 0
