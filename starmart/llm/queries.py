"""The corpus operators applied to whole tables: one function per query, taking ``(spark, data_root)``.

``data_root`` holds the Parquet data sets ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``,
``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, language, licenses, lm, packing, quality, rules, sharding, simhash, toxicity
from starmart.llm.text import id_remainder
from starmart.session import materialise
from starmart.sources.inputs import table_path


def _read(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_root, name))


def benchmark_contamination(spark: SparkSession, data_root: str) -> DataFrame:
    """Words of each document inside benchmark passages, and a digest of the items they come from."""
    report = decontaminate.contamination(_read(spark, data_root, "documents"), _read(spark, data_root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_root: str) -> DataFrame:
    """Licences named or quoted in each document, with the first and last place a licence is named."""
    return licenses.scan_licenses(_read(spark, data_root, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0))["at"].alias("first_word"),
        F.try_element_at("places", F.lit(-1))["at"].alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Plain quality counts of each document and whether the rules keep it."""
    return rules.quality_rules(_read(spark, data_root, "documents"))


def language_model_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Log10 probability of each document, learned from six sevenths of them."""
    return lm.score_documents(_read(spark, data_root, "documents"), id_remainder(F.col("doc_id"), 7) == 2)


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs, held_out = _read(spark, data_root, "documents"), id_remainder(F.col("doc_id"), 5) == 0
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _label(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return _read(spark, data_root, "labels").select("doc_id", F.col(name).cast("int").alias("label"))


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    docs, held_out = _read(spark, data_root, "documents"), id_remainder(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity_model(docs, _label(spark, data_root, "toxic").where(~held_out))
    predicted = (F.col("score") >= toxicity.MIN_PROBABILITY).cast("int")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labels."""
    docs, held_out = _read(spark, data_root, "documents"), id_remainder(F.col("doc_id"), 5) == 0
    model = quality.train_quality_model(docs, _label(spark, data_root, "quality").where(~held_out))
    predicted = (F.col("score") >= quality.MIN_PROBABILITY).cast("int")
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_near_copies(spark: SparkSession, data_root: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among the documents it is a near copy of."""
    found = simhash.near_copies(_read(spark, data_root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences, with a checksum of its token ids."""
    return place_documents(_read(spark, data_root, "documents"))


def place_documents(docs: DataFrame) -> DataFrame:
    """The packing of ``docs``: only places and checksums of the pieces are kept, not their token ids."""
    pieces = packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(materialise(pieces, "token_pieces"))


def sharded_documents(spark: SparkSession, data_root: str, shards: int = 24) -> DataFrame:
    """The shard of each document by its id, its place there, and its shard if there were one more.

    ``size`` is the text's length in bytes and eight for its record header.
    """
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id")
    placed = _read(spark, data_root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(doc_id, [1.0] * shards).alias("shard"),
        sharding.shard_of(doc_id, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    slotted = sharding.with_slots(placed, ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
