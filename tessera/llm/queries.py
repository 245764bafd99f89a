"""Queries that apply the training-data operators to whole tables with production settings.

Each takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination, encoding, filter_audit, infilling, language, line_dedup, near_duplicates, neighbours, packing, quality, toxicity,
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    coded = encoding.encode_and_decode(_documents(spark, sf_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json").decode())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those whose id's CRC leaves no 0 modulo 5."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tokens = encoding.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = language.identify(docs, language.fit(docs.where(~held_out), tokens))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels whose id's CRC does not leave 1 modulo 3."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "passages",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality.judge(_documents(spark, sf_dir))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.duplicate_classes(_documents(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numbers of the lines that every document loses because an earlier line says the same."""
    docs = _documents(spark, sf_dir)
    found = docs.select("doc_id", F.size(F.split("text", "\n")).alias("n_lines")).join(
        line_dedup.removed_lines(docs), "doc_id", "left")
    return found.select("doc_id", "n_lines", F.coalesce("removed", F.expr("cast(array() as array<int>)")).alias("removed"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_audit.interactions(docs, filter_audit.failing_ids(docs), labels)


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    found = infilling.fill_in_middle(_documents(spark, sf_dir))
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of every document that lie in ten-word passages of benchmark items, and those items."""
    found = decontamination.find_items(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items",
    )
