"""From raw documents to packed training sequences: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import encoding, language, line_dedup, near_duplicates, packing, quality
from tessera.llm.queries import tokenizer_file
from tessera.llm.tables import all_columns, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines that are frequent on their host."""
    return quality.clean(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or under half sure.

    The languages are learned from the documents' own ``lang``; if none has one, all stay.
    """
    tokens = encoding.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    model = language.fit(docs, tokens)
    if not model.languages:
        return docs
    unclear = language.identify(docs, model).where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5))
    return docs.join(unclear.select("doc_id"), "doc_id", "left_anti").select(*all_columns(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents that have nothing else."""
    return line_dedup.without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("language", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
