"""Word frequency over the product text file and its derived reports.

Tokens follow a single-space rule: cut at
each U+0020, keep leading and inner empty pieces, drop trailing ones; an
empty line is one empty token and a line of spaces has none.  Case,
punctuation, tabs and Unicode are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_on_space
from tessera.operators.counting import token_counts, top_k
from tessera.plans.sqlparts import java_split
from tessera.sources.lines import read_table

TEXT_TABLE = "text_lines"
TOP_WORDS = 25

TEXT_TOKENS_SQL = f"SELECT line, {java_split('line', ' ')} AS tokens FROM {TEXT_TABLE}"

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({java_split('line', ' ')}) AS word FROM {TEXT_TABLE})
GROUP BY word
"""

TOP_TEXT_WORDS_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word ASC)::INTEGER AS word_rank
FROM ({WORD_FREQUENCY_SQL}) ORDER BY cnt DESC, word ASC LIMIT {TOP_WORDS}
"""

TEXT_TOKEN_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM {TEXT_TABLE})::BIGINT AS n_lines,
       coalesce(sum(cnt), 0)::BIGINT AS n_tokens,
       count(*)::BIGINT AS n_distinct,
       coalesce(sum(cnt) FILTER (WHERE word = ''), 0)::BIGINT AS n_empty_tokens
FROM ({WORD_FREQUENCY_SQL})
"""


def word_counts_of(lines: DataFrame) -> DataFrame:
    """``word, cnt`` over a ``line`` column."""
    return token_counts(lines, split_on_space(F.col("line")))


def text_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text line with its tokens; repeated lines give repeated rows."""
    lines = read_table(spark, tables_dir, TEXT_TABLE)
    return lines.select("line", split_on_space(F.col("line")).alias("tokens"))


def word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token of the text file, header included."""
    return word_counts_of(read_table(spark, tables_dir, TEXT_TABLE))


def top_text_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in code-point order."""
    counts = word_frequency(spark, tables_dir)
    return top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()], "word_rank")


def text_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, tokens, distinct tokens and empty tokens.

    Computed in one scan and one shuffle: every line contributes exactly
    one row with position 0 or a NULL token (for a line without tokens), so
    the line count is carried through the per-word aggregate.
    """
    lines = read_table(spark, tables_dir, TEXT_TABLE)
    exploded = lines.select(F.posexplode_outer(split_on_space(F.col("line"))).alias("pos", "word"))
    per_word = exploded.groupBy("word").agg(
        F.count("word").alias("cnt"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("starts"),
    )
    return per_word.agg(
        F.sum("starts").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count_if(F.col("word").isNotNull()).alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("word") == "", F.col("cnt"))), F.lit(0)).cast("bigint").alias(
            "n_empty_tokens"
        ),
    )
