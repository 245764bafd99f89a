"""Token counts, keyed aggregates and deterministic top-k ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def token_counts(df: DataFrame, tokens: Column, word_col: str = "word") -> DataFrame:
    """One row per distinct token with ``cnt``, its number of occurrences.

    ``explode`` feeds a hash aggregate with map-side partial counts, so a
    very frequent token costs one partial row per task in the shuffle.
    """
    return df.select(F.explode(tokens).alias(word_col)).groupBy(word_col).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def count_and_sum(df: DataFrame, key: str, amount: str, out_amount: str) -> DataFrame:
    """Rows per key (``cnt``) and the 64-bit sum of ``amount`` per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col(amount).cast("bigint")).alias(out_amount),
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based consecutive rank.

    ``orderBy().limit()`` plans as a take-ordered (each task keeps its own
    top ``k``), so only ``k`` rows per task reach the final merge; the rank
    is then numbered over those ``k`` rows.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
