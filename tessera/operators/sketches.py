"""Approximate aggregates with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error asked of the HyperLogLog++ distinct counters.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the number of distinct values."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``p`` and an observed value whose rank is within ``N / accuracy`` of ``p * N``.

    The Greenwald-Khanna summaries are built per task and merged, so no
    full sort takes place.
    """
    q = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    return q.select(
        F.posexplode("_q").alias("_i", "_v")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col("_v").alias(f"{col}_q"),
    )


# Daily sketches have 2 ** 12 registers, for a relative error of about 2%, and take up to a few KB each.
SKETCH_BITS = 12


def daily_sketches(rows: DataFrame, day: str, value: str) -> DataFrame:
    """One mergeable ``sketch`` of the distinct non-null values of each ``day``."""
    return rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(
        F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"))


def distinct_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``distinct_est`` for each of the ``periods`` (``last_day``, ``n_days``), from daily sketches alone.

    A value that occurs on several days of a period counts once; a period without any gives 0.
    """
    periods = periods.select("last_day", "n_days").distinct()
    days = periods.select("*", F.explode(F.sequence(F.date_sub("last_day", F.col("n_days") - 1), "last_day")).alias("day"))
    merged = days.join(sketches, "day").groupBy("last_day", "n_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("_est"))
    return periods.join(merged, ["last_day", "n_days"], "left").select(
        "last_day", "n_days", F.coalesce("_est", F.lit(0)).cast("bigint").alias("distinct_est"))
