"""Scores by rank over tables of any size, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values are ranked in about this many ranges, each sorted on its own.
RANGES = 1000


def score_limits(rows: DataFrame, value: str, scores: int) -> list[float]:
    """The smallest value of each score above 1 that some row gets, ascending by score.

    A row's score is ``1 + floor(scores * w / n)`` where ``w`` of the ``n`` rows have a smaller ``value`` (a
    number, never NULL or NaN).  Each range of values is sorted by a task of its own; only the row counts of the
    ranges are added up in one place.  A score that no row gets has the limit of the next higher one, or infinity.
    """
    counts = rows.groupBy(F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = sorted(set(counts.approxQuantile("value", steps, 1 / (2 * RANGES))))
    if not cuts:
        return [float("inf")] * (scores - 1)
    ranged = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="value", outputCol="range").transform(counts)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("range").agg(F.sum("n").alias("size"))
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("start") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    ranked = ranged.join(F.broadcast(starts), "range").select("value", smaller.alias("smaller"))
    total = rows.count()
    score = F.floor(F.lit(scores) * F.col("smaller") / F.lit(total)) + 1
    firsts = {r["score"]: r["first"] for r in ranked.groupBy(score.alias("score")).agg(F.min("value").alias("first")).collect()}
    return [min((v for s, v in firsts.items() if s >= wanted), default=float("inf")) for wanted in range(2, scores + 1)]


def score_of(value: Column, limits: list[float]) -> Column:
    """The score of a value, from 1, by the limits that ``score_limits`` returns."""
    return sum(((value >= F.lit(limit)).cast("int") for limit in limits), F.lit(1))
