"""First-in, first-out matching of outgoing to earlier incoming quantities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_in_first_out(moves: DataFrame, keys: Sequence[str], order: Sequence[str], incoming: str, outgoing: str,
                       name: str) -> DataFrame:
    """Match the ``outgoing`` units of each row with ``incoming`` units of rows before it.

    ``moves`` has one row per move within ``keys``, called ``name`` and sorted by
    ``order``; one of the two quantities is above 0, the other 0.  Returns
    ``keys``, ``taker``, ``giver`` and ``units``: one row for each pair, and one
    with a null ``giver`` for units that found nothing left.

    Units are numbered in the order in which they come in.  Each incoming row
    holds a run of numbers, and each outgoing row takes the next run, so the
    ends of all runs cut the numbers into pieces that have one giver and one
    taker.  No row is ever paired with all others of its key.
    """
    running = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = moves.withColumns({"_in": F.sum(incoming).over(running), "_out": F.sum(outgoing).over(running)})
    # What was taken so far stays below what had come in at every earlier taker.
    lack = F.least(F.lit(0), F.min(F.when(F.col(outgoing) > 0, F.col("_in") - F.col("_out"))).over(running))
    taken = sums.withColumn("_taken", F.col("_out") + F.coalesce(lack, F.lit(0)))
    taken = taken.withColumn("_before", F.coalesce(F.max("_taken").over(earlier), F.lit(0)))
    takers = taken.where(F.col(outgoing) > 0)
    ends = taken.where(F.col(incoming) > 0).select(
        *keys, F.col("_in").alias("_end"), F.col(name).alias("_giver"), F.lit(None).cast("string").alias("_taker"))
    ends = ends.unionByName(takers.where("_taken > _before").select(
        *keys, F.col("_taken").alias("_end"), F.lit(None).cast("string").alias("_giver"), F.col(name).alias("_taker")))
    pieces = ends.groupBy(*keys, "_end").agg(F.max("_giver").alias("_giver"), F.max("_taker").alias("_taker"))
    back = Window.partitionBy(*keys).orderBy(F.desc("_end"))
    matched = pieces.select(
        *keys,
        F.last("_taker", ignorenulls=True).over(back).alias("taker"),
        F.last("_giver", ignorenulls=True).over(back).alias("giver"),
        (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0))).alias("units"),
    ).where("taker IS NOT NULL")
    unmatched = takers.select(
        *keys, F.col(name).alias("taker"), F.lit(None).cast("string").alias("giver"),
        (F.col(outgoing) - (F.col("_taken") - F.col("_before"))).alias("units")).where("units > 0")
    return matched.unionByName(unmatched)
