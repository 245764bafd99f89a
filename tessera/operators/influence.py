"""Influence of the nodes of a weighted, directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

DAMPING = 0.85
# Stop when no value changes by more than this share of itself in a step; steps between two looks.
TOLERANCE = 1e-5
STEPS = 5


def influence(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """PageRank: ``node`` and ``influence``, which adds up to 1.

    ``nodes`` has each ``node`` once, ``edges`` each pair ``source, target``
    once, with a positive ``weight``.  A node passes ``DAMPING`` of its value
    on by weight; nodes without edges spread theirs over all.  That spread
    adds the same amount to every node, so it is left out of the steps and
    made good by scaling the sum to 1 at the end.
    """
    checkpoint_root(nodes.sparkSession)
    total = edges.groupBy("source").agg(F.sum("weight").alias("_total"))
    shares = edges.join(total, "source").select(
        "source", F.col("target").alias("node"), (DAMPING * F.col("weight") / F.col("_total")).alias("_share")
    ).checkpoint()
    ranks = nodes.select("node", F.lit(1.0).alias("value"), F.lit(0.0).alias("before")).checkpoint()
    change = 1.0
    while change > TOLERANCE:
        for _ in range(STEPS):
            given = shares.join(ranks.select(F.col("node").alias("source"), "value"), "source").groupBy("node").agg(
                F.sum(F.col("value") * F.col("_share")).alias("_given"))
            ranks = ranks.select("node", F.col("value").alias("before")).join(given, "node", "left").select(
                "node", (1 + F.coalesce("_given", F.lit(0.0))).alias("value"), "before")
        ranks = ranks.checkpoint()
        row = ranks.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("value")), F.sum("value")).first()
        change, whole = row[0] or 0.0, row[1]
    return ranks.select("node", (F.col("value") / F.lit(whole)).alias("influence"))
