"""Undirected graphs given as ``links``: each pair of nodes ``a < b`` once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, stored


def distinct_links(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """The links between the nodes of ``pairs``, whatever their direction and number; null and equal nodes link nothing."""
    return pairs.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def neighbours(links: DataFrame) -> DataFrame:
    """Both directions of every link as ``node`` and ``other``."""
    return links.toDF("node", "other").unionByName(links.toDF("other", "node"))


def core_numbers(links: DataFrame) -> DataFrame:
    """``node``, ``n_neighbours`` and ``core_number`` of every node with a link.

    A node's core number is the greatest ``k`` such that ``k`` of its neighbours have
    a core number of ``k`` or more.  Starting from the numbers of neighbours, that
    rule is applied to all nodes at once until no number falls.  Neighbours are
    counted by number before they meet, so a node may have any number of them.
    """
    ends = stored(neighbours(links), "link-ends")
    cores = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_neighbours"))
    cores = stored(cores.withColumn("core", F.col("n_neighbours")), "core-numbers")
    downwards = Window.partitionBy("node").orderBy(F.desc("_value"))
    while True:
        # A neighbour's number counts up to the node's own, which it can only lower.
        met = ends.join(cores.select(F.col("node").alias("other"), F.col("core").alias("_other")), "other").join(cores, "node")
        values = met.groupBy("node", "n_neighbours", "core", F.least("_other", "core").alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        ranked = values.withColumn("_least", F.least("_value", F.sum("_n").over(downwards)))
        lowered = ranked.groupBy("node", "n_neighbours", F.col("core").alias("_before")).agg(F.max("_least").alias("core"))
        lowered = stored(lowered, "core-numbers")
        cores = lowered.drop("_before")
        if lowered.where("core < _before").isEmpty():
            return cores.select("node", "n_neighbours", F.col("core").cast("int").alias("core_number"))


def triangle_counts(links: DataFrame) -> DataFrame:
    """``node``, ``n_neighbours`` and ``n_triangles`` of every node with a link.

    Links point from the node with fewer neighbours to the one with more.  Then no
    node points to more than about the square root of twice the number of links, which bounds the pairs
    of targets looked at, also for nodes that nearly all others link to.
    """
    checkpoint_root(links.sparkSession)
    degrees = neighbours(links).groupBy("node").agg(F.count(F.lit(1)).alias("n_neighbours")).checkpoint()
    ranked = links.join(degrees.toDF("a", "_da"), "a").join(degrees.toDF("b", "_db"), "b")
    a, b = F.struct(F.col("_da").alias("n"), F.col("a").alias("node")), F.struct(F.col("_db").alias("n"), F.col("b").alias("node"))
    arrows = ranked.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).checkpoint()
    first, second = arrows.toDF("low", "mid"), arrows.toDF("low", "high")
    wedges = first.join(second, "low").where("mid < high")
    triangles = wedges.join(arrows.toDF("mid", "high"), ["mid", "high"])
    corners = triangles.select(F.explode(F.array("low.node", "mid.node", "high.node")).alias("node"))
    counts = corners.groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles"))
    return degrees.join(counts, "node", "left").select("node", "n_neighbours", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
