"""Sequences of items that many customers buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def frequent_sequences(events: DataFrame, min_support: float) -> DataFrame:
    """``sequence``, ``n_customers`` and ``support`` of every sequence of two or more items with the least support.

    ``events`` has ``customer``, ``item`` and ``at``.  A customer follows a
    sequence if each item comes at a later time than the one before it.

    Sequences grow by one item at a time.  For each customer only the
    earliest end of each sequence is kept, as anything that can follow a later
    end can follow that one too.  A sequence can't have more support than its
    beginning, so only frequent ones go on.
    """
    checkpoint_root(events.sparkSession)
    events = events.select("customer", "item", "at").distinct()
    customers = events.select("customer").distinct().count()

    def frequent(ends: DataFrame) -> DataFrame:
        uses = ends.groupBy("sequence").agg(F.count(F.lit(1)).alias("n_customers"))
        return uses.withColumn("support", F.col("n_customers") / F.lit(customers)).where(F.col("support") >= min_support)

    ends = events.groupBy("customer", F.array("item").alias("sequence")).agg(F.min("at").alias("end"))
    found = [frequent(ends).checkpoint()]
    steps = events.join(found[0].select(F.col("sequence")[0].alias("item")), "item", "left_semi").checkpoint()
    while not found[-1].isEmpty():
        kept = ends.join(found[-1].select("sequence"), "sequence", "left_semi")
        ends = kept.join(steps, "customer").where("at > end").groupBy(
            "customer", F.concat("sequence", F.array("item")).alias("sequence")).agg(F.min("at").alias("end")).checkpoint()
        found.append(frequent(ends).checkpoint())
    return reduce(DataFrame.unionByName, found[1:] or [found[0].where("false")])
