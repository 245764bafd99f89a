"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``class_id``, the least node of its component, for every node in a link.

    ``links`` has the columns ``a`` and ``b``.  In each round every node joins its
    least neighbour and links within joined nodes vanish, until none is left.
    Only least neighbours are gathered per node, never lists, so a node may
    have any number of links.
    """
    links, classes = links.select("a", "b").where("a <> b"), None
    while True:
        ends = links.union(links.select("b", "a")).toDF("node", "to")
        joined = stored(
            ends.groupBy("node").agg(F.min("to").alias("to")).select("node", F.least("node", "to").alias("parent")), "parents"
        )
        up = joined.select(F.col("node").alias("class_id"), F.col("parent").alias("_up"))
        classes = joined.toDF("node", "class_id") if classes is None else (
            classes.join(up, "class_id", "left").select("node", F.coalesce("_up", "class_id").alias("class_id"))
        )
        links = stored(
            links.join(joined.toDF("a", "_a"), "a").join(joined.toDF("b", "_b"), "b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).where("a <> b").distinct(),
            "links",
        )
        if links.isEmpty():
            return stored(classes, "classes")
