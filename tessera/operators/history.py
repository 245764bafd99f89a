"""Histories of values that hold until the next one is seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.merge import merge_batch_into_table, read_merged_table


def greatest_per_time(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The greatest ``value`` of each ``key`` and time; parts reduced so can be reduced again together."""
    return rows.groupBy(key, at).agg(F.max(value).alias(value))


def spells(values: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``key``, ``valid_from``, ``valid_to`` and ``value``: runs of one value in order of time.

    ``values`` has each ``key`` and time once.  A spell ends where the next one
    of its key begins; the last has no end.
    """
    order = Window.partitionBy(key).orderBy(at)
    changes = values.withColumn("_before", F.lag(value).over(order)).where(~F.col("_before").eqNullSafe(F.col(value)))
    after = Window.partitionBy(key).orderBy("valid_from")
    return changes.select(key, F.col(at).alias("valid_from"), value).select(
        key, "valid_from", F.lead("valid_from").over(after).alias("valid_to"), value)


class ValueHistory:
    """A stored history that batches can be merged into in any order.

    What is stored is the value seen at each time, not the spells: a late row can
    split a spell, and where it ends depends on times at which the value stayed the same.
    """

    def __init__(self, path: str, key: str, at: str, value: str):
        self.path, self.columns = path, (key, at, value)

    def _reduced(self, rows: DataFrame) -> DataFrame:
        return greatest_per_time(rows, *self.columns)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Add the batch's rows; a batch merged before is skipped.  Returns whether it was new."""
        return merge_batch_into_table(batch.select(*self.columns), self.path, batch_id, self._reduced)

    def read(self, spark: SparkSession) -> DataFrame:
        """The history of all batches merged so far, as ``spells``."""
        return spells(read_merged_table(spark, self.path, self._reduced), *self.columns)
