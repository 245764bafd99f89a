"""Merges of batches into keyed tables.

Two merge styles are provided:

* ``latest_ratings`` keeps the newest value per key together with the
  number of inputs seen.  The reduction is associative and commutative,
  so the final table does not depend on batch boundaries or order, and a
  stored table can be kept as reduced parts that are folded together when
  read.
* ``insert_if_absent`` appends only rows whose key is not stored yet,
  which makes re-delivering a batch a no-op by construction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists

RATING_KEYS = ["user_id", "movie_id"]
# One row per stored part: the compaction it follows, the batch it came from (NULL for a base) and its folder.
PARTS_SCHEMA = "version int, batch string, folder string"


def latest_ratings(batch: DataFrame, keys: Sequence[str] = RATING_KEYS) -> DataFrame:
    """Reduce rating rows to one per key: the newest rating and ``n_seen``.

    Newest means greatest ``ts``; at equal ``ts`` the greater rating wins.
    """
    return newest_ratings(batch.withColumn("n_seen", F.lit(1).cast("bigint")), keys)


def newest_ratings(df: DataFrame, keys: Sequence[str] = RATING_KEYS) -> DataFrame:
    """Newest ``(ts, rating)`` and summed ``n_seen`` per key, in two hash aggregates.

    First the greatest rating per ``(key, ts)``, then the value at the
    greatest ``ts`` per key; both buffers are fixed-width, so both steps
    are hash aggregates with map-side partial results (a key holding many
    rows is combined before the shuffle).
    """
    per_ts = df.groupBy(*keys, "ts").agg(F.max("rating").alias("rating"), F.sum("n_seen").alias("n_seen"))
    return per_ts.groupBy(*keys).agg(
        F.max_by("rating", "ts").alias("rating"),
        F.max("ts").alias("ts"),
        F.sum("n_seen").cast("bigint").alias("n_seen"),
    )


def merge_batch_into_table(batch: DataFrame, table_path: str, batch_id: str,
                           reduce: Callable[[DataFrame], DataFrame] = latest_ratings) -> bool:
    """Merge ``batch`` into the keyed table stored at ``table_path``, by default one of latest ratings.

    The batch is reduced to one row per key by ``reduce`` and written as a part of its
    own, so a merge costs the size of the batch, not of the table.  The part
    counts once its row is in the list of parts, which is written last: a
    merge that stopped early leaves the table as it was and can be run
    again.  A ``batch_id`` merged before is skipped; two batches with equal
    rows and different ids both count.  Returns whether the batch was new.
    """
    parts = _parts(batch.sparkSession, table_path)
    if not parts.where(F.col("batch") == F.lit(batch_id)).isEmpty():
        return False
    _add_part(reduce(batch), table_path, _version(parts), batch_id)
    return True


def read_merged_table(spark: SparkSession, table_path: str,
                      reduce: Callable[[DataFrame], DataFrame] = newest_ratings) -> DataFrame:
    """The current table: the latest base and the parts merged since, reduced together by ``reduce``."""
    parts = _parts(spark, table_path)
    current = parts.where(F.col("version") == _version(parts)).select("folder").collect()
    if not current:
        raise ValueError(f"no merged table at {table_path}")
    return reduce(spark.read.parquet(*[f"{table_path}/{p['folder']}" for p in current]))


def compact_table(spark: SparkSession, table_path: str,
                  reduce: Callable[[DataFrame], DataFrame] = newest_ratings) -> int:
    """Fold all current parts into one new base, so that later reads open fewer files.

    A stop before the end leaves the old parts in force.  Merges and
    compactions of one table are expected to run one at a time.  Returns the
    number of the compaction.
    """
    version = _version(_parts(spark, table_path)) + 1
    _add_part(read_merged_table(spark, table_path, reduce), table_path, version, None)
    return version


def _parts(spark: SparkSession, table_path: str) -> DataFrame:
    path = f"{table_path}/parts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PARTS_SCHEMA)
    return spark.read.schema(PARTS_SCHEMA).parquet(path)


def _version(parts: DataFrame) -> int:
    return parts.agg(F.max("version")).first()[0] or 0


def _add_part(rows: DataFrame, table_path: str, version: int, batch_id: str | None) -> None:
    folder = f"data/{uuid.uuid4().hex}"
    rows.write.parquet(f"{table_path}/{folder}")
    entry = rows.sparkSession.createDataFrame([(version, batch_id, folder)], PARTS_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_path}/parts")


def insert_if_absent(batch: DataFrame, store_path: str, key: str = "id") -> int:
    """Append the rows of ``batch`` whose ``key`` is not in the store yet.

    Redelivered rows are identical, so one row per key is kept from the
    batch.  Rows already stored are filtered out, so merging the same batch
    twice, or again after a failed run, changes nothing.  The store's keys
    are first cut down to those in the batch: the batch is the small side,
    which Spark can broadcast, so the store is not shuffled.  Returns the
    number of rows appended.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates([key])
    if path_exists(spark, store_path):
        stored = spark.read.schema(batch.schema).parquet(store_path).select(key)
        seen = stored.join(batch.select(key), key, "left_semi").distinct()
        new = new.join(seen, key, "left_anti")
    new = new.select(*batch.columns).persist()
    n = new.count()
    if n:
        new.write.mode("append").parquet(store_path)
    new.unpersist()
    return n
