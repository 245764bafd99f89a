"""Fixity audit of web archives: find damaged records by comparing Merkle trees of two replicas.

Leaves are digests of records; each inner node digests the ordered nodes of one
range of offsets in an archive file.  Equal roots prove equal archives.  Where
they differ, only the children of differing nodes are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Bytes of the smallest offset range, and how many ranges make one of the next level.
RANGE_BYTES, FANOUT = 1 << 18, 16
#: Levels below the root; the root takes all ranges of the highest level.
LEVELS = 4


def warc_record(url: Column, body: Column) -> Column:
    """A WARC response record: header lines, an empty line, the body and two line ends."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``node`` (the record's offset) and ``digest`` of each record; a null record counts as empty.

    Several records at one place, as in a table with repeated rows, are digested together.
    """
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    own = records.where("archive is not null and offset is not null").select("archive", F.col("offset").alias("node"), digest.alias("digest"))
    several = F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ","), 256)
    return own.groupBy("archive", "node").agg(F.when(F.count(F.lit(1)) == 1, F.min("digest")).otherwise(several).alias("digest"))


def _parent(node: Column, level: int) -> Column:
    """The node of ``level`` (1: smallest ranges) above a node of the level below."""
    return F.lit(0).cast("long") if level > LEVELS else F.floor(node / (RANGE_BYTES if level == 1 else FANOUT))


def merkle_levels(records: DataFrame, name: str) -> list[DataFrame]:
    """Nodes (``archive``, ``node``, ``digest``) of all levels, from the records up to the roots."""
    levels = [stored(record_digests(records), f"{name}-records")]
    for level in range(1, LEVELS + 2):
        children = F.sort_array(F.collect_list(F.struct(F.col("node"), F.col("digest"))))
        digest = F.sha2(F.array_join(F.transform(children, lambda x: F.concat_ws(":", x["node"], x["digest"])), ","), 256)
        above = levels[-1].groupBy("archive", _parent(F.col("node"), level).alias("_parent")).agg(digest.alias("digest"))
        levels.append(stored(above.withColumnRenamed("_parent", "node"), f"{name}-ranges"))
    return levels


def damaged_records(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``status`` of the records in which two replicas differ.

    Both tables have ``archive``, ``offset`` and ``record``.  The status is
    ``changed``, ``missing`` (not in the replica) or ``extra`` (only there).  Rows
    without an archive or offset are left out; other columns are ignored.
    """
    own, other = merkle_levels(primary, "primary"), merkle_levels(replica, "replica")
    differing = None
    for level in range(LEVELS + 1, -1, -1):
        left, right = own[level], other[level].withColumnRenamed("digest", "_digest")
        if differing is not None:
            above = [F.col("archive"), _parent(F.col("node"), level + 1).alias("_parent")]
            left, right = (
                side.withColumn("_parent", above[1]).join(differing, ["archive", "_parent"], "left_semi").drop("_parent")
                for side in (left, right)
            )
        both = left.join(right, ["archive", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("_digest")))
        differing = stored(both, "differing") if level == 0 else stored(both.select("archive", F.col("node").alias("_parent")), "differing")
    status = F.when(F.col("_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("node").alias("offset"), status.alias("status"))
