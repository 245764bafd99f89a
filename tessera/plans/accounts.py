"""The accounts of the post feed: who is linked with whom by mentions, and how many post in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import core_numbers, distinct_links, triangle_counts
from tessera.operators.sketches import daily_sketches, distinct_in_periods
from tessera.session import fresh_work_dir
from tessera.sources.lines import read_table
from tessera.sources.posts import posted_day

# Lengths in days of the periods that end on each day.
PERIOD_DAYS = [1, 7, 28]

_LINKS_SQL = """
WITH p AS (SELECT DISTINCT actor.preferredUsername AS a, unnest(entities.mentions) AS b FROM posts),
l AS (SELECT DISTINCT least(a, b) AS a, greatest(a, b) AS b FROM p WHERE a <> b),
e AS (SELECT a, b FROM l UNION ALL SELECT b, a FROM l)
"""


def mention_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts of which one mentions the other; redelivered posts and repeats add nothing."""
    posts = read_table(spark, tables_dir, "posts")
    named = posts.select(F.col("actor.preferredUsername").alias("a"), F.explode("entities.mentions").alias("b"))
    return distinct_links(named, "a", "b")


def mention_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep in the core of the mention graph each account sits."""
    return core_numbers(mention_links(spark, tables_dir)).withColumnRenamed("node", "account")


MENTION_TRIANGLES_SQL = _LINKS_SQL + """,
d AS (SELECT a AS account, count(*)::BIGINT AS n FROM e GROUP BY 1),
t AS (SELECT x.a AS account, count(*)::BIGINT AS n
      FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN l ON l.a = x.b AND l.b = y.b GROUP BY 1)
SELECT account, d.n AS n_neighbours, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0 END AS clustering
FROM d LEFT JOIN t USING (account)
"""


def mention_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles around each account, and the share of its neighbours' pairs that are linked with each other."""
    n = F.col("n_neighbours")
    share = F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).otherwise(0.0)
    return triangle_counts(mention_links(spark, tables_dir)).withColumn("clustering", share).withColumnRenamed("node", "account")


def every_period(days: DataFrame, lengths: list[int] = PERIOD_DAYS) -> DataFrame:
    """``last_day`` and ``n_days`` of the periods of the given lengths that end on each day from the first to the last of ``days``."""
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    return span.select(F.explode(F.sequence("first", "last")).alias("last_day")).select(
        "last_day", F.explode(F.array(*map(F.lit, lengths))).alias("n_days"))


def authors_in_any_period(spark: SparkSession, tables_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Estimated number of distinct authors in each period, from one stored sketch per day.

    ``periods`` has ``last_day`` and ``n_days``; by default, the 1, 7 and 28 days that end on each day.
    """
    posts = read_table(spark, tables_dir, "posts").select(posted_day().alias("day"), F.col("actor.id").alias("author"))
    path = fresh_work_dir(spark, "daily-authors")
    daily_sketches(posts, "day", "author").write.parquet(path)
    sketches = spark.read.parquet(path)
    return distinct_in_periods(sketches, every_period(sketches) if periods is None else periods).withColumnRenamed(
        "distinct_est", "authors_est")
