"""Items that the same users rate alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

# Items are dealt into blocks of about this many ratings, and two blocks meet in a task.
BLOCK = 2_000_000
# Pairs of ratings that a task looks at together.
_AT_ONCE = 1 << 21


def _sums_by_pair(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """Sums over the users who rated both, for items of ``left`` and ``right``: both items, number of users, sum of products.

    Both sides are users, items and ratings; ``left`` is sorted by item, ``right`` by user.
    Each pair of items comes once, when all its users have been seen.
    """
    (users, items, ratings), (others, other_items, other_ratings) = left, right
    names, codes = np.unique(other_items, return_inverse=True)
    mine, item_codes = np.unique(items, return_inverse=True)
    first = np.searchsorted(others, users, "left")
    numbers = np.searchsorted(others, users, "right") - first
    ends = np.cumsum(numbers)
    open_pairs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    begin = 0
    while begin < len(users):
        before = ends[begin] - numbers[begin]
        end = max(begin + 1, int(np.searchsorted(ends, before + _AT_ONCE, "right")))
        rows = np.repeat(np.arange(begin, end), numbers[begin:end])
        at = first[rows] + np.arange(len(rows)) + before - (ends - numbers)[rows]
        keys = np.concatenate([open_pairs[0], item_codes[rows] * len(names) + codes[at]])
        common = np.concatenate([open_pairs[1], np.ones(len(rows), np.int64)])
        dots = np.concatenate([open_pairs[2], ratings[rows] * other_ratings[at]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        if len(starts):
            keys, common, dots = keys[starts], np.add.reduceat(common[order], starts), np.add.reduceat(dots[order], starts)
        # The item that the next rows may go on with stays open.
        going_on = item_codes[end] if end < len(users) else len(mine)
        whole = int(np.searchsorted(keys, going_on * len(names)))
        yield mine[keys[:whole] // len(names)], names[keys[:whole] % len(names)], common[:whole], dots[:whole]
        open_pairs = keys[whole:], common[whole:], dots[whole:]
        begin = end


def rated_together(ratings: DataFrame, least_common: int = 1, block: int = BLOCK) -> DataFrame:
    """``a``, ``b``, ``dot`` (sum of the products of their ratings) and ``n_common`` for items that ``least_common`` users rated both.

    ``ratings`` has one row per ``user_id, movie_id``; ``a < b``.  Items are
    dealt into blocks, and each two blocks meet in one group, which adds up its pairs
    by itself.  So what is shuffled are ratings, once for each block, and
    never the far more numerous pairs of ratings.
    """
    ratings = stored(ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")), "ratings")
    n_ratings, n_items = ratings.agg(F.count(F.lit(1)), F.count_distinct("movie_id")).first()
    blocks = max(1, min(n_ratings // block + 1, n_items))
    own = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    dealt = ratings.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))

    def add_up(group: pa.Table) -> pa.Table:
        user, item, rating, own, other = (group.column(c).to_numpy() for c in ("user_id", "movie_id", "rating", "_own", "_other"))
        sides = []
        for side, key in ((own <= other, item), (own >= other, user)):
            order = np.flatnonzero(side)[np.argsort(key[side], kind="stable")]
            sides.append((user[order], item[order], rating[order]))
        same, parts = own[0] == other[0], [(item[:0], item[:0], np.zeros(0), np.zeros(0, np.int64))]
        # A block without items has no pairs.
        for a, b, common, dots in _sums_by_pair(*sides) if all(len(side[0]) for side in sides) else ():
            kept = (common >= least_common) & ((a < b) | (not same))
            a, b = a[kept], b[kept]
            parts.append((np.minimum(a, b), np.maximum(a, b), dots[kept], common[kept]))
        return pa.table([np.concatenate(column) for column in zip(*parts)], ["a", "b", "dot", "n_common"])

    item_type = ratings.schema["movie_id"].dataType.simpleString()
    return dealt.groupBy(F.least("_own", "_other"), F.greatest("_own", "_other")).applyInArrow(
        add_up, f"a {item_type}, b {item_type}, dot double, n_common long")


def similar_items(ratings: DataFrame, k: int = 10, least_common: int = 10, block: int = BLOCK) -> DataFrame:
    """Each movie's ``k`` nearest others by the cosine of their ratings; ties go to the smaller id.

    Only movies that share ``least_common`` raters are compared, so rarely
    rated ones are left out before any pair is made.  Movies rated 0 throughout
    have no direction and are similar to none.
    """
    norms = ratings.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.pow(F.col("rating").cast("double"), 2))).alias("_norm"), F.count(F.lit(1)).alias("_raters"))
    norms = norms.where((F.col("_norm") > 0) & (F.col("_raters") >= least_common)).select("movie_id", "_norm")
    pairs = rated_together(ratings.join(norms, "movie_id", "left_semi"), least_common, block)
    pairs = pairs.join(norms.toDF("a", "_na"), "a").join(norms.toDF("b", "_nb"), "b").select(
        F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other")),
                          F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other")))).alias("_p"),
        (F.col("dot") / (F.col("_na") * F.col("_nb"))).alias("similarity"), "n_common")
    order = Window.partitionBy("movie_id").orderBy(F.round("similarity", 12).desc(), "similar_movie_id")
    return pairs.select(
        "_p.movie_id", F.col("_p.other").alias("similar_movie_id"), "similarity", "n_common"
    ).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")
