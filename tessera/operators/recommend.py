"""Collaborative filtering with alternating least squares."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Recommender settings (rank, iterations, penalty, seeds, split weight); a fixed seed makes fits repeatable.
RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
ALS_SEED = 11
ALS_BLOCKS = 10
SPLIT_SEED = 11
TRAIN_WEIGHT = 0.5
# Sizes of the blocks that recommendations are scored in, and the users of one matrix product.
USERS_PER_BLOCK = 16384
MOVIES_PER_BLOCK = 8192
USERS_AT_ONCE = 1024


def fit_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
            seed: int = ALS_SEED, num_blocks: int = ALS_BLOCKS) -> ALSModel:
    """Explicit-feedback ALS on ``user_id, movie_id, rating``.

    Predictions are unclamped dot products; ``NaN`` for a user or movie
    that has no factors.  User and movie factors are split into
    ``num_blocks`` blocks each, which sets how many tasks share each
    half-iteration.  Starting factors are drawn per block, so the number is
    fixed: a model does not change with the cluster.  Factors are not negative.
    """
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_id",
              itemCol="movie_id", ratingCol="rating", coldStartStrategy="nan",
              implicitPrefs=False, nonnegative=True, numUserBlocks=num_blocks, numItemBlocks=num_blocks)
    return als.fit(train.select("user_id", "movie_id", "rating"))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (float; NaN when the user or movie is unknown)."""
    return model.transform(pairs)


def recommend_unrated(model: ALSModel, rated: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best catalog movies among those they have not rated.

    ``rated`` holds every ``(user_id, movie_id)`` a user has rated and
    ``catalog`` the ``movie_id`` values of the catalog.  Ties are broken by
    the smaller movie id.

    Users and catalog movies are cut into blocks of bounded size.  Each
    pair of blocks is one matrix product, which leaves ``k`` movies a user;
    the blocks' winners are then ranked together.  Predictions that do not
    make a block's ``k`` are never stored.
    """
    movies = model.itemFactors.select(F.col("id").alias("movie_id"), "features").join(
        catalog.select("movie_id").distinct(), "movie_id", "left_semi")
    users = model.userFactors.select(F.col("id").alias("user_id"), "features")
    movie_blocks = math.ceil(movies.count() / MOVIES_PER_BLOCK) or 1
    user_blocks = math.ceil(users.count() / USERS_PER_BLOCK) or 1
    movie_block = F.pmod(F.xxhash64("movie_id"), F.lit(movie_blocks)).cast("int").alias("movie_block")
    known = rated.join(movies, "movie_id", "left_semi").groupBy("user_id", movie_block).agg(
        F.collect_set("movie_id").alias("rated"))
    left = users.select(
        "*", F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int").alias("user_block"),
        F.explode(F.sequence(F.lit(0), F.lit(movie_blocks - 1))).alias("movie_block"),
    ).join(known, ["user_id", "movie_block"], "left")
    right = movies.select(
        "*", movie_block, F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("user_block"))
    best = left.groupBy("user_block", "movie_block").cogroup(right.groupBy("user_block", "movie_block")).applyInPandas(
        lambda some_users, some_movies: _best_of_block(some_users, some_movies, k),
        "user_id int, movie_id int, prediction float")
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    return best.withColumn("rec_rank", F.row_number().over(order)).where(F.col("rec_rank") <= k)


def _best_of_block(users: pd.DataFrame, movies: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best unrated movies of one block for each user of one block."""
    found = [pd.DataFrame({"user_id": [], "movie_id": [], "prediction": []})]
    if len(movies):
        movies = movies.sort_values("movie_id")
        ids, factors = movies["movie_id"].to_numpy(), np.stack(movies["features"]).astype("float64")
        for start in range(0, len(users), USERS_AT_ONCE):
            some = users.iloc[start:start + USERS_AT_ONCE]
            scores = (np.stack(some["features"]).astype("float64") @ factors.T).astype("float32")
            for row, seen in enumerate(some["rated"]):
                if seen is not None:
                    scores[row, np.searchsorted(ids, seen)] = -np.inf
            last = min(k, len(ids)) - 1
            least = -np.partition(-scores, last, axis=1)[:, last:last + 1]
            row, column = np.nonzero((scores >= least) & (scores > -np.inf))
            order = np.lexsort((column, -scores[row, column], row))
            row, column = row[order], column[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[kept], column[kept]
            found.append(pd.DataFrame({"user_id": some["user_id"].to_numpy()[row], "movie_id": ids[column],
                                       "prediction": scores[row, column]}))
    return pd.concat(found[1:] or found)
