"""Movie ratings: ingestion, catalog lookups, summaries and the ALS recommender.

Rating lines are ``user::movie::rating::timestamp`` with an optional title
field; catalog lines are ``movie::title::genres``.  Invalid lines go to a
quarantine and are never counted.  The person's own ratings (user 0) are
added to the main ratings as a bag before the recommender is trained.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_work_dir
from tessera.operators import recommend as R
from tessera.operators.classify import with_test_flag
from tessera.operators.counting import top_k
from tessera.operators.merge import latest_ratings
from tessera.operators.metrics import rmse_with_drops
from tessera.operators.similarity import similar_items
from tessera.operators.sketches import approx_distinct
from tessera.plans.sqlparts import catalog_fields, is_decimal, is_int32, is_int64, java_split, rating_fields
from tessera.sources.lines import read_table
from tessera.sources.parsers import line_validity, parse_catalog_lines, parse_rating_lines

RATING_TABLE = "rating_lines"
OWN_TABLE = "own_rating_lines"
CATALOG_TABLE = "movie_lines"
FIRST_ROWS = 20
TOP_RECOMMENDATIONS = 10
# Penalties tried by the search, and the share and seed of the training ratings it fits them on.
PENALTIES = [0.01, 0.03, 0.1, 0.3]
FITTING_WEIGHT = 0.8
VALIDATION_SEED = 12
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

_RATINGS = rating_fields(RATING_TABLE)
_OWN = rating_fields(OWN_TABLE)
_CATALOG = catalog_fields()
_PAIR_SPLIT_SQL = (
    f"((('0x' || substr(md5('{R.SPLIT_SEED}:' || user_id::VARCHAR || ':' || movie_id::VARCHAR), 1, 8))::BIGINT"
    f" / 4294967296.0) >= {R.TRAIN_WEIGHT})"
)


def main_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid main rating lines (repeats kept)."""
    return parse_rating_lines(read_table(spark, tables_dir, RATING_TABLE)).valid


def own_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid own rating lines."""
    return parse_rating_lines(read_table(spark, tables_dir, OWN_TABLE)).valid


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``movie_id, title, genres`` row per catalog movie."""
    return parse_catalog_lines(read_table(spark, tables_dir, CATALOG_TABLE)).valid


INGEST_RATING_LINES_SQL = f"SELECT * FROM {_RATINGS}"
INGEST_OWN_RATING_LINES_SQL = f"SELECT * FROM {_OWN}"
INGEST_MOVIE_CATALOG_SQL = f"SELECT * FROM {_CATALOG}"


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of every valid main rating line."""
    return main_ratings(spark, tables_dir)


def ingest_own_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of every valid own rating line; a rating of 0 is a real rating."""
    return own_ratings(spark, tables_dir)


def ingest_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie id, exact title and genre list of each valid catalog line."""
    return catalog(spark, tables_dir)


RATING_CATALOG_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM {_RATINGS}))::BIGINT AS n_ratings,
       (SELECT count(DISTINCT user_id) FROM {_RATINGS})::BIGINT AS n_users,
       (SELECT count(*) FROM (SELECT {java_split('line', '::')} AS f FROM {CATALOG_TABLE})
        WHERE len(f) >= 2 AND {is_int32('f[1]')})::BIGINT AS n_movies
"""


def rating_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ratings, distinct raters and valid catalog lines, as one row.

    Three single-row aggregates are stacked as ``(name, value)`` rows and
    folded into one row by a final aggregate, so the whole summary is one
    lazy plan (no cross join, nothing assembled on the driver).
    """
    ratings = main_ratings(spark, tables_dir)
    n_ratings = ratings.distinct().agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_ratings").alias("k"), "v")
    n_users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("n_users").alias("k"), "v")
    flags = line_validity(read_table(spark, tables_dir, CATALOG_TABLE), "catalog")
    n_movies = flags.agg(F.count_if("ok").alias("v")).select(F.lit("n_movies").alias("k"), "v")
    stacked = n_ratings.unionByName(n_users).unionByName(n_movies)
    return stacked.agg(*[
        F.max(F.when(F.col("k") == name, F.col("v"))).cast("bigint").alias(name)
        for name in ["n_ratings", "n_users", "n_movies"]
    ])


RATINGS_WITH_TITLES_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title FROM {_RATINGS} r LEFT JOIN {_CATALOG} c USING (movie_id)
"""


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with its catalog title, NULL when the movie is not in the catalog.

    The catalog holds one row per movie id, so the left join never adds rows.
    """
    titles = catalog(spark, tables_dir).select("movie_id", "title")
    return main_ratings(spark, tables_dir).join(titles, "movie_id", "left").select(*RATING_COLUMNS, "title")


RATINGS_WITH_PERSONAL_SQL = f"""
SELECT *, 'main' AS source FROM {_RATINGS} UNION ALL SELECT *, 'own' AS source FROM {_OWN}
"""


def ratings_with_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid main and own ratings as one bag, tagged with their ``source``."""
    main = main_ratings(spark, tables_dir).withColumn("source", F.lit("main"))
    own = own_ratings(spark, tables_dir).withColumn("source", F.lit("own"))
    return main.unionByName(own)


RATING_TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, ts, {_PAIR_SPLIT_SQL} AS is_test FROM ({RATINGS_WITH_PERSONAL_SQL})
"""


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined ratings with ``is_test`` from a hash of (user, movie), seed 11, 50/50."""
    return with_test_flag(ratings_with_personal(spark, tables_dir), ["user_id", "movie_id"],
                          seed=R.SPLIT_SEED, train_weight=R.TRAIN_WEIGHT)


def rating_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combined rating with its side of the split."""
    return split_ratings(spark, tables_dir).select(*RATING_COLUMNS, "is_test")


MOVIE_RATING_STATS_SQL = f"""
SELECT r.movie_id, c.title, r.n_ratings, r.n_users, r.mean_rating, r.first_ts, r.last_ts FROM (
  SELECT movie_id, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
         avg(rating::DOUBLE) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
  FROM {_RATINGS} GROUP BY movie_id) r LEFT JOIN {_CATALOG} c USING (movie_id)
"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters, mean rating and time range per rated movie, with its title.

    Aggregating before the lookup keeps the join at one row per movie.
    """
    per_movie = main_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    titles = catalog(spark, tables_dir).select("movie_id", "title")
    return per_movie.join(titles, "movie_id", "left").select(
        "movie_id", "title", "n_ratings", "n_users", "mean_rating", "first_ts", "last_ts"
    )


USER_RATING_COUNTS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_ratings, count(DISTINCT movie_id)::BIGINT AS n_movies,
       avg(rating::DOUBLE) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_RATINGS} GROUP BY user_id
"""


def user_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct movies, mean rating and time range per user."""
    return main_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, sum(r.n)::BIGINT AS n_ratings, count(*)::BIGINT AS n_movies, sum(r.s) / sum(r.n) AS mean_rating
FROM (SELECT movie_id, count(*) AS n, sum(rating::DOUBLE) AS s FROM {_RATINGS} GROUP BY movie_id) r
JOIN (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM {_CATALOG}) g USING (movie_id)
GROUP BY g.genre
"""


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, rated movies and mean rating per genre.

    Ratings are first reduced to one row per movie (count and sum), then
    joined to the movie's distinct genres, so the join carries one row per
    (movie, genre) instead of one per rating.
    """
    per_movie = main_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("s")
    )
    genres = catalog(spark, tables_dir).select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return per_movie.join(genres, "movie_id").groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


MOVIE_MEAN_RMSE_SQL = f"""
SELECT sqrt(avg(power(r.rating::DOUBLE - m.mean, 2))) AS rmse, count(*)::BIGINT AS n_scored
FROM {_RATINGS} r JOIN (SELECT movie_id, avg(rating::DOUBLE) AS mean FROM {_RATINGS} GROUP BY movie_id) m USING (movie_id)
"""


def movie_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean rating.

    Per movie, the squared error around the mean is ``sum(r^2) - sum(r)^2 / n``,
    so one aggregate per movie suffices and no rating row is joined back.
    """
    r = F.col("rating").cast("double")
    per_movie = main_ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2")
    )
    sse = F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / F.col("n"), F.lit(0.0))
    return per_movie.agg(
        F.sqrt(F.sum(sse) / F.sum("n")).alias("rmse"), F.sum("n").cast("bigint").alias("n_scored")
    )


RATINGS_FIRST_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating)::INTEGER AS row_no, user_id, movie_id, rating, ts
FROM {_RATINGS} ORDER BY ts, user_id, movie_id, rating LIMIT {FIRST_ROWS}
"""


def ratings_first_rows(spark: SparkSession, tables_dir: str, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` valid ratings by time, then user, movie and rating."""
    order = [F.col(c).asc() for c in ["ts", "user_id", "movie_id", "rating"]]
    ranked = top_k(main_ratings(spark, tables_dir), n, order, "row_no")
    return ranked.select("row_no", *RATING_COLUMNS)


REPEATED_RATING_LINES_SQL = f"""
SELECT user_id, movie_id, count(*)::BIGINT AS n_lines,
       count(DISTINCT (rating, ts))::BIGINT AS n_distinct, arg_max(rating, (ts, rating)) AS latest_rating
FROM {_RATINGS} GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def repeated_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie pairs on two or more valid lines: lines, distinct values, latest rating.

    Lines are counted per distinct ``(pair, ts, rating)``, then per
    ``(pair, ts)`` and per pair; every step is a hash aggregate over
    already reduced rows.
    """
    keys = ["user_id", "movie_id"]
    per_value = main_ratings(spark, tables_dir).groupBy(*keys, "ts", "rating").agg(F.count(F.lit(1)).alias("c"))
    per_ts = per_value.groupBy(*keys, "ts").agg(
        F.max("rating").alias("rating"), F.sum("c").alias("c"), F.count(F.lit(1)).alias("d")
    )
    return (
        per_ts.groupBy(*keys)
        .agg(
            F.sum("c").cast("bigint").alias("n_lines"),
            F.sum("d").cast("bigint").alias("n_distinct"),
            F.max_by("rating", "ts").alias("latest_rating"),
        )
        .where(F.col("n_lines") >= 2)
    )


RATINGS_UPSERT_LATEST_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*)::BIGINT AS n_seen
FROM {_RATINGS} GROUP BY user_id, movie_id
"""


def ratings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest rating per (user, movie) over all valid lines, with ``n_seen``."""
    return latest_ratings(main_ratings(spark, tables_dir))


APPROX_DISTINCT_RATERS_SQL = f"""
SELECT count(DISTINCT user_id)::BIGINT AS users_est, count(DISTINCT movie_id)::BIGINT AS movies_est FROM {_RATINGS}
"""


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and movies (2% relative standard error)."""
    return main_ratings(spark, tables_dir).agg(
        approx_distinct(F.col("user_id")).alias("users_est"),
        approx_distinct(F.col("movie_id")).alias("movies_est"),
    )


def _validity_sql(table: str, valid: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*)::BIGINT AS n_lines,
        count(*) FILTER (WHERE ok)::BIGINT AS n_valid, count(*) FILTER (WHERE NOT ok)::BIGINT AS n_invalid,
        count(DISTINCT line) FILTER (WHERE NOT ok)::BIGINT AS n_distinct_invalid
      FROM (SELECT line, {valid} AS ok FROM (SELECT line, {java_split('line', '::')} AS f,
            {java_split('line', ';')} AS g, {java_split('line', ' ')} AS t FROM {table}))"""


_RATING_OK = (f"(len(f) >= 4 AND {is_int32('f[1]')} AND {is_int32('f[2]')} AND {is_decimal('f[3]')}"
              f" AND {is_int64('f[4]')})")
LINE_VALIDATION_SUMMARY_SQL = " UNION ALL ".join([
    _validity_sql("rating_lines", _RATING_OK),
    _validity_sql("own_rating_lines", _RATING_OK),
    _validity_sql("movie_lines", f"(len(f) >= 2 AND {is_int32('f[1]')})"),
    _validity_sql("number_lines", f"coalesce(len(t) > 0 AND list_bool_and(list_transform(t, lambda x: {is_int32('x')})), false)"),
    _validity_sql("record_lines", f"(len(g) >= 3 AND {is_int32('g[3]')})"),
])

# Line-oriented inputs and the parsing rule each one follows.
LINE_TABLES = [
    ("rating_lines", "rating"),
    ("own_rating_lines", "rating"),
    ("movie_lines", "catalog"),
    ("number_lines", "number"),
    ("record_lines", "record"),
]


def line_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid and invalid lines and distinct invalid texts of every line input.

    Lines are grouped once per input, all valid ones together and the
    others by their text, so the shuffle carries invalid lines only.
    """
    parts = []
    for name, kind in LINE_TABLES:
        flags = line_validity(read_table(spark, tables_dir, name), kind)
        texts = flags.groupBy("ok", F.when(~F.col("ok"), F.col("line")).alias("bad")).agg(F.count(F.lit(1)).alias("n"))
        valid = F.when(F.col("ok"), F.col("n")).otherwise(0)
        parts.append(texts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.sum(valid), F.lit(0)).alias("n_valid"),
            F.coalesce(F.sum(F.col("n") - valid), F.lit(0)).alias("n_invalid"),
            F.count("bad").alias("n_distinct_invalid"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def train_model(spark: SparkSession, tables_dir: str):
    """Fit ALS on the training half; returns ``(model, split)``.

    ALS caches its own rating blocks and checkpoints its factors in the
    session's checkpoint folder, so the split itself is not cached.
    """
    split = split_ratings(spark, tables_dir)
    model = R.fit_als(split.where(~F.col("is_test")))
    return model, split


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-10 factors of every user and movie seen in training."""
    model, split = train_model(spark, tables_dir)
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(movies)


def als_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test rating with its predicted rating, NaN for an unseen user or movie."""
    model, split = train_model(spark, tables_dir)
    test = split.where(F.col("is_test")).select("user_id", "movie_id", "rating")
    return R.predict(model, test).select("user_id", "movie_id", "rating", "prediction")


def movie_recommender_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of the recommender, with scored and dropped (cold-start) test rows."""
    model, split = train_model(spark, tables_dir)
    test = split.where(F.col("is_test")).select("user_id", "movie_id", "rating")
    row = rmse_with_drops(R.predict(model, test)).first()
    return spark.createDataFrame([tuple(row)], "rmse double, n_scored bigint, n_dropped bigint")


def personal_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie the person rated: title, own rating and the model's prediction."""
    model, split = train_model(spark, tables_dir)
    own = own_ratings(spark, tables_dir).select("user_id", "movie_id", "rating")
    pred = R.predict(model, own).where(~F.isnan("prediction"))
    titles = catalog(spark, tables_dir).select("movie_id", "title")
    return pred.join(titles, "movie_id", "left").select("movie_id", "title", "rating", "prediction")


def top_movie_recommendations(spark: SparkSession, tables_dir: str, k: int = TOP_RECOMMENDATIONS) -> DataFrame:
    """Each user's ``k`` best-predicted catalog movies they have not rated."""
    model, split = train_model(spark, tables_dir)
    rated = split.select("user_id", "movie_id")
    cat = catalog(spark, tables_dir).select("movie_id", "title")
    recs = R.recommend_unrated(model, rated, cat, k)
    return recs.join(cat, "movie_id", "left").select("user_id", "movie_id", "title", "prediction", "rec_rank")


def recommender_penalty_search(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Choose the recommender's penalty on validation ratings and report the chosen model's hold-out error.

    Part of the training half is set aside for validation; test ratings
    play no part in the choice.  The best penalty (on a tie the greater) is
    fitted again on the whole training half and that model is saved at
    ``model_path``, or below the session's checkpoint folder.
    """
    split = split_ratings(spark, tables_dir)
    train, test = split.where(~F.col("is_test")).drop("is_test"), split.where(F.col("is_test"))
    parts = with_test_flag(train, ["user_id", "movie_id"], VALIDATION_SEED, FITTING_WEIGHT).persist()
    rows = []
    for penalty in PENALTIES:
        model = R.fit_als(parts.where(~F.col("is_test")), reg=penalty)
        row = rmse_with_drops(R.predict(model, parts.where(F.col("is_test")))).first()
        rows.append((penalty, row["rmse"], row["n_scored"]))
    parts.unpersist()
    best = min(rows, key=lambda r: (math.inf if r[1] is None else r[1], -r[0]))[0]
    model = R.fit_als(train, reg=best)
    model.save(model_path or fresh_work_dir(spark, "recommender-model"))
    error = rmse_with_drops(R.predict(model, test)).first()["rmse"]
    return spark.createDataFrame(
        [(*r, r[0] == best, error if r[0] == best else None) for r in rows],
        "penalty double, validation_rmse double, n_scored bigint, is_best boolean, test_rmse double")


SIMILAR_MOVIES_SQL = f"""
WITH r AS (SELECT user_id, movie_id, arg_max(rating, struct_pack(ts, rating))::DOUBLE AS rating FROM {_RATINGS} GROUP BY 1, 2),
n AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY 1),
p AS (SELECT a.movie_id, b.movie_id AS other, sum(a.rating * b.rating) AS dot, count(*)::BIGINT AS n_common
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.movie_id, other AS similar_movie_id, dot / (x.norm * y.norm) AS similarity, n_common
FROM p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = other WHERE x.norm > 0 AND y.norm > 0
QUALIFY row_number() OVER (PARTITION BY p.movie_id ORDER BY round(dot / (x.norm * y.norm), 12) DESC, other) <= 10
"""


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each movie the ten whose ratings by the same users are most alike."""
    return similar_items(latest_ratings(main_ratings(spark, tables_dir)))
