"""Laws of the queries whose exact output is not fixed (models, samples, watermarks)."""

import math

from pyspark.sql import functions as F

from tessera.plans import movies, patients, posts, retail, streams


def test_recommendations_skip_rated_and_rank_by_prediction(spark, sf_mid):
    recs = movies.top_movie_recommendations(spark, sf_mid)
    rated = movies.ratings_with_personal(spark, sf_mid).select("user_id", "movie_id").distinct()
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    assert recs.where(F.col("title").isNull()).count() == 0
    rows = sorted((r["user_id"], r["rec_rank"], r["prediction"]) for r in recs.collect())
    assert rows
    for (u1, k1, p1), (u2, k2, p2) in zip(rows, rows[1:]):
        if u1 == u2:
            assert k2 == k1 + 1 and p2 <= p1
    assert max(k for _, k, _ in rows) <= 10


def test_als_predictions_cover_the_test_rows(spark, sf_mid):
    pred = movies.als_predictions(spark, sf_mid)
    split = movies.rating_train_test_split(spark, sf_mid)
    assert pred.count() == split.where("is_test").count()
    train = split.where(~F.col("is_test"))
    users = train.select("user_id").distinct()
    items = train.select("movie_id").distinct()
    known = pred.join(users, "user_id", "left_semi").join(items, "movie_id", "left_semi")
    assert known.where(F.isnan("prediction")).count() == 0
    assert pred.where(F.isnan("prediction")).count() == pred.count() - known.count()


def test_recommender_rmse_is_finite_and_counts_every_test_row(spark, sf_mid):
    r = movies.movie_recommender_rmse(spark, sf_mid).first()
    test = movies.rating_train_test_split(spark, sf_mid).where("is_test")
    assert r["n_scored"] + r["n_dropped"] == test.count()
    assert r["n_dropped"] > 0 and math.isfinite(r["rmse"])


def test_factorisation_generalises_on_the_ratings_when_penalised(spark, sf_mid):
    """With penalty 0.1 the same ALS operator beats the training mean on these ratings.

    The query's own penalty of 0.01 over-fits these sparse ratings (its
    training error is far below its hold-out error), which this test does
    not hide: it checks the operator, not the query's settings.
    """
    from tessera.operators import recommend as R
    from tessera.operators.metrics import rmse_with_drops

    split = movies.split_ratings(spark, sf_mid)
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    got = rmse_with_drops(R.predict(R.fit_als(train, reg=0.1), test)).first()["rmse"]
    mean = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert got < base


def test_personal_scores_keep_the_own_rating(spark, sf_mid):
    scores = {r["movie_id"]: r for r in movies.personal_movie_scores(spark, sf_mid).collect()}
    own = {r["movie_id"]: r["rating"] for r in movies.own_ratings(spark, sf_mid).collect()}
    assert scores and set(scores) <= set(own)
    for m, r in scores.items():
        assert r["rating"] == own[m] and not math.isnan(r["prediction"])


def test_binned_roc_area_is_close_to_the_exact_area(spark, sf_mid):
    r = patients.binned_roc_area(spark, sf_mid).first()
    assert abs(r["auc_roc_binned"] - r["auc_roc_exact"]) < 0.01


def test_watermarked_hours_are_aligned_and_never_exceed_the_rows(spark, sf_small):
    out = streams.stream_hourly_post_counts_watermarked(spark, sf_small)
    rows = out.collect()
    assert rows
    for r in rows:
        assert r["window_start"].minute == 0 and r["window_start"].second == 0
    assert sum(r["n_rows"] for r in rows) <= posts._posts(spark, sf_small).count()


def test_sampled_itemsets_meet_the_sample_threshold(spark, sf_mid):
    sets = retail.sampled_frequent_itemsets(spark, sf_mid).collect()
    assert sets
    smallest = min(r["support"] for r in sets)
    assert smallest >= 0.02 - 1e-12
    for r in sets:
        assert r["items"] == sorted(r["items"])


def test_posts_by_author_always_returns_one_row(spark, sf_small):
    assert posts.posts_by_author(spark, sf_small, "no such author").collect()[0]["cnt"] == 0
    assert posts.posts_by_author(spark, sf_small).first()["cnt"] > 0
