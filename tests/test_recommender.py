"""ALS fits, predictions and top-k recommendations on planted low-rank ratings."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import recommend as R
from tessera.operators.metrics import rmse_with_drops
from tessera.plans.movies import movie_recommender_rmse, split_ratings
from tests.conftest import data_root


def _planted(spark, n_users=60, n_items=80, seed=5):
    rnd = np.random.default_rng(seed)
    u = rnd.normal(size=(n_users, 3))
    v = rnd.normal(size=(n_items, 3))
    rows = []
    for i in range(n_users):
        for j in range(n_items):
            if rnd.random() < 0.5:
                rows.append((i, j, float(np.clip(3 + u[i] @ v[j], 0, 6)), 0))
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")


def test_als_beats_the_global_mean_on_held_out_ratings(spark):
    data = _planted(spark)
    flagged = data.withColumn("is_test", F.rand(1) < 0.2)
    train = flagged.where(~F.col("is_test"))
    test = flagged.where(F.col("is_test"))
    model = R.fit_als(train, reg=0.1)
    got = rmse_with_drops(R.predict(model, test)).first()["rmse"]
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert got < baseline


def test_prediction_is_the_dot_product_and_unseen_is_nan(spark):
    data = _planted(spark, 20, 20)
    model = R.fit_als(data)
    pairs = spark.createDataFrame([(1, 2), (999, 2), (1, 999)], "user_id int, movie_id int")
    pred = {(r["user_id"], r["movie_id"]): r["prediction"] for r in R.predict(model, pairs).collect()}
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    vf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    assert abs(pred[(1, 2)] - float(uf[1] @ vf[2])) < 1e-4
    assert np.isnan(pred[(999, 2)]) and np.isnan(pred[(1, 999)])
    assert all(len(f) == R.RANK for f in uf.values())


def test_recommendations_match_brute_force_and_skip_rated(spark):
    data = _planted(spark, 25, 40)
    model = R.fit_als(data)
    catalog = spark.createDataFrame([(j,) for j in range(0, 40) if j % 7 != 3], "movie_id int")
    recs = R.recommend_unrated(model, data, catalog, k=5).collect()
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    vf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    rated = {(r["user_id"], r["movie_id"]) for r in data.collect()}
    cat = {r["movie_id"] for r in catalog.collect()}
    got = {}
    for r in recs:
        got.setdefault(r["user_id"], []).append((r["rec_rank"], r["movie_id"]))
    for u, f in uf.items():
        cands = [(-float(np.float32(f @ vf[m])), m) for m in vf if m in cat and (u, m) not in rated]
        want = [m for _, m in sorted(cands)[:5]]
        assert [m for _, m in sorted(got.get(u, []))] == want


def test_equal_predictions_at_the_last_place_go_to_smaller_ids(spark, monkeypatch):
    class Factors:
        userFactors = spark.createDataFrame([(1, [1.0]), (2, [0.0])], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(i, [float(i == 30)]) for i in range(40)], "id int, features array<float>")

    monkeypatch.setattr(R, "MOVIES_PER_BLOCK", 7)
    monkeypatch.setattr(R, "USERS_PER_BLOCK", 1)
    rated = spark.createDataFrame([(1, 0), (2, 3), (2, 99)], "user_id int, movie_id int")
    catalog = spark.range(1, 50).selectExpr("int(id) AS movie_id")
    recs = R.recommend_unrated(Factors, rated, catalog, k=4).orderBy("user_id", "rec_rank").collect()
    assert [(r["user_id"], r["movie_id"]) for r in recs] == [(1, m) for m in (30, 1, 2, 3)] + [(2, m) for m in (1, 2, 4, 5)]


def test_own_settings_beat_the_training_mean(spark):
    tables = os.path.join(data_root(), "sf0.1")
    split = split_ratings(spark, tables)
    mean = split.where(~F.col("is_test")).agg(F.avg("rating")).first()[0]
    baseline = split.where("is_test").agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert movie_recommender_rmse(spark, tables).first()["rmse"] < baseline
