"""Splits, label indexing, logistic models and curve areas."""

import math
import random

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tessera.operators import classify as C
from tessera.operators.metrics import curve_area, rmse_with_drops
from tessera.plans import patients as P


def test_split_is_deterministic_disjoint_and_partition_independent(spark):
    df = spark.range(20000).select(F.col("id").alias("k"))
    a = C.with_test_flag(df, ["k"]).select("k", "is_test")
    b = C.with_test_flag(df.repartition(7), ["k"]).select("k", F.col("is_test").alias("t2"))
    joined = a.join(b, "k")
    assert joined.where(F.col("is_test") != F.col("t2")).count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.4) < 0.02


def test_label_index_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (2,), (2,)], "y int")
    got = {r["y"]: r["label_index"] for r in C.label_index_table(df, "y").collect()}
    assert got == {1: 0.0, 2: 1.0, 0: 2.0}


def test_predictions_follow_the_margin(spark, sf_mid):
    rows = P.patient_predictions(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert abs(r["probability"] - 1 / (1 + math.exp(-r["margin"]))) < 1e-9
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_elastic_net_report_beats_chance(spark, sf_mid):
    r = P.patient_elastic_net_report(spark, sf_mid).first()
    assert r["auc_roc"] > 0.6 and 0 < r["n_correct"] <= r["n_test"]
    split = P.patient_train_test_split(spark, sf_mid)
    assert r["n_test"] == split.where("is_test").count()
    assert r["n_train"] + r["n_test"] == split.count()


def test_lbfgs_accuracy_at_least_majority_share(spark, sf_mid):
    r = P.patient_lbfgs_accuracy(spark, sf_mid).first()
    test = P.patient_train_test_split(spark, sf_mid).where("is_test")
    majority = max(test.where(F.col("diabet") == 1).count(), test.where(F.col("diabet") == 0).count())
    assert r["accuracy"] >= majority / r["n_test"] - 0.05


def test_unpenalised_fit_reaches_the_optimum(spark, sf_mid):
    """Coefficients agree with a Newton solve of the same log-loss."""
    coef = {r["term"]: r["coefficient"] for r in P.lbfgs_coefficients(spark, sf_mid).collect()}
    data = P.complete_rows(spark, sf_mid).select(*P.PATIENT_FEATURES, "diabet").toPandas()
    x = data[P.PATIENT_FEATURES].to_numpy(float)
    y = data["diabet"].to_numpy(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w = w - np.linalg.solve(hess, x.T @ (p - y))
    for name, value in zip(P.PATIENT_FEATURES, w):
        assert abs(coef[name] - value) <= max(0.01 * abs(value), 1e-4), name


def test_elastic_net_coefficients_match_a_tighter_fit_and_are_saved(spark, sf_mid, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/model"
    got = {r["term"]: r["coefficient"] for r in P.elastic_net_coefficients(spark, sf_mid, path).collect()}
    saved = LogisticRegressionModel.load(path)
    assert got == dict(C.coefficient_rows(saved, P.PATIENT_FEATURES, True))
    data = P.model_frame(spark, sf_mid)
    assert "Exchange" not in data._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(C, "TOLERANCE", 1e-13)
    longer = C.fit_elastic_net(data, max_iter=1000)
    ref = dict(C.coefficient_rows(longer, P.PATIENT_FEATURES, True))
    for term, value in ref.items():
        assert abs(got[term] - value) <= max(0.01 * abs(value), 1e-4), term


def _brute_roc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_pr(scores, labels):
    P_ = sum(labels)
    area, prev_recall, prev_prec = 0.0, 0.0, None
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        recall, prec = tp / P_, tp / (tp + fp)
        if prev_prec is None:
            prev_prec = prec
        area += (recall - prev_recall) * (prec + prev_prec) / 2
        prev_recall, prev_prec = recall, prec
    return area


def test_curve_areas_match_brute_force_with_ties(spark):
    rnd = random.Random(3)
    scores = [float(rnd.randint(0, 30)) for _ in range(400)]
    labels = [1 if rnd.random() < 0.2 + s / 60 else 0 for s in scores]
    df = spark.createDataFrame(list(zip(scores, [float(y) for y in labels])), "score double, label double")
    assert abs(curve_area(df, "score", "label", "areaUnderROC") - _brute_roc(scores, labels)) < 1e-9
    assert abs(curve_area(df, "score", "label", "areaUnderPR") - _brute_pr(scores, labels)) < 1e-9


def test_rmse_drops_and_counts_missing_predictions(spark):
    df = spark.createDataFrame([(4.0, 3.0), (2.0, 2.0), (5.0, float("nan")), (1.0, None)],
                               "rating double, prediction double")
    r = rmse_with_drops(df).first()
    assert (r["n_scored"], r["n_dropped"]) == (2, 2)
    assert abs(r["rmse"] - math.sqrt(0.5)) < 1e-12


def _planted_frame(spark, n=2000, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    margin = 1.5 * x[:, 0] - 2.0 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(float)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    return C.assemble(df, ["a", "b", "c"]), x, y


def _log_loss(x, y, w, b=0.0):
    p = 1 / (1 + np.exp(-(x @ w + b)))
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_planted_signal_gets_the_right_signs_and_beats_the_zero_model(spark):
    data, x, y = _planted_frame(spark)
    plain = C.fit_unpenalised(data)
    assert plain.intercept == 0.0
    w = plain.coefficients.toArray()
    assert w[0] > 0.5 and w[1] < -0.5 and abs(w[2]) < 0.3
    assert _log_loss(x, y, w) < _log_loss(x, y, np.zeros(3))
    net = C.fit_elastic_net(data)
    v = net.coefficients.toArray()
    assert v[0] > 0 and v[1] < 0
    assert _log_loss(x, y, v, net.intercept) < _log_loss(x, y, np.zeros(3))
