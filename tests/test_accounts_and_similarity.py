"""Mention graphs, daily author sketches, similar movies and area limits against direct calculations."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import graph, resampling, similarity, sketches
from tessera.plans import accounts, patients


@pytest.fixture(scope="module")
def links():
    # Made-up graph: a dense group, a hub that all know, and a long tail.
    draw = random.Random(4)
    found = {(a, b) for a, b in combinations(range(14), 2) if draw.random() < 0.6}
    found |= {(0, n) for n in range(1, 60)} | {(n, n + 1) for n in range(60, 90)}
    return found | {tuple(sorted(draw.sample(range(60), 2))) for _ in range(60)}


def test_core_numbers_equal_peeling(spark, links):
    left, want, k = set(links), {}, 0
    while left:
        degree = {n: sum(n in link for link in left) for n in {n for link in left for n in link}}
        low = {n for n, d in degree.items() if d <= k}
        if not low:
            k += 1
            continue
        left = {link for link in left if not low & {*link}}
        want |= {n: k for n in {*degree} - {n for link in left for n in link} if n not in want}
    got = {r["node"]: r["core_number"] for r in graph.core_numbers(spark.createDataFrame(list(links), "a int, b int")).collect()}
    assert got == want and max(want.values()) > 3


def test_core_numbers_of_a_long_chain_settle(spark):
    # The numbers fall from both ends inwards, one account at a time.
    chain = spark.range(72).selectExpr("id AS a", "id + 1 AS b")
    assert {(r["n_neighbours"], r["core_number"]) for r in graph.core_numbers(chain).collect()} == {(1, 1), (2, 1)}


def test_triangles_equal_all_triples(spark, links):
    want = dict.fromkeys({n for link in links for n in link}, 0)
    for triple in combinations(range(60), 3):
        if all(pair in links for pair in combinations(triple, 2)):
            for n in triple:
                want[n] += 1
    got = {r["node"]: r["n_triangles"] for r in graph.triangle_counts(spark.createDataFrame(list(links), "a int, b int")).collect()}
    assert got == want


def test_links_ignore_direction_nulls_and_oneself(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "a"), (None, "a"), ("a", None), ("c", "b")], "x string, y string")
    assert sorted(map(tuple, graph.distinct_links(pairs, "x", "y").collect())) == [("a", "b"), ("b", "c")]


def test_author_estimates_lie_within_the_stated_error(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/posts.parquet").select("postedTime", "actor.id").collect()
    days = {}
    for posted, author in rows:
        days.setdefault(dt.date.fromisoformat(posted[:10]), set()).add(author)
    got = accounts.authors_in_any_period(spark, sf_mid).collect()
    assert len(got) == 3 * ((max(days) - min(days)).days + 1)
    for row in got:
        authors = set().union(*(days.get(row["last_day"] - dt.timedelta(i), set()) for i in range(row["n_days"]))) - {None}
        assert abs(row["authors_est"] - len(authors)) <= max(2, 0.1 * len(authors))


def test_a_period_without_values_counts_none(spark):
    day = dt.date(2022, 3, 1)
    rows = spark.createDataFrame([(day, "a"), (day, None), (dt.date(2022, 3, 9), None)], "day date, author string")
    periods = spark.createDataFrame([(day, 1), (dt.date(2022, 3, 9), 3), (dt.date(2021, 1, 1), 30)], "last_day date, n_days int")
    found = sketches.distinct_in_periods(sketches.daily_sketches(rows, "day", "author"), periods)
    assert {r["n_days"]: r["distinct_est"] for r in found.collect()} == {1: 1, 3: 0, 30: 0}


@pytest.mark.parametrize("block", [3, 1000])
def test_similar_movies_do_not_depend_on_the_block_size(spark, block):
    draw = random.Random(5)
    ratings = {(u, m): float(draw.randint(0, 5)) for u in range(40) for m in draw.sample(range(12), 8)}
    frame = spark.createDataFrame([(*k, r) for k, r in ratings.items()], "user_id int, movie_id int, rating float")
    got = {(r["movie_id"], r["similar_movie_id"]): (r["similarity"], r["n_common"])
           for r in similarity.similar_items(frame, k=20, block=block).collect()}
    table = np.full((40, 12), np.nan)
    for (u, m), r in ratings.items():
        table[u, m] = r
    filled, both = np.nan_to_num(table), ~np.isnan(table)
    norms, common = np.sqrt((filled ** 2).sum(axis=0)), both.T.astype(int) @ both.astype(int)
    want = {(a, b) for a in range(12) for b in range(12) if a != b and common[a, b] >= 10}
    assert got.keys() == want
    for (a, b), (cosine, n) in got.items():
        assert cosine == pytest.approx(filled[:, a] @ filled[:, b] / (norms[a] * norms[b])) and n == common[a, b]


def test_ratings_are_shuffled_but_not_their_pairs(spark):
    ratings = spark.range(100).selectExpr("int(id % 10) AS user_id", "int(id / 10) AS movie_id", "3.0D AS rating")
    pairs = similarity.rated_together(ratings)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert {tuple(r)[2:] for r in pairs.collect()} == {(90.0, 10)} and pairs.count() == 45


def test_area_limits_equal_a_plain_bootstrap(spark):
    draw = np.random.default_rng(6)
    label = draw.random(300) < 0.3
    score = np.round(draw.normal(size=300) + label, 1)  # with many ties
    unit = np.arange(300) // 2
    rows = [("m", int(u), float(y), float(s)) for u, y, s in zip(unit, label, score)]
    row = resampling.roc_area_limits(spark.createDataFrame(rows, "model string, unit long, label double, score double")).first()

    def area(chosen):
        high, low = score[chosen][label[chosen]], score[chosen][~label[chosen]]
        return ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2)

    areas = [area(np.concatenate([2 * u, 2 * u + 1])) for u in (draw.integers(0, 150, 150) for _ in range(3000))]
    low, high = np.quantile(areas, [0.025, 0.975])
    assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)


def test_area_limits_enclose_the_areas_of_the_comparison(spark, sf_mid):
    areas = {r["model"]: r["auc_roc"] for r in patients.patient_model_comparison(spark, sf_mid).collect()}
    for row in patients.auc_confidence(spark, sf_mid).collect():
        assert row["auc_roc"] == pytest.approx(areas[row["model"]], abs=1e-9)
        assert row["auc_low"] < row["auc_roc"] < row["auc_high"] < row["auc_low"] + 0.2
