"""Approximate queries stay within their error allowances."""

import math


from tessera.plans import movies, posts, retail


def test_distinct_estimates_within_six_percent(spark, sf_mid):
    est = movies.approx_distinct_raters(spark, sf_mid).first()
    ratings = movies.main_ratings(spark, sf_mid)
    assert abs(est["users_est"] / ratings.select("user_id").distinct().count() - 1) <= 0.06
    assert abs(est["movies_est"] / ratings.select("movie_id").distinct().count() - 1) <= 0.06
    tokens = {r["source"]: r["tokens_est"] for r in posts.approx_distinct_tokens(spark, sf_mid).collect()}
    exact_words = posts.post_word_frequency(spark, sf_mid).count()
    assert abs(tokens["posts"] / exact_words - 1) <= 0.06


def test_heavy_hashtags_meet_the_bounds(spark, sf_mid):
    got = {r["tag"]: r["n_posts_est"] for r in posts.approx_heavy_hashtags(spark, sf_mid).collect()}
    exact = {r["tag"]: r["n_posts"] for r in posts.hashtag_counts(spark, sf_mid).collect()}
    d = posts._posts(spark, sf_mid).select("id").distinct().count()
    for tag, n in exact.items():
        if n >= 0.01 * d:
            assert tag in got
        if n < 0.009 * d:
            assert tag not in got
    for tag, est in got.items():
        assert exact[tag] <= est <= exact[tag] + 0.001 * d


def test_basket_size_quantiles_are_close_in_rank(spark, sf_mid):
    sizes = sorted(r["n_items"] for r in retail.invoice_baskets(spark, sf_mid).collect())
    n = len(sizes)
    prev = None
    for r in retail.approx_basket_size_quantiles(spark, sf_mid).orderBy("p").collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r["n_items_q"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert prev is None or r["n_items_q"] >= prev
        prev = r["n_items_q"]
