"""Physical plans stay in the JVM and read only the columns they need."""

import pytest

from tessera.plans import heroes, movies, numbers, posts, retail, text
from tests.reference_sql import PAIRS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    text.word_frequency, numbers.row_number_statistics, heroes.hero_count_and_kills,
    posts.post_top_clients, posts.hashtag_counts, retail.invoice_baskets, retail.top_stock_codes,
    movies.ratings_with_titles, movies.genre_rating_stats,
])
def test_no_python_evaluation_in_plans(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns(spark, sf_small):
    plan = _plan(retail.retail_invoice_codes(spark, sf_small))
    assert "ReadSchema: struct<invoice_no:string,stock_code:string>" in plan
    plan = _plan(posts.post_top_clients(spark, sf_small))
    assert "ReadSchema: struct<generator:struct<displayName:string>>" in plan


def test_author_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(posts.posts_by_author(spark, sf_small))
    assert "PushedFilters" in plan and "actor.id" in plan


BATCH_PAIRS = [(f, s) for f, s in PAIRS if f.__module__ != "tessera.plans.streams"]


@pytest.mark.parametrize("fn", [f for f, _ in BATCH_PAIRS], ids=[f.__name__ for f, _ in BATCH_PAIRS])
def test_no_cross_joins_or_python_in_batch_plans(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
