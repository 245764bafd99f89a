"""Every plan with reference SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from tests.conftest import assert_matches_sql
from tests.reference_sql import PAIRS


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_matches_reference_sql_at_smallest_scale(spark, sf_small, fn, sql):
    assert_matches_sql(fn(spark, sf_small), sf_small, sql, min_rows=0)
