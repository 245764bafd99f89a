"""Scores by rank against counting smaller values one by one."""

import random

from pyspark.sql import functions as F

from tessera.operators import ranking


def scored(spark, values, scores):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    limits = ranking.score_limits(rows, "v", scores)
    return dict(rows.distinct().select("v", ranking.score_of(F.col("v"), limits)).collect())


def test_scores_count_the_smaller_values(spark, monkeypatch):
    draw = random.Random(4)
    spread = [draw.gauss(0, 9) for _ in range(300)]
    for ranges in (3, 50):
        monkeypatch.setattr(ranking, "RANGES", ranges)
        for values in (spread, [5.0] * 200 + spread, [1.0], [2.0, 1.0], [float(draw.randrange(4)) for _ in range(99)]):
            want = {v: 1 + 5 * sum(x < v for x in values) // len(values) for v in values}
            assert scored(spark, values, 5) == want


def test_no_rows_have_no_limits(spark):
    assert scored(spark, [], 3) == {}
