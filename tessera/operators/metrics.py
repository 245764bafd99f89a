"""Hold-out metrics: counts, curve areas and errors."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def curve_area(df: DataFrame, score: str, label: str, metric: str, num_bins: int = 0) -> float:
    """Area under the ROC (``areaUnderROC``) or PR (``areaUnderPR``) curve.

    ``num_bins=0`` uses every distinct score (exact trapezoids); a positive
    value down-samples the curve to about that many bins.  The evaluator
    sorts scores with a range-partitioned shuffle, so no single task sees
    all rows.
    """
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName=metric,
                                       numBins=num_bins)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score),
                                       F.col(label).cast("double").alias(label))))


def correct_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``n_total``, ``n_correct`` and ``accuracy``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col(label).cast("double") == F.col(prediction).cast("double")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_total"))


def rmse_with_drops(df: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``rmse`` over rows with a prediction, ``n_scored``, ``n_dropped``.

    A NaN or NULL prediction (an unknown user or item) is dropped and
    counted rather than turning the whole error into NaN.
    """
    p = F.col(prediction).cast("double")
    ok = p.isNotNull() & ~F.isnan(p)
    err = F.pow(p - F.col(rating).cast("double"), 2)
    return df.agg(
        F.sqrt(F.avg(F.when(ok, err))).alias("rmse"),
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_dropped"),
    )
