"""Feature assembly, label indexing, reproducible splits and logistic models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import unit_hash

# Settings of the two classifiers: split seed and weight, penalty, iterations, tolerance.
SPLIT_SEED = 11
TRAIN_WEIGHT = 0.6
ELASTIC_NET_REG = 0.1
ELASTIC_NET_L1_RATIO = 0.5
MAX_ITER = 100
TOLERANCE = 1e-6
MAX_LABELS = 2


def with_test_flag(df: DataFrame, keys: Sequence[str], seed: int = SPLIT_SEED,
                   train_weight: float = TRAIN_WEIGHT) -> DataFrame:
    """Add ``is_test``: a boolean that depends only on the key values and seed.

    Rows whose key hash falls at or above ``train_weight`` are test rows, so
    the split is independent of partitioning and row order, and rows with
    equal keys always land on the same side.
    """
    return df.withColumn("is_test", unit_hash(seed, *[F.col(k) for k in keys]) >= F.lit(train_weight))


def label_index_table(df: DataFrame, label: str) -> DataFrame:
    """Frequency indexing of a label: ``<label>, n_rows, label_index``.

    The most frequent value gets 0.0; ties go to the smaller value first.
    The table has one row per distinct label value, so numbering it in one
    window is cheap.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col(label).asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def with_indexed_label(df: DataFrame, label: str, index: DataFrame, out: str = "label") -> DataFrame:
    """Add the frequency index of each row's label value as ``out``; NULL stays NULL.

    The classifiers are binomial, so the index holds two values at most and
    becomes an expression: no row is shuffled by its label.  More label
    values are an error.
    """
    values = index.where(F.col(label).isNotNull()).select(label, "label_index").limit(MAX_LABELS + 1).collect()
    if len(values) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")
    mapped = F.lit(None).cast("double")
    for value, number in values:
        mapped = F.when(F.col(label) == F.lit(value), F.lit(number)).otherwise(mapped)
    return df.withColumn(out, mapped)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a dense vector of ``features`` in the given order (doubles)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_elastic_net(train: DataFrame, reg: float = ELASTIC_NET_REG, l1_ratio: float = ELASTIC_NET_L1_RATIO,
                    max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Binomial logistic regression with intercept and an elastic-net penalty.

    Features are standardised for the penalty, which is applied to
    ``coefficient * stddev``; coefficients are reported on the original
    scale.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", fitIntercept=True,
        standardization=True, regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, tol=TOLERANCE,
    )
    return lr.fit(train)


def fit_unpenalised(train: DataFrame, max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Binomial logistic regression with no intercept and no penalty (L-BFGS)."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", fitIntercept=False,
        standardization=False, regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=TOLERANCE,
    )
    return lr.fit(train)


def coefficient_rows(model: LogisticRegressionModel, names: Sequence[str], with_intercept: bool) -> list[tuple]:
    """``(term, coefficient)`` pairs of a fitted binomial model."""
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    if with_intercept:
        rows.append(("intercept", float(model.intercept)))
    return rows


def scored(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``margin`` (positive-class raw score), ``probability`` and ``prediction``."""
    out = model.transform(df)
    return (
        out.withColumn("margin", vector_to_array("rawPrediction")[1])
        .withColumn("probability", vector_to_array("probability")[1])
    )
