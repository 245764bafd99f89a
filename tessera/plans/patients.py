"""Patient measurements: profiling, validation, feature vectors and classifiers.

The eight measurements are the features in a fixed order; zeros are kept
as values.  Rows with a NULL measurement are set aside.  The train/test
split is a hash of ``patient_id`` with seed 11, so repeated rows of one
patient land together and the split ignores partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators import classify as C
from tessera.operators.metrics import correct_counts, curve_area
from tessera.operators.resampling import roc_area_limits
from tessera.session import fresh_work_dir
from tessera.sources.lines import read_lines_below_header, read_table
from tessera.sources.parsers import parse_labeled_points
from tessera.sources.tables import read_csv
from tessera.sources.patients import PATIENT_FEATURES, PATIENT_ID, PATIENT_LABEL, split_complete_patients

PATIENT_TABLE = "patients"
PROFILE_COLUMNS = PATIENT_FEATURES + [PATIENT_LABEL]
# Stand-in rule for the hold-out counting check: predict diabetes at this glucose.
GLUCOSE_THRESHOLD = 140
# Bins of the down-sampled ROC curve (the evaluator's default).
DEFAULT_BINS = 1000

_NO_NULL_FEATURE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in PATIENT_FEATURES)
_SPLIT_SQL = (
    f"((('0x' || substr(md5('{C.SPLIT_SEED}:' || {PATIENT_ID}::VARCHAR), 1, 8))::BIGINT / 4294967296.0)"
    f" >= {C.TRAIN_WEIGHT})"
)


def _patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PATIENT_TABLE)


PATIENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
    count(*) FILTER (WHERE {c} = 0)::BIGINT AS n_zero, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value,
    avg({c})::DOUBLE AS mean_value FROM {PATIENT_TABLE}"""
    for c in PROFILE_COLUMNS
)


def patient_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, zeros, range and mean of each measurement and the label.

    One aggregate pass computes every column's figures; the result is then
    unpivoted into one row per column.
    """
    patients = _patients(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in PROFILE_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == 0).alias(f"{c}__zero"),
            F.min(col).cast("double").alias(f"{c}__min"),
            F.max(col).cast("double").alias(f"{c}__max"),
            F.avg(col).cast("double").alias(f"{c}__mean"),
        ]
    wide = patients.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__zero").alias("n_zero"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean_value"),
        )
        for c in PROFILE_COLUMNS
    ])
    return wide.select(F.inline(rows))


INGEST_PATIENT_RECORDS_SQL = f"""
SELECT DISTINCT * FROM {PATIENT_TABLE} WHERE {_NO_NULL_FEATURE_SQL}
"""


def ingest_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per patient id with all measurements present.

    Repeats of an id are identical, so one is kept; the reduction is a
    partial aggregate per id, so a heavily repeated id is collapsed before
    the shuffle.
    """
    clean = split_complete_patients(_patients(spark, tables_dir)).valid
    return clean.dropDuplicates([PATIENT_ID])


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all eight measurements; repeated rows stay."""
    return split_complete_patients(_patients(spark, tables_dir)).valid


_LABEL_INDEX_SQL = f"""
SELECT {PATIENT_LABEL}, count(*)::BIGINT AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, {PATIENT_LABEL} ASC) - 1)::DOUBLE AS label_index
FROM {PATIENT_TABLE} WHERE {_NO_NULL_FEATURE_SQL} GROUP BY {PATIENT_LABEL}
"""

PATIENT_LABEL_INDEX_SQL = _LABEL_INDEX_SQL


def patient_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label value, its row count and its frequency index."""
    return C.label_index_table(complete_rows(spark, tables_dir), PATIENT_LABEL)


PATIENT_FEATURE_VECTORS_SQL = f"""
SELECT p.{PATIENT_ID}, [{', '.join(f'p.{c}::DOUBLE' for c in PATIENT_FEATURES)}] AS features, l.label_index AS label
FROM {PATIENT_TABLE} p JOIN ({_LABEL_INDEX_SQL}) l USING ({PATIENT_LABEL})
WHERE {' AND '.join(f'p.{c} IS NOT NULL' for c in PATIENT_FEATURES)}
"""


def indexed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with the frequency-indexed ``label`` column."""
    rows = complete_rows(spark, tables_dir)
    return C.with_indexed_label(rows, PATIENT_LABEL, C.label_index_table(rows, PATIENT_LABEL))


def patient_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient id, the eight measurements as an ordered double array, and the indexed label."""
    rows = indexed_rows(spark, tables_dir)
    return rows.select(
        PATIENT_ID,
        F.array(*[F.col(c).cast("double") for c in PATIENT_FEATURES]).alias("features"),
        "label",
    )


PATIENT_TRAIN_TEST_SPLIT_SQL = f"""
SELECT {PATIENT_ID}, {PATIENT_LABEL}, {_SPLIT_SQL} AS is_test FROM {PATIENT_TABLE} WHERE {_NO_NULL_FEATURE_SQL}
"""


def patient_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete row with ``is_test`` from the hash of its patient id (60/40, seed 11)."""
    rows = C.with_test_flag(complete_rows(spark, tables_dir), [PATIENT_ID])
    return rows.select(PATIENT_ID, PATIENT_LABEL, "is_test")


def model_frame(spark: SparkSession, tables_dir: str, indexed: bool = True) -> DataFrame:
    """Complete rows with ``features`` vector, ``label`` and ``is_test``."""
    if indexed:
        rows = indexed_rows(spark, tables_dir)
    else:
        rows = complete_rows(spark, tables_dir).withColumn("label", F.col(PATIENT_LABEL).cast("double"))
    rows = C.with_test_flag(rows, [PATIENT_ID])
    return C.assemble(rows, PATIENT_FEATURES).select(PATIENT_ID, "features", "label", "is_test")


def elastic_net_coefficients(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Elastic-net coefficients (original scale) and intercept fitted on all complete rows.

    The fitted model is saved at ``model_path``, or below the session's
    checkpoint folder.
    """
    data = model_frame(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_elastic_net(data)
    data.unpersist()
    model.save(model_path or fresh_work_dir(spark, "elastic-net-model"))
    return spark.createDataFrame(C.coefficient_rows(model, PATIENT_FEATURES, True), "term string, coefficient double")


def lbfgs_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the unpenalised, intercept-free model on all complete rows."""
    data = model_frame(spark, tables_dir, indexed=False).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_unpenalised(data)
    data.unpersist()
    return spark.createDataFrame(C.coefficient_rows(model, PATIENT_FEATURES, False), "term string, coefficient double")


def elastic_net_fit(spark: SparkSession, tables_dir: str):
    """Fit the elastic-net model on the training rows; returns ``(model, data)``.

    ``data`` is the model frame with ``is_test``, cached because both the
    fit and the scoring of test rows read it; callers that finish with it
    unpersist it.
    """
    data = model_frame(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_elastic_net(data.where(~F.col("is_test")))
    return model, data


def patient_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and class of each test row under the elastic-net model."""
    model, data = elastic_net_fit(spark, tables_dir)
    data.unpersist()
    scored = C.scored(model, data.where(F.col("is_test")))
    return scored.select(PATIENT_ID, "label", "margin", "probability", "prediction")


def elastic_net_report(spark: SparkSession, tables_dir: str, num_bins: int = 0) -> dict:
    """Hold-out figures of the elastic-net classifier as a dict (one Spark job per figure)."""
    patients = _patients(spark, tables_dir)
    n_excluded = split_complete_patients(patients).rejected.count()
    model, data = elastic_net_fit(spark, tables_dir)
    counts = data.groupBy("is_test").count().collect()
    sizes = {r["is_test"]: r["count"] for r in counts}
    test = C.scored(model, data.where(F.col("is_test"))).persist(StorageLevel.MEMORY_AND_DISK)
    n_correct = test.where(F.col("label") == F.col("prediction")).count()
    report = {
        "n_excluded": n_excluded,
        "n_train": sizes.get(False, 0),
        "n_test": sizes.get(True, 0),
        "n_correct": n_correct,
        "auc_roc": curve_area(test, "margin", "label", "areaUnderROC", num_bins),
        "auc_pr": curve_area(test, "margin", "label", "areaUnderPR", num_bins),
    }
    test.unpersist()
    data.unpersist()
    return report


def patient_elastic_net_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: excluded, train and test sizes, correct test rows, exact ROC and PR areas."""
    r = elastic_net_report(spark, tables_dir)
    return spark.createDataFrame(
        [(r["n_excluded"], r["n_train"], r["n_test"], r["n_correct"], r["auc_roc"], r["auc_pr"])],
        "n_excluded bigint, n_train bigint, n_test bigint, n_correct bigint, auc_roc double, auc_pr double",
    )


def patient_lbfgs_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out size, correct rows and accuracy of the unpenalised classifier."""
    data = model_frame(spark, tables_dir, indexed=False).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_unpenalised(data.where(~F.col("is_test")))
    test = model.transform(data.where(F.col("is_test")))
    row = correct_counts(test, "label", "prediction").first()
    data.unpersist()
    return spark.createDataFrame(
        [(row["n_total"], row["n_correct"], float(row["accuracy"]) if row["n_total"] else None)],
        "n_test bigint, n_correct bigint, accuracy double",
    )


def patient_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both classifiers fitted on the same training rows and scored on the same test rows.

    The positive class is the rarer label value.
    """
    data = model_frame(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    rows = []
    for name, fit in (("elastic_net", C.fit_elastic_net), ("unpenalised", C.fit_unpenalised)):
        scored = C.scored(fit(train), test).select("label", "margin", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
        counts = correct_counts(scored, "label", "prediction").first()
        rows.append((name, counts["n_total"], counts["accuracy"],
                     curve_area(scored, "margin", "label", "areaUnderROC", 0),
                     curve_area(scored, "margin", "label", "areaUnderPR", 0)))
        scored.unpersist()
    data.unpersist()
    return spark.createDataFrame(rows, "model string, n_test bigint, accuracy double, auc_roc double, auc_pr double")


def auc_confidence(spark: SparkSession, tables_dir: str, samples: int = 2000) -> DataFrame:
    """ROC areas of both classifiers on the same test rows, each with 95% confidence limits.

    The limits come from resampled patients, who bring all of their rows.  They
    are null, like the area, if the test rows lack a class.
    """
    data = model_frame(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    scored = {
        name: C.scored(fit(train), test).select(F.lit(name).alias("model"), F.col(PATIENT_ID).alias("unit"), "label", F.col("margin").alias("score"))
        for name, fit in (("elastic_net", C.fit_elastic_net), ("unpenalised", C.fit_unpenalised))
    }
    both = test.select("label").distinct().count() == 2
    areas = [(name, curve_area(rows, "score", "label", "areaUnderROC", 0) if both else None) for name, rows in scored.items()]
    limits = {r["model"]: r for r in roc_area_limits(reduce(DataFrame.unionByName, scored.values()), samples).collect()} if both else {}
    data.unpersist()
    rows = [(name, area, *((min(limits[name]["low"], area), max(limits[name]["high"], area)) if both else (None, None)))
            for name, area in areas]
    return spark.createDataFrame(rows, "model string, auc_roc double, auc_low double, auc_high double")


def load_measurements(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a comma-separated export by its header, write it as a table and report its columns.

    Types follow from the values: ``int``, ``bigint``, ``double`` or, for
    all else, ``string``.  The files are then read again with the types
    found, so text is kept as written.  ``n_missing`` counts empty fields.
    """
    found = [(name, kind if kind in ("int", "bigint", "double") else "double" if kind.startswith("decimal") else "string")
             for name, kind in read_csv(spark, path).dtypes]
    read_csv(spark, path, ", ".join(f"`{name}` {kind}" for name, kind in found)).toDF(
        *[f"c{i}" for i in range(len(found))]).write.parquet(output)
    missing = spark.read.parquet(output).agg(*[F.count_if(F.col(f"c{i}").isNull()) for i in range(len(found))]).first()
    return spark.createDataFrame(
        [(i + 1, name, kind, missing[i]) for i, (name, kind) in enumerate(found)],
        "position int, column_name string, data_type string, n_missing bigint")


def load_labeled_points(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Parse the lines below each file's header into labelled points; both they and the quarantined lines are written."""
    parsed = parse_labeled_points(read_lines_below_header(spark, path), len(PATIENT_FEATURES))
    parsed.rejected.write.parquet(f"{output}/quarantine")
    parsed.valid.write.parquet(f"{output}/points")
    return spark.read.parquet(f"{output}/points")


def binned_roc_area(spark: SparkSession, tables_dir: str, num_bins: int = DEFAULT_BINS) -> DataFrame:
    """ROC area of the elastic-net test scores over at most ``num_bins`` bins, beside the exact area."""
    model, data = elastic_net_fit(spark, tables_dir)
    test = C.scored(model, data.where(F.col("is_test"))).persist(StorageLevel.MEMORY_AND_DISK)
    binned = curve_area(test, "margin", "label", "areaUnderROC", num_bins)
    exact = curve_area(test, "margin", "label", "areaUnderROC", 0)
    n_scores = test.select("margin").distinct().count()
    test.unpersist()
    data.unpersist()
    return spark.createDataFrame(
        [(num_bins, n_scores, binned, exact)],
        "num_bins int, n_distinct_scores bigint, auc_roc_binned double, auc_roc_exact double",
    )


GLUCOSE_THRESHOLD_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE (CASE WHEN glucose >= {GLUCOSE_THRESHOLD} THEN 1 ELSE 0 END) = {PATIENT_LABEL})::BIGINT AS n_correct,
       (count(*) FILTER (WHERE (CASE WHEN glucose >= {GLUCOSE_THRESHOLD} THEN 1 ELSE 0 END) = {PATIENT_LABEL}))::DOUBLE
         / count(*) AS accuracy
FROM {PATIENT_TABLE} WHERE glucose IS NOT NULL
"""


def glucose_threshold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy of the rule ``glucose >= 140`` predicts diabetes."""
    rows = _patients(spark, tables_dir).where(F.col("glucose").isNotNull())
    pred = F.when(F.col("glucose") >= GLUCOSE_THRESHOLD, 1).otherwise(0)
    return correct_counts(rows.withColumn("_pred", pred), PATIENT_LABEL, "_pred")


_CURVE_SQL = f"""
WITH g AS (
  SELECT glucose::DOUBLE AS score, count(*) FILTER (WHERE {PATIENT_LABEL} = 1)::DOUBLE AS p,
         count(*) FILTER (WHERE {PATIENT_LABEL} <> 1)::DOUBLE AS n
  FROM {PATIENT_TABLE} WHERE glucose IS NOT NULL GROUP BY 1),
c AS (
  SELECT score, p, n,
         sum(p) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(n) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(p) OVER () AS pos, sum(n) OVER () AS neg
  FROM g)
"""

GLUCOSE_ROC_AREA_SQL = _CURVE_SQL + """
SELECT sum((n / neg) * (tp - p / 2.0) / pos) AS auc_roc, max(pos)::BIGINT AS n_pos, max(neg)::BIGINT AS n_neg FROM c
"""

GLUCOSE_PR_AREA_SQL = _CURVE_SQL + """
, r AS (SELECT p, pos, tp / (tp + fp) AS prec, lag(tp / (tp + fp)) OVER (ORDER BY score DESC) AS prev FROM c)
SELECT sum((p / pos) * (prec + coalesce(prev, prec)) / 2.0) AS auc_pr FROM r
"""


def _glucose_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _patients(spark, tables_dir).where(F.col("glucose").isNotNull())
    return rows.select(F.col("glucose").cast("double").alias("score"), F.col(PATIENT_LABEL).cast("double").alias("label"))


def glucose_roc_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area with glucose as the score for the diabetes label, and class sizes."""
    scores = _glucose_scores(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    auc = curve_area(scores, "score", "label", "areaUnderROC", 0)
    sizes = scores.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    scores.unpersist()
    return spark.createDataFrame([(auc, sizes["p"], sizes["n"])], "auc_roc double, n_pos bigint, n_neg bigint")


def glucose_pr_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trapezoid area under the precision-recall curve with glucose as the score."""
    auc = curve_area(_glucose_scores(spark, tables_dir), "score", "label", "areaUnderPR", 0)
    return spark.createDataFrame([(auc,)], "auc_pr double")
