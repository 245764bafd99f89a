"""Batch jobs with input and output paths, runnable from the command line.

Each job reads its inputs, writes its result tables (and a quarantine of
rejected input where the input is line-oriented) below ``output`` and
returns a small dict of figures.  Line inputs may be text files or
folders, or Parquet tables with a ``line`` column.

    python -m tessera.jobs word_frequency --input text/ --output out/
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators import baskets as B
from tessera.operators import classify as C
from tessera.operators import recommend as R
from tessera.operators.metrics import correct_counts, curve_area, rmse_with_drops
from tessera.plans.numbers import row_statistics
from tessera.plans.posts import INGEST_POSTS_COLUMNS, client_counts, ingest_posts
from tessera.plans.text import word_counts_of
from tessera.operators.counting import count_and_sum, top_k
from tessera.sources.lines import Parsed, read_lines
from tessera.sources.parsers import (
    parse_catalog_lines,
    parse_number_lines,
    parse_rating_lines,
    parse_record_lines,
)
from tessera.sources.patients import PATIENT_FEATURES, PATIENT_ID, PATIENT_LABEL, split_complete_patients
from tessera.sources.posts import read_posts_json
from tessera.sources.retail import read_retail
from tessera.streaming import jobs as streaming
from tessera.streaming.jobs import stream_retail_ingest

PATIENT_SCHEMA = (
    "patient_id bigint, pregnancy int, glucose int, arterial_pressure int, thickness_tc int, insulin int, "
    "body_mass_index double, heredity double, age int, diabet int"
)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_parsed(parsed: Parsed, output: str, name: str, n_input: int | None = None) -> dict:
    """Write typed rows and quarantine; check that they add up to the input count."""
    _write(parsed.valid, f"{output}/{name}")
    _write(parsed.rejected, f"{output}/quarantine")
    spark = parsed.valid.sparkSession
    n_valid = spark.read.parquet(f"{output}/{name}").count()
    n_rejected = spark.read.parquet(f"{output}/quarantine").count()
    figures = {"valid": n_valid, "quarantined": n_rejected}
    if n_input is not None:
        figures["input"] = n_input
        if n_valid + n_rejected != n_input:
            raise RuntimeError(f"valid {n_valid} + quarantined {n_rejected} != input {n_input}")
    return figures


def read_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patient rows from a Parquet table or a CSV file with a header."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(PATIENT_SCHEMA).option("header", True).csv(path)


def word_frequency(spark: SparkSession, input: str, output: str) -> dict:
    """Token counts of a text input, written as ``<output>/counts``."""
    _write(word_counts_of(read_lines(spark, input)), f"{output}/counts")
    return {"words": spark.read.parquet(f"{output}/counts").count()}


def row_number_statistics(spark: SparkSession, input: str, output: str) -> dict:
    """Per-line integer statistics in ``statistics``; invalid lines in ``quarantine``."""
    lines = read_lines(spark, input)
    parsed = parse_number_lines(lines)
    return _write_parsed(Parsed(row_statistics(parsed.valid), parsed.rejected), output, "statistics", lines.count())


def hero_count_and_kills(spark: SparkSession, input: str, output: str) -> dict:
    """Per-name record counts and kill sums in ``per_name``; invalid lines in ``quarantine``."""
    lines = read_lines(spark, input)
    parsed = parse_record_lines(lines)
    figures = _write_parsed(parsed, output, "records", lines.count())
    records = spark.read.parquet(f"{output}/records")
    _write(count_and_sum(records, "name", "kills", "kills"), f"{output}/per_name")
    return figures


def ingest_rating_lines(spark: SparkSession, input: str, output: str) -> dict:
    """Typed ratings in ``ratings``; invalid lines with their text in ``quarantine``."""
    lines = read_lines(spark, input)
    return _write_parsed(parse_rating_lines(lines), output, "ratings", lines.count())


def ingest_movie_catalog(spark: SparkSession, input: str, output: str) -> dict:
    """The catalog keyed by movie id in ``catalog``; invalid lines in ``quarantine``."""
    return _write_parsed(parse_catalog_lines(read_lines(spark, input)), output, "catalog")


def ingest_record_lines(spark: SparkSession, input: str, output: str) -> dict:
    """Typed records in ``records``; invalid lines in ``quarantine``."""
    lines = read_lines(spark, input)
    return _write_parsed(parse_record_lines(lines), output, "records", lines.count())


def ingest_patient_records(spark: SparkSession, input: str, output: str) -> dict:
    """One row per patient id with all measurements in ``clean``; others in ``quarantine``.

    Checks that clean ids plus quarantined ids equal the input's distinct ids.
    """
    patients = read_patients(spark, input)
    parsed = split_complete_patients(patients)
    _write(parsed.valid.dropDuplicates([PATIENT_ID]), f"{output}/clean")
    _write(parsed.rejected, f"{output}/quarantine")
    clean = spark.read.parquet(f"{output}/clean").select(PATIENT_ID)
    held = spark.read.parquet(f"{output}/quarantine").select(PATIENT_ID).distinct()
    figures = {"clean": clean.count(), "quarantined_ids": held.count(),
               "input_ids": patients.select(PATIENT_ID).distinct().count()}
    if clean.unionByName(held).distinct().count() != figures["input_ids"]:
        raise RuntimeError(f"clean and quarantined ids do not add up to the input ids: {figures}")
    return figures


def post_analytics(spark: SparkSession, input: str, output: str, author_id: str, k: int = 25) -> dict:
    """The three post queries over JSON-lines posts, written as three tables."""
    posts = read_posts_json(spark, input).select("actor", "generator").persist(StorageLevel.MEMORY_AND_DISK)
    langs = posts.groupBy(F.col("actor.languages").alias("languages")).agg(F.count(F.lit(1)).alias("cnt"))
    _write(langs, f"{output}/language_counts")
    clients = top_k(client_counts(posts), k, [F.col("cnt").desc(), F.col("displayName").asc()], "client_rank")
    _write(clients, f"{output}/top_clients")
    by_author = posts.where(F.col("actor.id") == F.lit(author_id)).agg(F.count(F.lit(1)).alias("cnt"))
    _write(by_author, f"{output}/author_count")
    posts.unpersist()
    return {"author_posts": spark.read.parquet(f"{output}/author_count").first()["cnt"]}


def ingest_posts_json(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Read JSON-lines posts with the declared schema, drop redeliveries, flatten, write by date.

    Returns the written table (partitioned by ``posted_date``) with the
    flattened columns.
    """
    flat = ingest_posts(read_posts_json(spark, input))
    flat.write.mode("overwrite").partitionBy("posted_date").parquet(output)
    return spark.read.parquet(output).select(*INGEST_POSTS_COLUMNS)


def retail_basket_rules(spark: SparkSession, input: str, output: str, fmt: str = "csv",
                        min_support: float = B.MIN_SUPPORT, min_confidence: float = B.MIN_CONFIDENCE) -> dict:
    """Baskets, frequent itemsets (side table) and labelled rules in rank order."""
    lines = read_retail(spark, input, fmt)
    baskets = B.invoice_baskets(lines).persist(StorageLevel.MEMORY_AND_DISK)
    model = B.fit_itemsets(baskets, min_support)
    _write(B.frequent_itemsets(model), f"{output}/itemsets")
    itemsets = spark.read.parquet(f"{output}/itemsets")
    named = lines.join(B.single_codes(itemsets), "stock_code", "left_semi")
    rules = B.label_rules(B.association_rules(itemsets, min_confidence), B.code_labels(named))
    rules.orderBy(*B.rule_order()).write.mode("overwrite").parquet(f"{output}/rules")
    baskets.unpersist()
    return {"itemsets": spark.read.parquet(f"{output}/itemsets").count(),
            "rules": spark.read.parquet(f"{output}/rules").count()}


def ingest_retail_csv(spark: SparkSession, input: str, output: str, checkpoint: str, fmt: str = "csv") -> dict:
    """Restartable load of invoice lines into a month-partitioned table.

    Rows whose date does not parse are written to ``<output>_bad_dates``
    (read from the NULL month partition only).
    """
    stream_retail_ingest(spark, input, output, checkpoint, fmt=fmt)
    loaded = spark.read.parquet(output)
    bad = loaded.where(F.col("invoice_month").isNull())
    _write(bad, f"{output.rstrip('/')}_bad_dates")
    return {"rows": loaded.count(), "bad_dates": spark.read.parquet(f"{output.rstrip('/')}_bad_dates").count()}


def patient_elastic_net(spark: SparkSession, input: str, output: str) -> dict:
    """Train and evaluate the elastic-net classifier; saves model, label index and predictions."""
    parsed = split_complete_patients(read_patients(spark, input))
    n_excluded = parsed.rejected.count()
    index = C.label_index_table(parsed.valid, PATIENT_LABEL)
    _write(index, f"{output}/label_index")
    rows = C.with_indexed_label(parsed.valid, PATIENT_LABEL, spark.read.parquet(f"{output}/label_index"))
    data = C.assemble(C.with_test_flag(rows, [PATIENT_ID]), PATIENT_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_elastic_net(data.where(~F.col("is_test")))
    model.write().overwrite().save(f"{output}/model")
    scored = C.scored(model, data.where(F.col("is_test")))
    _write(scored.select(PATIENT_ID, "label", "margin", "probability", "prediction"), f"{output}/predictions")
    test = spark.read.parquet(f"{output}/predictions")
    counts = correct_counts(test, "label", "prediction").first()
    report = {
        "n_excluded": n_excluded,
        "n_train": data.where(~F.col("is_test")).count(),
        "n_test": counts["n_total"],
        "n_correct": counts["n_correct"],
        "auc_roc": curve_area(test, "margin", "label", "areaUnderROC"),
        "auc_pr": curve_area(test, "margin", "label", "areaUnderPR"),
    }
    data.unpersist()
    _write(spark.createDataFrame([report]), f"{output}/report")
    return report


def patient_lbfgs(spark: SparkSession, input: str, output: str) -> dict:
    """Train and evaluate the unpenalised, intercept-free classifier; saves the model."""
    rows = split_complete_patients(read_patients(spark, input)).valid.withColumn(
        "label", F.col(PATIENT_LABEL).cast("double"))
    data = C.assemble(C.with_test_flag(rows, [PATIENT_ID]), PATIENT_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.fit_unpenalised(data.where(~F.col("is_test")))
    model.write().overwrite().save(f"{output}/model")
    counts = correct_counts(model.transform(data.where(F.col("is_test"))), "label", "prediction").first()
    data.unpersist()
    report = {"n_test": counts["n_total"], "n_correct": counts["n_correct"], "accuracy": counts["accuracy"]}
    _write(spark.createDataFrame([report]), f"{output}/report")
    return report


def movie_recommender(spark: SparkSession, ratings: str, own: str, catalog: str, output: str) -> dict:
    """Fit ALS on ratings plus own ratings; save model, RMSE report and personal scores."""
    main = parse_rating_lines(read_lines(spark, ratings))
    mine = parse_rating_lines(read_lines(spark, own))
    _write(main.rejected.unionByName(mine.rejected), f"{output}/quarantine")
    combined = main.valid.unionByName(mine.valid)
    split = C.with_test_flag(combined, ["user_id", "movie_id"], R.SPLIT_SEED, R.TRAIN_WEIGHT)
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    model = R.fit_als(split.where(~F.col("is_test")))
    model.write().overwrite().save(f"{output}/model")
    row = rmse_with_drops(R.predict(model, split.where(F.col("is_test")))).first()
    titles = parse_catalog_lines(read_lines(spark, catalog)).valid.select("movie_id", "title")
    scores = R.predict(model, mine.valid).where(~F.isnan("prediction")).join(titles, "movie_id", "left")
    _write(scores.select("movie_id", "title", "rating", "prediction"), f"{output}/personal_scores")
    split.unpersist()
    report = {"rmse": row["rmse"], "n_scored": row["n_scored"], "n_dropped": row["n_dropped"]}
    _write(spark.createDataFrame([report]), f"{output}/report")
    return report


# Streaming jobs: each processes what is available in --input and stops;
# running it again with the same --checkpoint resumes where it stopped.
STREAM_JOBS = [
    "stream_word_counts", "stream_client_counts", "stream_hourly_post_counts",
    "stream_hourly_post_counts_watermarked", "stream_post_dedup", "stream_rating_ingest",
    "stream_invoice_baskets",
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[
        "word_frequency", "row_number_statistics", "hero_count_and_kills", "ingest_rating_lines",
        "ingest_movie_catalog", "ingest_record_lines", "ingest_patient_records", "post_analytics",
        "ingest_posts_json", "retail_basket_rules", "ingest_retail_csv", "patient_elastic_net",
        "patient_lbfgs", "movie_recommender", *STREAM_JOBS,
    ])
    parser.add_argument("--input", required=True, help="input path (for movie_recommender: rating lines)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--own", help="own rating lines (movie_recommender)")
    parser.add_argument("--catalog", help="catalog lines (movie_recommender)")
    parser.add_argument("--author", default="", help="author id (post_analytics)")
    parser.add_argument("--checkpoint", help="checkpoint folder (ingest_retail_csv and streaming jobs)")
    parser.add_argument("--format", default=None,
                        help="input format: csv (default) or parquet for retail inputs; "
                             "parquet (default), text, json or csv for streams")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    job = args.job
    if job == "movie_recommender":
        out = movie_recommender(spark, args.input, args.own, args.catalog, args.output)
    elif job == "post_analytics":
        out = post_analytics(spark, args.input, args.output, args.author)
    elif job == "ingest_posts_json":
        out = {"posts": ingest_posts_json(spark, args.input, args.output).count()}
    elif job == "retail_basket_rules":
        out = retail_basket_rules(spark, args.input, args.output, args.format or "csv")
    elif job in STREAM_JOBS:
        if not args.checkpoint:
            parser.error(f"{job} needs --checkpoint")
        getattr(streaming, job)(spark, args.input, args.output, args.checkpoint, fmt=args.format or "parquet")
        out = {"output": args.output}
    elif job == "ingest_retail_csv":
        out = ingest_retail_csv(spark, args.input, args.output, args.checkpoint or f"{args.output}_checkpoint",
                                args.format or "csv")
    else:
        out = globals()[job](spark, args.input, args.output)
    print(json.dumps(out, default=str))


if __name__ == "__main__":
    main()
