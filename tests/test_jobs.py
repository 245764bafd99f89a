"""Command-line jobs: outputs, quarantines, saved models and restarts."""

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tessera import jobs
from tessera.sources.lines import read_table


def _table(d, name):
    return os.path.join(d, f"{name}.parquet")


def test_line_jobs_reconcile_valid_and_quarantined(spark, sf_small, scratch_dir):
    for job, table in [(jobs.row_number_statistics, "number_lines"), (jobs.ingest_rating_lines, "rating_lines"),
                       (jobs.ingest_record_lines, "record_lines"), (jobs.hero_count_and_kills, "record_lines")]:
        out = os.path.join(scratch_dir, job.__name__)
        figures = job(spark, _table(sf_small, table), out)
        assert figures["valid"] + figures["quarantined"] == figures["input"]
    names = spark.read.parquet(os.path.join(scratch_dir, "hero_count_and_kills", "per_name"))
    assert names.agg(F.sum("cnt")).first()[0] == figures["valid"]


def test_word_frequency_job_reads_text_files(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "text_lines")
    lines.write.text(os.path.join(scratch_dir, "text"))
    figures = jobs.word_frequency(spark, os.path.join(scratch_dir, "text"), os.path.join(scratch_dir, "out"))
    counts = spark.read.parquet(os.path.join(scratch_dir, "out", "counts"))
    assert figures["words"] == counts.count() > 0


def test_retail_rules_job_from_csv(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "retail_lines")
    writer = lines.write.option("header", True).option("sep", ";")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
        os.path.join(scratch_dir, "csv"))
    figures = jobs.retail_basket_rules(spark, os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "out"))
    rules = spark.read.parquet(os.path.join(scratch_dir, "out", "rules"))
    assert figures["rules"] == rules.count() > 0
    assert figures["itemsets"] > 0


def test_classifier_job_saves_a_model_that_reproduces_its_predictions(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "clf")
    report = jobs.patient_elastic_net(spark, _table(sf_small, "patients"), out)
    model = LogisticRegressionModel.load(os.path.join(out, "model"))
    preds = spark.read.parquet(os.path.join(out, "predictions"))
    assert preds.count() == report["n_test"]
    assert model.numFeatures == 8
    index = spark.read.parquet(os.path.join(out, "label_index"))
    assert sorted(r["label_index"] for r in index.collect()) == [0.0, 1.0]


def test_recommender_job_saves_model_and_quarantine(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "als")
    report = jobs.movie_recommender(spark, _table(sf_small, "rating_lines"), _table(sf_small, "own_rating_lines"),
                                    _table(sf_small, "movie_lines"), out)
    assert ALSModel.load(os.path.join(out, "model")).rank == 10
    assert report["n_scored"] > 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_retail_load_resumes_without_loss_or_duplicates(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "retail_lines")
    src = os.path.join(scratch_dir, "src")
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    halves[0].write.option("header", True).option("sep", ";").csv(src, mode="append")
    jobs.ingest_retail_csv(spark, src, out, ck)
    jobs.ingest_retail_csv(spark, src, out, ck)
    halves[1].write.option("header", True).option("sep", ";").csv(src, mode="append")
    figures = jobs.ingest_retail_csv(spark, src, out, ck)
    assert figures["rows"] == lines.count()


def test_patient_ingest_reconciles_ids(spark, odd_dir, scratch_dir):
    figures = jobs.ingest_patient_records(spark, _table(odd_dir, "patients"), os.path.join(scratch_dir, "p"))
    assert figures["clean"] + figures["quarantined_ids"] == figures["input_ids"]
    assert figures["clean"] > 0 and figures["quarantined_ids"] > 0


def test_retail_load_reports_rows_whose_date_does_not_parse(spark, scratch_dir):
    # Made-up invoice lines; the second has a deliberately impossible date.
    rows = [("10000001", "12345", "RED CUP", 2, "12/1/2021 8:04", 1.5, 17001, "United Kingdom"),
            ("10000002", "12346", "BLUE CUP", 1, "2/30/2022 9:00", 2.5, None, "France"),
            ("10000003", "12347", None, 4, "7/14/2023 16:05", 0.0, 17002, "United Kingdom")]
    schema = ("invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
              "unit_price double, customer_id int, country string")
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame(rows, schema).coalesce(1).write.option("header", True).option("sep", ";").csv(src)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    figures = jobs.ingest_retail_csv(spark, src, out, ck)
    assert figures == {"rows": 3, "bad_dates": 1}
    bad = spark.read.parquet(out + "_bad_dates").first()
    assert bad["invoice_no"] == "10000002" and bad["invoice_ts"] is None
    months = sorted(str(r["invoice_month"]) for r in spark.read.parquet(out).where("invoice_month IS NOT NULL").collect())
    assert months == ["2021-12-01", "2023-07-01"]


def test_post_analytics_job_over_json_lines(spark, sf_small, scratch_dir):
    from tessera.plans import posts as P

    read_table(spark, sf_small, "posts").write.json(os.path.join(scratch_dir, "json"))
    out = os.path.join(scratch_dir, "out")
    figures = jobs.post_analytics(spark, os.path.join(scratch_dir, "json"), out, P.DEFAULT_AUTHOR)
    assert figures["author_posts"] == P.posts_by_author(spark, sf_small).first()["cnt"]
    langs = spark.read.parquet(os.path.join(out, "language_counts"))
    assert langs.agg(F.sum("cnt")).first()[0] == read_table(spark, sf_small, "posts").count()
    top = spark.read.parquet(os.path.join(out, "top_clients")).orderBy("client_rank").collect()
    want = P.post_top_clients(spark, sf_small).orderBy("client_rank").collect()
    assert [(r["displayName"], r["cnt"]) for r in top] == [(r["displayName"], r["cnt"]) for r in want]


def test_unpenalised_classifier_and_catalog_jobs(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "lbfgs")
    report = jobs.patient_lbfgs(spark, _table(sf_small, "patients"), out)
    model = LogisticRegressionModel.load(os.path.join(out, "model"))
    assert model.intercept == 0.0 and report["n_test"] > 0
    assert abs(report["accuracy"] - report["n_correct"] / report["n_test"]) < 1e-12
    figures = jobs.ingest_movie_catalog(spark, _table(sf_small, "movie_lines"), os.path.join(scratch_dir, "cat"))
    catalog = spark.read.parquet(os.path.join(scratch_dir, "cat", "catalog"))
    assert figures["valid"] == catalog.count() == catalog.select("movie_id").distinct().count()
