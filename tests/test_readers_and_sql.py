"""CSV inference, labelled-point lines and SQL on a view."""

import os

from pyspark.sql import functions as F

from tessera.operators.sql import sql_on_view
from tessera.plans.posts import posts_by_author
from tessera.sources.lines import read_lines_below_header, read_table
from tessera.sources.parsers import parse_labeled_points
from tessera.sources.patients import PATIENT_FEATURES
from tessera.sources.tables import read_csv, read_json


def test_csv_with_spaces_in_names_and_inferred_types(spark, sf_small, scratch_dir):
    patients = read_table(spark, sf_small, "patients").drop("patient_id").dropna()
    spaced = patients.select(*[F.col(c).alias(c.replace("_", " ")) for c in patients.columns])
    spaced.coalesce(1).write.option("header", True).csv(os.path.join(scratch_dir, "csv"))
    back = read_csv(spark, os.path.join(scratch_dir, "csv"))
    assert back.columns == spaced.columns
    types = dict(back.dtypes)
    assert types["glucose"] == "int" and types["body mass index"] == "double"
    assert back.exceptAll(spaced).count() == 0


def test_labelled_points_with_header_and_bad_lines(spark, scratch_dir):
    # Made-up measurement lines: a header, a short line, a non-numeric field, and a second line like the header.
    text = ["pregnancy,glucose,a,b,c,d,e,age,diabet", "4,117,68,31,90,30.2,0.418,37,1",
            "2,93,61,24,0,25.4,0.266,28,0", "2,93", "NA,NA,NA,NA,NA,NA,NA,NA,NA", "x,1,2,3,4,5,6,7,1", "",
            "pregnancy,glucose,a,b,c,d,e,age,diabet"]
    path = os.path.join(scratch_dir, "points.csv")
    for lines in (text, text[:1]):
        spark.createDataFrame([(t,) for t in lines], "line string").coalesce(1).write.mode("append").text(path)
    parsed = parse_labeled_points(read_lines_below_header(spark, path))
    rows = sorted((r["label"], r["features"]) for r in parsed.valid.collect())
    assert rows == [(0.0, [2.0, 93.0, 61.0, 24.0, 0.0, 25.4, 0.266, 28.0]),
                    (1.0, [4.0, 117.0, 68.0, 31.0, 90.0, 30.2, 0.418, 37.0])]
    assert sorted(r["line"] for r in parsed.rejected.collect()) == [
        "", "2,93", "NA,NA,NA,NA,NA,NA,NA,NA,NA", text[0], "x,1,2,3,4,5,6,7,1"]
    assert len(PATIENT_FEATURES) == 8


def test_sql_on_view_matches_the_dataframe_query(spark, sf_small):
    posts = read_table(spark, sf_small, "posts")
    author = "id:chirp.example:2000000000"
    got = sql_on_view(posts, "posts_view", "SELECT count(*) AS cnt FROM posts_view WHERE actor.id = :author",
                      author=author).first()["cnt"]
    assert got == posts_by_author(spark, sf_small, author).first()["cnt"] > 0


def test_json_with_inferred_schema_keeps_nested_nulls(spark, sf_small, scratch_dir):
    posts = read_table(spark, sf_small, "posts")
    posts.write.json(os.path.join(scratch_dir, "json"))
    back = read_json(spark, os.path.join(scratch_dir, "json"))
    assert back.count() == posts.count()
    assert back.where(F.col("actor").isNull()).count() == posts.where(F.col("actor").isNull()).count()
    langs = back.groupBy(F.col("actor.languages").alias("l")).count().count()
    assert langs == posts.groupBy(F.col("actor.languages").alias("l")).count().count()
