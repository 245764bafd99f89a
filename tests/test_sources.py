"""Readers round-trip text, CSV and JSON written from the Parquet tables."""


from tessera.jobs import ingest_posts_json
from tessera.sources.lines import read_lines, read_table
from tessera.sources.posts import read_posts_json
from tessera.sources.retail import RETAIL_COLUMNS, read_retail, with_invoice_time


def test_text_lines_round_trip(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "text_lines")
    lines.write.text(f"{scratch_dir}/text")
    back = read_lines(spark, f"{scratch_dir}/text")
    assert sorted(r["line"] for r in back.collect()) == sorted(r["line"] for r in lines.collect())


def test_retail_csv_round_trip_with_declared_schema(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "retail_lines")
    writer = lines.write.option("header", True).option("sep", ";")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(f"{scratch_dir}/csv")
    back = read_retail(spark, f"{scratch_dir}/csv")
    assert back.columns == RETAIL_COLUMNS
    assert back.exceptAll(lines.select(*RETAIL_COLUMNS)).count() == 0
    assert lines.select(*RETAIL_COLUMNS).exceptAll(back).count() == 0


def test_invoice_time_parses_unpadded_dates_and_rejects_bad_ones(spark):
    df = spark.createDataFrame([("12/1/2021 8:04",), ("7/14/2023 16:05",), ("2/30/2022 1:00",), ("junk",)], "invoice_date string")
    got = [(r["invoice_ts"], r["invoice_month"]) for r in with_invoice_time(df).collect()]
    assert str(got[0][0]) == "2021-12-01 08:04:00" and str(got[0][1]) == "2021-12-01"
    assert str(got[1][1]) == "2023-07-01"
    assert got[2] == (None, None) and got[3] == (None, None)


def test_posts_json_round_trip_keeps_nested_values(spark, sf_small, scratch_dir):
    posts = read_table(spark, sf_small, "posts")
    posts.write.json(f"{scratch_dir}/json")
    back = read_posts_json(spark, f"{scratch_dir}/json")
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0
    table = ingest_posts_json(spark, f"{scratch_dir}/json", f"{scratch_dir}/table")
    assert table.count() == posts.select("id").distinct().count()
    table.write.json(f"{scratch_dir}/again")
    again = spark.read.schema(table.schema).json(f"{scratch_dir}/again")
    assert again.exceptAll(table).count() == 0
