"""Streaming jobs resume after a stop without losing or double-counting input."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.merge import merge_batch_into_table, read_merged_table
from tessera.plans.text import word_counts_of
from tessera.sources.lines import read_table
from tessera.streaming import jobs as S


def _write_parts(df, folder, n):
    parts = df.withColumn("_p", F.abs(F.xxhash64("line")) % n)
    for i in range(n):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_word_counts_survive_a_restart(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "text_lines")
    src = f"{scratch_dir}/src"
    _write_parts(lines, f"{scratch_dir}/staging", 4)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i in range(2):
        spark.read.parquet(f"{scratch_dir}/staging/part{i}").write.mode("append").parquet(src)
    S.stream_word_counts(spark, src, out, ck, max_files_per_trigger=1)
    S.stream_word_counts(spark, src, out, ck, max_files_per_trigger=1)
    for i in range(2, 4):
        spark.read.parquet(f"{scratch_dir}/staging/part{i}").write.mode("append").parquet(src)
    S.stream_word_counts(spark, src, out, ck, max_files_per_trigger=1)
    got = {r["word"]: r["cnt"] for r in S.read_keyed_updates(spark, out, ["word"]).collect()}
    want = {r["word"]: r["cnt"] for r in word_counts_of(lines).collect()}
    assert got == want


def test_rating_ingest_puts_every_line_in_one_sink_once(spark, scratch_dir):
    # Made-up rating lines, some deliberately malformed.
    lines = ["1::2::3::4", "1::2::3::4", "bad", "5::6::7.5::8::title", "", "1::x::3::4"]
    src = f"{scratch_dir}/src"
    for i, chunk in enumerate([lines[:3], lines[3:]]):
        spark.createDataFrame([(x,) for x in chunk], "line string").coalesce(1).write.mode("append").parquet(src)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.stream_rating_ingest(spark, src, out, ck, max_files_per_trigger=1)
    S.stream_rating_ingest(spark, src, out, ck, max_files_per_trigger=1)
    valid = spark.read.parquet(f"{out}/valid").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert (valid, bad) == (3, 3)


def test_invoice_baskets_update_when_more_lines_arrive(spark, scratch_dir):
    schema = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, " \
             "unit_price double, customer_id int, country string"
    first = [("1", "B", None, 1, "1/1/2022 1:00", 1.0, None, "UK"), ("2", "A", None, 1, "1/1/2022 1:00", 1.0, 1, "UK")]
    later = [("1", "A", None, 1, "1/1/2022 1:00", 1.0, None, "UK"), ("1", "B", None, 1, "1/1/2022 1:00", 1.0, None, "UK")]
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    S.stream_invoice_baskets(spark, src, out, ck)
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(src)
    S.stream_invoice_baskets(spark, src, out, ck)
    got = {r["invoice_no"]: r["items"] for r in S.read_keyed_updates(spark, out, ["invoice_no"]).collect()}
    assert got == {"1": ["A", "B"], "2": ["A"]}


def test_watermarked_hours_drop_rows_beyond_the_lateness_bound(spark, scratch_dir):
    """A row later than the bound is dropped; windows are emitted once, when closed.

    Spark checks lateness against the watermark of the previous micro-batch,
    so the late row arrives in a third file, after the watermark has moved.
    """
    # Made-up posts: the third file carries one post five hours late.
    def post(pid, t):
        return (pid, "post", t, None, None, "x", None, 0)

    files = [
        [post("1", "2022-01-01T08:10:00.000Z"), post("2", "2022-01-01T08:20:00.000Z"),
         post("3", "2022-01-01T10:05:00.000Z")],
        [post("5", "2022-01-01T13:00:00.000Z")],
        [post("4", "2022-01-01T05:30:00.000Z"), post("6", "2022-01-01T08:50:00.000Z")],
    ]
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for rows in files:
        spark.createDataFrame(rows, S.POST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.stream_hourly_post_counts_watermarked(spark, src, out, ck, lateness="2 hours", max_files_per_trigger=1)
    got = sorted((r["window_start"].hour, r["n_rows"]) for r in spark.read.parquet(out).collect())
    assert got == [(8, 3), (10, 1)]


def test_stream_source_reads_a_folder_named_like_a_file(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "text_lines")
    folder = f"{scratch_dir}/text_lines.parquet"
    lines.repartition(3).write.parquet(folder)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    S.stream_word_counts(spark, folder, out, ck)
    got = {r["word"]: r["cnt"] for r in S.read_keyed_updates(spark, out, ["word"]).collect()}
    assert got == {r["word"]: r["cnt"] for r in word_counts_of(lines).collect()}


def test_post_dedup_writes_each_id_once_across_batches_and_restarts(spark, scratch_dir):
    # Made-up posts: the later files redeliver ids already seen.
    def post(pid):
        return (pid, "post", "2022-01-01T08:10:00.000Z", None, None, f"body {pid}", None, 0)

    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    files = [[post("1"), post("2"), post("2")], [post("2"), post("3")], [post("1"), post("3"), post("4")]]
    for rows in files[:2]:
        spark.createDataFrame(rows, S.POST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.stream_post_dedup(spark, src, out, ck, max_files_per_trigger=1)
    S.stream_post_dedup(spark, src, out, ck, max_files_per_trigger=1)
    spark.createDataFrame(files[2], S.POST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.stream_post_dedup(spark, src, out, ck, max_files_per_trigger=1)
    ids = sorted(r["id"] for r in spark.read.parquet(out).collect())
    assert ids == ["1", "2", "3", "4"]


def test_latest_ratings_count_no_line_twice_after_a_failed_batch(spark, scratch_dir, monkeypatch):
    # Made-up rating lines; the same line comes in two files.
    files = [["1::2::3::4", "bad"], ["1::2::3::4", "5::6::7.5::8"], ["1::2::1::3"]]
    src, table, ck = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    for lines in files:
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(src)
    merged = []

    def stops_after_merging(batch, path, batch_id):
        merge_batch_into_table(batch, path, batch_id)
        merged.append(batch_id)
        if len(merged) == 2:
            raise RuntimeError("stopped inside a batch")

    monkeypatch.setattr(S, "merge_batch_into_table", stops_after_merging)
    with pytest.raises(Exception, match="stopped inside a batch"):
        S.stream_rating_latest(spark, src, table, ck, max_files_per_trigger=1)
    S.stream_rating_latest(spark, src, table, ck, max_files_per_trigger=1)
    assert merged == ["0", "1", "1", "2"]
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["n_seen"]) for r in read_merged_table(spark, table).collect()}
    assert got == {(1, 2): (3.0, 3), (5, 6): (7.5, 1)}


def test_keyed_sinks_fold_old_batches_into_a_base(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "BATCHES_PER_BASE", 2)
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "checkpoint"))
    for lines in (["a b"], ["a"], ["c a"], ["b"], ["d"]):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("append").parquet(source)
        S.stream_word_counts(spark, source, out, checkpoint)
    assert sorted(S.child_names(spark, f"{out}/{S.BASES}")) == ["1", "3"]
    assert {r["word"]: r["cnt"] for r in S.read_keyed_updates(spark, out, ["word"]).collect()} == {"a": 3, "b": 2, "c": 1, "d": 1}


def test_a_month_gets_a_bounded_number_of_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(S, "TASKS_PER_MONTH", 2)
    # Made-up shop lines of two months in many small files.
    rows = [(str(i), "A", None, 1, f"{1 + i % 2}/3/2022 9:00", 1.0, 1, "x") for i in range(60)]
    spark.createDataFrame(rows, S.RETAIL_SCHEMA).repartition(12).write.parquet(f"{scratch_dir}/in")
    S.stream_retail_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", fmt="parquet")
    table = spark.read.parquet(f"{scratch_dir}/out")
    assert table.count() == 60 and len(table.inputFiles()) <= 4
