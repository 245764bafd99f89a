"""Batch merges: latest rating per key and insert-if-absent posts."""

from pathlib import Path

import pytest

from tessera.operators import merge


# Made-up ratings: repeats, a tie on time and a re-rating.
RATINGS = [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (1, 10, 2.0, 200), (1, 10, 4.0, 200),
           (2, 10, 5.0, 50), (2, 11, 1.0, 70), (2, 11, 0.0, 60)]


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts long")


def _as_dict(df):
    return {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"], r["n_seen"]) for r in df.collect()}


def test_latest_rating_wins_with_greater_rating_on_equal_time(spark):
    got = _as_dict(merge.latest_ratings(_ratings(spark, RATINGS)))
    assert got == {(1, 10): (4.0, 200, 4), (2, 10): (5.0, 50, 1), (2, 11): (1.0, 70, 2)}


def test_merge_is_independent_of_batches_and_repeats_are_no_ops(spark, scratch_dir):
    whole = _as_dict(merge.latest_ratings(_ratings(spark, RATINGS)))
    table = f"{scratch_dir}/ratings"
    for name, part in [("c", RATINGS[4:]), ("a", RATINGS[:2]), ("b", RATINGS[2:4]), ("a", RATINGS[:2])]:
        merge.merge_batch_into_table(_ratings(spark, part), table, name)
    assert _as_dict(merge.read_merged_table(spark, table)) == whole


def test_equal_rows_in_two_batches_both_count(spark, scratch_dir):
    table = f"{scratch_dir}/ratings"
    assert merge.merge_batch_into_table(_ratings(spark, RATINGS[:1]), table, "first")
    assert merge.merge_batch_into_table(_ratings(spark, RATINGS[:1]), table, "second")
    assert not merge.merge_batch_into_table(_ratings(spark, RATINGS[:1]), table, "first")
    assert _as_dict(merge.read_merged_table(spark, table)) == {(1, 10): (3.0, 100, 2)}


def test_late_and_repeated_batches_after_a_compaction(spark, scratch_dir):
    whole = _as_dict(merge.latest_ratings(_ratings(spark, RATINGS)))
    table = f"{scratch_dir}/ratings"
    merge.merge_batch_into_table(_ratings(spark, RATINGS[3:]), table, "2")
    assert merge.compact_table(spark, table) == 1
    merge.merge_batch_into_table(_ratings(spark, RATINGS[3:]), table, "2")
    merge.merge_batch_into_table(_ratings(spark, RATINGS[:3]), table, "1")
    assert _as_dict(merge.read_merged_table(spark, table)) == whole
    assert merge.compact_table(spark, table) == 2
    merge.merge_batch_into_table(_ratings(spark, RATINGS[:3]), table, "1")
    assert _as_dict(merge.read_merged_table(spark, table)) == whole


def test_a_damaged_list_of_parts_is_an_error(spark, scratch_dir):
    table = f"{scratch_dir}/ratings"
    merge.merge_batch_into_table(_ratings(spark, RATINGS), table, "1")
    # Made-up damage: a file that is not Parquet.
    Path(f"{table}/parts/part-broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge.read_merged_table(spark, table)


def test_insert_if_absent_keeps_one_row_per_id(spark, scratch_dir):
    store = f"{scratch_dir}/posts"
    rows = [("a", "x"), ("b", "y"), ("a", "x"), ("c", "z")]
    df = spark.createDataFrame(rows, "id string, body string")
    assert merge.insert_if_absent(df.limit(2), store) == 2
    assert merge.insert_if_absent(df, store) == 1
    assert merge.insert_if_absent(df, store) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(store).collect())
    assert got == [("a", "x"), ("b", "y"), ("c", "z")]


def test_reading_a_table_that_was_never_written_is_an_error(spark, scratch_dir):
    with pytest.raises(ValueError):
        merge.read_merged_table(spark, f"{scratch_dir}/missing")
