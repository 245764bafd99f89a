"""Single-space tokenising, Java-style splitting and word counts on hand-made lines."""

from pyspark.sql import functions as F

from tessera.functions.text import split_like_java, split_on_space
from tessera.operators.counting import top_k
from tessera.plans.text import word_counts_of


def _tokens(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r["t"] for r in df.select(split_on_space(F.col("line")).alias("t")).collect()]


def test_space_split_keeps_leading_and_inner_empties_and_drops_trailing(spark):
    got = _tokens(spark, ["A B", " A", "A  B", "A B  ", "", "   ", "A\tB ", "HEART."])
    assert got == [["A", "B"], ["", "A"], ["A", "", "B"], ["A", "B"], [""], [], ["A\tB"], ["HEART."]]


def test_java_split_on_multichar_separator(spark):
    df = spark.createDataFrame([("a:::",), ("1::2::",), ("",), ("::::",), ("x::y::z",)], "s string")
    got = [r["p"] for r in df.select(split_like_java(F.col("s"), "::").alias("p")).collect()]
    assert got == [["a", ":"], ["1", "2"], [""], [], ["x", "y", "z"]]


def test_null_line_gives_null_tokens(spark):
    assert _tokens(spark, [None]) == [None]


def test_word_counts_keep_case_punctuation_and_empty_tokens(spark):
    lines = ["Description", "RED HEART", "RED HEART.", "red  box ", "", "   "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["word"]: r["cnt"] for r in word_counts_of(df).collect()}
    assert got == {"Description": 1, "RED": 2, "HEART": 1, "HEART.": 1, "red": 1, "": 2, "box": 1}
    assert sum(got.values()) == 9


def test_top_k_breaks_ties_by_key_and_ranks_consecutively(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, cnt long")
    got = top_k(df, 3, [F.col("cnt").desc(), F.col("word").asc()], "word_rank").collect()
    assert [(r["word"], r["word_rank"]) for r in got] == [("c", 1), ("a", 2), ("b", 3)]
