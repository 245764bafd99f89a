"""Property tests: Spark expressions against plain-Python models of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import split_like_java, split_on_space
from tessera.plans.numbers import row_statistics
from tessera.sources.parsers import parse_number_lines


def java_split(s: str, sep: str) -> list[str]:
    """``String.split`` with a literal separator: no match keeps the input, trailing empties go."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXT = st.lists(st.text(alphabet="ab: \té", max_size=12), min_size=1, max_size=40)
QUICK = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@QUICK
@given(TEXT)
def test_space_split_matches_java(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, s string")
    got = [r["t"] for r in df.orderBy("i").select(split_on_space(F.col("s")).alias("t")).collect()]
    assert got == [java_split(x, " ") for x in lines]


@QUICK
@given(TEXT)
def test_double_colon_split_matches_java(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, s string")
    got = [r["t"] for r in df.orderBy("i").select(split_like_java(F.col("s"), "::").alias("t")).collect()]
    assert got == [java_split(x, "::") for x in lines]


INT32 = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)


@QUICK
@given(st.lists(st.lists(INT32, min_size=1, max_size=8), min_size=1, max_size=30))
def test_row_statistics_match_python(spark, rows):
    lines = [" ".join(str(x) for x in r) for r in rows]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["line"]: r for r in row_statistics(parse_number_lines(df).valid).collect()}
    for r, line in zip(rows, lines):
        g = got[line]
        assert g["total"] == sum(r)
        assert g["sum_mult5"] == sum(x for x in r if x % 5 == 0)
        assert (g["max_num"], g["min_num"]) == (max(r), min(r))
        assert g["distinct_nums"] == list(dict.fromkeys(r))
