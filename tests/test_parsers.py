"""Line parsers: validity rules and quarantine on hand-made odd lines."""

from tessera.plans.numbers import row_statistics
from tessera.sources.parsers import (
    parse_catalog_lines,
    parse_number_lines,
    parse_rating_lines,
    parse_record_lines,
)


def _lines(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "line string")


def test_number_lines_validity_and_statistics(spark):
    # Made-up integer lines, some deliberately malformed.
    lines = ["8 15 2 6", "4 11 6", "20 20 7", "14 0", "3 7 ", " 3 7", "3  7", "", "x7 2", "4.5", "1e3 1",
             "2147483647 2147483647", "-10 -3 5", "2147483648", "+5 007", "6\r", "6\n"]
    parsed = parse_number_lines(_lines(spark, lines))
    rows = {r["line"]: r for r in row_statistics(parsed.valid).collect()}
    assert set(rows) == {"8 15 2 6", "4 11 6", "20 20 7", "14 0", "3 7 ", "2147483647 2147483647", "-10 -3 5", "+5 007"}
    assert rows["8 15 2 6"]["total"] == 31 and rows["8 15 2 6"]["sum_mult5"] == 15
    assert rows["4 11 6"]["sum_mult5"] == 0
    assert rows["14 0"]["min_num"] == 0 and rows["14 0"]["sum_mult5"] == 0
    assert rows["20 20 7"]["distinct_nums"] == [20, 7] and rows["20 20 7"]["sum_mult5"] == 40
    assert rows["2147483647 2147483647"]["total"] == 4294967294
    assert rows["-10 -3 5"]["sum_mult5"] == -5 and rows["-10 -3 5"]["max_num"] == 5
    assert rows["+5 007"]["nums"] == [5, 7]
    assert parsed.rejected.count() == len(lines) - 8


def test_record_lines(spark):
    # Made-up records, some deliberately malformed.
    lines = ["1;night lark;25", "2;night lark ;5", "3;Night Lark;-4", "4;x;", "5;x", "6;x;abc",
             "7;x;5;extra", "8;;3", "9;x;99999999999", "a;b;c;d"]
    parsed = parse_record_lines(_lines(spark, lines))
    got = sorted((r["record_id"], r["name"], r["kills"]) for r in parsed.valid.collect())
    assert got == [("1", "night lark", 25), ("2", "night lark ", 5), ("3", "Night Lark", -4),
                   ("7", "x", 5), ("8", "", 3)]
    assert parsed.valid.count() + parsed.rejected.count() == len(lines)


def test_rating_lines(spark):
    # Made-up rating lines, some deliberately malformed.
    lines = ["1::10::5::1600000000", "1::10::5::1600000000", "0::7::0::1700000000::Film: Part (1999)",
             "2::3::4.5::1600000001::", "", "1::2", "NA", "1::2::::1600000000", "1::2::four::1",
             "1;2;3;4", "1::2::3::x", "99999999999::2::3::4", "-1::2::3::-4"]
    parsed = parse_rating_lines(_lines(spark, lines))
    got = sorted(tuple(r) for r in parsed.valid.collect())
    assert got == sorted([(1, 10, 5.0, 1600000000), (1, 10, 5.0, 1600000000), (0, 7, 0.0, 1700000000),
                          (2, 3, 4.5, 1600000001), (-1, 2, 3.0, -4)])
    assert parsed.rejected.count() == 8


def test_catalog_keeps_one_row_per_id_and_exact_titles(spark):
    # Made-up catalog lines, two of them malformed.
    lines = ["1::Quiva: The Return (2001)::Drama|Comedy", "2::Élan, The (1950)::(no genres listed)",
             "3::No Genres (1999)", "x::Bad::Drama", "4", "1::Another (2002)::Drama"]
    parsed = parse_catalog_lines(_lines(spark, lines))
    got = {r["movie_id"]: (r["title"], r["genres"]) for r in parsed.valid.collect()}
    assert got == {
        1: ("Quiva: The Return (2001)", ["Drama", "Comedy"]),
        2: ("Élan, The (1950)", ["(no genres listed)"]),
        3: ("No Genres (1999)", []),
    }
    assert parsed.rejected.count() == 2
