"""Parsers for the delimited line formats.

All parsing is done with built-in Column expressions so that it runs
inside the JVM, is pipelined with the scan, and never raises on bad
input: a line either yields a typed row or goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import is_decimal_text, is_finite_text, is_int32_text, is_int64_text
from tessera.functions.text import split_like_java, split_on_space
from tessera.sources.lines import Parsed

# Separators of the line formats.
RATING_SEPARATOR = "::"
RECORD_SEPARATOR = ";"
GENRE_SEPARATOR = r"\|"


def _split(lines: DataFrame, sep: str) -> DataFrame:
    return lines.select("line", split_like_java(F.col("line"), sep).alias("_f"))


def _field(i: int):
    return F.get(F.col("_f"), i)


def rating_line_is_valid():
    """Validity rule of ``user::movie::rating::timestamp[::title]`` lines.

    Expects the split fields in column ``_f``.
    """
    return (
        (F.size("_f") >= 4)
        & is_int32_text(_field(0))
        & is_int32_text(_field(1))
        & is_decimal_text(_field(2))
        & is_int64_text(_field(3))
    )


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """Parse rating lines into ``user_id, movie_id, rating, ts``.

    A line is cut at ``::`` with empty trailing pieces dropped; it needs at
    least four fields: 32-bit user and movie ids, a decimal rating and a
    64-bit Unix timestamp.  Later fields (a title) are ignored.  Repeated
    lines give repeated rows; nothing is de-duplicated.
    """
    parsed = _split(lines, RATING_SEPARATOR).withColumn("_ok", rating_line_is_valid())
    valid = parsed.where("_ok").select(
        _field(0).try_cast("int").alias("user_id"),
        _field(1).try_cast("int").alias("movie_id"),
        _field(2).try_cast("float").alias("rating"),
        _field(3).try_cast("bigint").alias("ts"),
    )
    return Parsed(valid, parsed.where(~F.col("_ok")).select("line"))


def catalog_line_is_valid():
    """A catalog line needs an integer movie id and a title field."""
    return (F.size("_f") >= 2) & is_int32_text(_field(0))


def parse_catalog_lines(lines: DataFrame) -> Parsed:
    """Parse ``movie::title::genres`` lines into ``movie_id, title, genres``.

    The title is kept exactly as written.  Genres are cut at ``|`` in
    written order; a missing field gives an empty list.  The result has one
    row per movie id: should an id repeat, the row with the greatest title
    is kept, so joins against the catalog never multiply rows.
    """
    parsed = _split(lines, RATING_SEPARATOR).withColumn("_ok", catalog_line_is_valid())
    genres = F.when(_field(2).isNull(), F.array().cast("array<string>")).otherwise(
        split_like_java(_field(2), GENRE_SEPARATOR)
    )
    rows = parsed.where("_ok").select(
        _field(0).try_cast("int").alias("movie_id"),
        F.struct(_field(1).alias("title"), genres.alias("genres")).alias("_v"),
    )
    valid = rows.groupBy("movie_id").agg(F.max("_v").alias("_v")).select("movie_id", "_v.title", "_v.genres")
    return Parsed(valid, parsed.where(~F.col("_ok")).select("line"))


def parse_number_lines(lines: DataFrame) -> Parsed:
    """Parse space-separated integer rows into ``line, nums``.

    Cut at single spaces (trailing empty pieces dropped); valid when at
    least one piece remains and each is a 32-bit base-10 integer, so a
    leading or doubled space invalidates the line.
    """
    tokens = split_on_space(F.col("line"))
    parsed = lines.select("line", tokens.alias("_t")).withColumn(
        "_ok",
        F.coalesce((F.size("_t") > 0) & F.forall("_t", lambda t: is_int32_text(t)), F.lit(False)),
    )
    valid = parsed.where("_ok").select(
        "line", F.transform("_t", lambda t: t.try_cast("int")).alias("nums")
    )
    return Parsed(valid, parsed.where(~F.col("_ok")).select("line"))


def record_line_is_valid():
    """A record needs three fields, the third a 32-bit integer."""
    return (F.size("_f") >= 3) & is_int32_text(_field(2))


def parse_record_lines(lines: DataFrame) -> Parsed:
    """Parse ``id;name;kills`` records into ``record_id, name, kills``.

    Names are kept exactly (no trimming or case change); later fields are
    ignored.
    """
    parsed = _split(lines, RECORD_SEPARATOR).withColumn("_ok", record_line_is_valid())
    valid = parsed.where("_ok").select(
        _field(0).alias("record_id"),
        _field(1).alias("name"),
        _field(2).try_cast("int").alias("kills"),
    )
    return Parsed(valid, parsed.where(~F.col("_ok")).select("line"))


def line_validity(lines: DataFrame, kind: str) -> DataFrame:
    """``line`` and ``ok``: whether each line passes the rule of ``kind``.

    ``kind`` is one of ``rating``, ``catalog``, ``number`` or ``record``.
    """
    if kind == "number":
        tokens = split_on_space(F.col("line"))
        ok = F.coalesce((F.size(tokens) > 0) & F.forall(tokens, lambda t: is_int32_text(t)), F.lit(False))
        return lines.select("line", ok.alias("ok"))
    sep, rule = {
        "rating": (RATING_SEPARATOR, rating_line_is_valid),
        "catalog": (RATING_SEPARATOR, catalog_line_is_valid),
        "record": (RECORD_SEPARATOR, record_line_is_valid),
    }[kind]
    return _split(lines, sep).select("line", F.coalesce(rule(), F.lit(False)).alias("ok"))


def parse_labeled_points(lines: DataFrame, n_features: int = 8, sep: str = ",") -> Parsed:
    """Parse comma-separated numeric lines into ``label`` and ``features`` (array of doubles).

    Fields ``0 .. n_features-1`` are the features and the next field is the
    label.  Lines with too few fields or a non-numeric field are quarantined.
    """
    parts = F.split(F.col("line"), sep, -1)
    fields = F.slice(parts, 1, n_features + 1)
    numeric = F.forall(fields, is_finite_text)
    ok = F.coalesce((F.size(parts) >= n_features + 1) & numeric, F.lit(False))
    parsed = lines.select("line", parts.alias("_p"), ok.alias("_ok"))
    valid = parsed.where("_ok").select(
        F.get(F.col("_p"), n_features).try_cast("double").alias("label"),
        F.transform(F.slice("_p", 1, n_features), lambda x: x.try_cast("double")).alias("features"),
    )
    return Parsed(valid, parsed.where(~F.col("_ok")).select("line"))
