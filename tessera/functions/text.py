"""Tokenising with the rules of ``java.lang.String.split``.

Java's ``split`` keeps leading and inner empty pieces, drops empty pieces
at the end, maps the empty string to ``[""]`` and maps a string made only
of separators to ``[]``.  Spark's ``split`` keeps trailing empty pieces, so
both helpers below trim them with built-in expressions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_like_java(col: Column, pattern: str) -> Column:
    """Split ``col`` on the regular expression ``pattern`` like Java does.

    Works for any separator, including multi-character ones such as
    ``::`` where stripping a suffix with a regex would mis-handle ``:::``.
    A NULL input gives NULL.
    """
    parts = F.split(col, pattern, -1)
    last_non_empty = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0)))
    )
    return F.when(col == F.lit(""), F.array(F.lit(""))).otherwise(
        F.slice(parts, 1, last_non_empty)
    )


def split_on_space(col: Column) -> Column:
    """Split on each single U+0020 space, Java style.

    ``rtrim`` removes trailing spaces only (tabs stay inside tokens), which
    is exactly the set of trailing empty pieces, so this form avoids a
    lambda and stays inside whole-stage code generation.
    """
    trimmed = F.rtrim(col)
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
