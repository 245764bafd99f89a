"""Reusable DuckDB SQL fragments for the reference SQL of the plans."""

from __future__ import annotations


def java_split(expr: str, sep: str) -> str:
    """DuckDB list of ``expr`` cut at the literal ``sep``, trailing empties dropped, '' -> ['']."""
    parts = f"string_split({expr}, '{sep}')"
    last = f"coalesce(list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"
    return f"(CASE WHEN {expr} = '' THEN [''] ELSE list_slice({parts}, 1, {last}) END)"


def is_int32(expr: str) -> str:
    """DuckDB test for a base-10 32-bit integer text (NULL-safe, false on NULL)."""
    return f"coalesce(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS INTEGER) IS NOT NULL, false)"


def is_int64(expr: str) -> str:
    """DuckDB test for a base-10 64-bit integer text."""
    return f"coalesce(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL, false)"


def is_decimal(expr: str) -> str:
    """DuckDB test for digits with an optional fractional part."""
    return f"coalesce(regexp_full_match({expr}, '[0-9]+(\\.[0-9]+)?'), false)"


def rating_fields(table: str) -> str:
    """DuckDB subquery of the valid rating lines of ``table`` as typed columns."""
    f = java_split("line", "::")
    return f"""(SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS movie_id,
        TRY_CAST(f[3] AS FLOAT) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
      FROM (SELECT {f} AS f FROM {table})
      WHERE len(f) >= 4 AND {is_int32('f[1]')} AND {is_int32('f[2]')}
        AND {is_decimal('f[3]')} AND {is_int64('f[4]')})"""


def catalog_fields() -> str:
    """DuckDB subquery of the catalog: one ``movie_id, title, genres`` row per id."""
    f = java_split("line", "::")
    g = java_split("f[3]", "|")
    return f"""(SELECT movie_id, max(title) AS title, arg_max(genres, title) AS genres FROM (
        SELECT TRY_CAST(f[1] AS INTEGER) AS movie_id, f[2] AS title,
          CASE WHEN f[3] IS NULL THEN []::VARCHAR[] ELSE {g} END AS genres
        FROM (SELECT {f} AS f FROM movie_lines)
        WHERE len(f) >= 2 AND {is_int32('f[1]')}) GROUP BY movie_id)"""
