"""Running SQL text over a DataFrame registered as a view."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame


def sql_on_view(df: DataFrame, name: str, query: str, **args: Any) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` on it.

    Values are passed as named parameters (``:author`` in the text), so they
    are never spliced into the SQL string.  The plan is the same one the
    DataFrame API would give: filters and columns still reach the scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query, args=args or None)
