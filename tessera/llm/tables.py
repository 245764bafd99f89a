"""Columns of tables, and intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

__all__ = ["all_columns", "stored", "with_text"]


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever characters its name has."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def with_text(rows: DataFrame, docs: DataFrame, row: str, text: Column) -> DataFrame:
    """The columns of ``docs``, which ``rows`` holds in the struct ``row``, with a new ``text`` and ``n_chars`` counted again."""
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return rows.select(row, text.alias("_text")).select(*(new.get(c, F.col(row)[c]).alias(c) for c in docs.columns))
