"""Line-oriented and tabular inputs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Parsed(NamedTuple):
    """Result of parsing lines: typed rows and the rejected lines."""

    valid: DataFrame
    rejected: DataFrame


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines_below_header(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` but the first of each file, as one ``line`` column.

    Rows are numbered in the order in which their file is read, so a file's
    header is the row with the least number in the part that begins at byte 0.
    """
    rows = spark.read.text(path).select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_row"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
    headers = rows.groupBy("_file").agg(F.min(F.when(F.col("_start") == 0, F.col("_row"))).alias("_row"))
    return rows.join(headers, "_row", "left_anti").select("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line-oriented input as one ``line`` string column.

    ``path`` is either a text file or folder (one row per line) or a
    Parquet table that already holds one ``line`` column per row.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col("line").cast("string").alias("line"))
    return spark.read.text(path).select(F.col("value").alias("line"))
