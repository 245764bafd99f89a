"""Per-row statistics of space-separated integer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import join_numbers, row_sum, row_sum_multiples
from tessera.plans.sqlparts import is_int32, java_split
from tessera.sources.lines import read_table
from tessera.sources.parsers import parse_number_lines

NUMBER_TABLE = "number_lines"

_VALID_NUMS_SQL = f"""
SELECT line, list_transform(t, lambda x: TRY_CAST(x AS INTEGER)) AS nums
FROM (SELECT line, {java_split('line', ' ')} AS t FROM {NUMBER_TABLE})
WHERE len(t) > 0 AND list_bool_and(list_transform(t, lambda x: {is_int32('x')}))
"""

ROW_NUMBER_STATISTICS_SQL = f"""
SELECT line, nums,
  coalesce(list_sum(list_transform(nums, lambda x: x::BIGINT)), 0)::BIGINT AS total,
  coalesce(list_sum(list_transform(list_filter(nums, lambda x: x % 5 = 0), lambda x: x::BIGINT)), 0)::BIGINT AS sum_mult5,
  list_max(nums) AS max_num, list_min(nums) AS min_num,
  list_filter(nums, lambda x, i: list_position(nums, x) = i) AS distinct_nums
FROM ({_VALID_NUMS_SQL})
"""

NUMBER_ROWS_RENDERED_SQL = f"""
SELECT line, array_to_string(list_transform(nums, lambda x: x::VARCHAR), ' ') AS nums_text,
  array_to_string(list_transform(list_filter(nums, lambda x, i: list_position(nums, x) = i),
                                 lambda x: x::VARCHAR), ' ') AS distinct_text
FROM ({_VALID_NUMS_SQL})
"""


def row_statistics(valid: DataFrame) -> DataFrame:
    """Sum, sum of multiples of five, max, min and distinct values of ``nums``.

    All five are array expressions evaluated in one projection, so the
    input is scanned once and nothing is shuffled.
    """
    return valid.select(
        "line",
        "nums",
        row_sum(F.col("nums")).alias("total"),
        row_sum_multiples(F.col("nums"), 5).alias("sum_mult5"),
        F.array_max("nums").alias("max_num"),
        F.array_min("nums").alias("min_num"),
        F.array_distinct("nums").alias("distinct_nums"),
    )


def row_number_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every valid integer line; invalid lines are skipped."""
    return row_statistics(parse_number_lines(read_table(spark, tables_dir, NUMBER_TABLE)).valid)


def number_rows_rendered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line's integers and distinct integers as space-joined text."""
    valid = parse_number_lines(read_table(spark, tables_dir, NUMBER_TABLE)).valid
    return valid.select(
        "line",
        join_numbers(F.col("nums")).alias("nums_text"),
        join_numbers(F.array_distinct("nums")).alias("distinct_text"),
    )
