"""Counts and kill totals per hero name from ``id;name;kills`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.counting import count_and_sum, top_k
from tessera.plans.sqlparts import is_int32, java_split
from tessera.sources.lines import read_table
from tessera.sources.parsers import parse_record_lines

RECORD_TABLE = "record_lines"
TOP_HEROES = 10

_VALID_RECORDS_SQL = f"""
SELECT f[1] AS record_id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS kills
FROM (SELECT {java_split('line', ';')} AS f FROM {RECORD_TABLE})
WHERE len(f) >= 3 AND {is_int32('f[3]')}
"""

INGEST_RECORD_LINES_SQL = _VALID_RECORDS_SQL

HERO_COUNT_AND_KILLS_SQL = f"""
SELECT name, count(*)::BIGINT AS cnt, sum(kills)::BIGINT AS kills
FROM ({_VALID_RECORDS_SQL}) GROUP BY name
"""

HERO_TOP_KILLS_SQL = f"""
SELECT name, cnt, kills, row_number() OVER (ORDER BY kills DESC, name ASC)::INTEGER AS kill_rank
FROM ({HERO_COUNT_AND_KILLS_SQL}) ORDER BY kills DESC, name ASC LIMIT {TOP_HEROES}
"""


def ingest_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``record_id, name, kills`` rows of the valid record lines."""
    return parse_record_lines(read_table(spark, tables_dir, RECORD_TABLE)).valid


def hero_count_and_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records and the 64-bit kill total per exact name."""
    valid = ingest_record_lines(spark, tables_dir)
    return count_and_sum(valid, "name", "kills", "kills")


def hero_top_kills(spark: SparkSession, tables_dir: str, k: int = TOP_HEROES) -> DataFrame:
    """The ``k`` names with the most kills, ties by name."""
    per_name = hero_count_and_kills(spark, tables_dir)
    return top_k(per_name, k, [F.col("kills").desc(), F.col("name").asc()], "kill_rank")
