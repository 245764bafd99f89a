"""Streaming queries run to completion over the tables, returning their final sinks.

Each run uses a fresh output and checkpoint folder below the session's
``spark.checkpoint.dir``, processes everything available and stops.  The
returned DataFrame reads the sink, which equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.merge import read_merged_table
from tessera.session import fresh_work_dir
from tessera.streaming import closing
from tessera.streaming import jobs as S

STREAM_CLIENT_COUNTS_SQL = """
SELECT generator.displayName AS displayName, count(*)::BIGINT AS cnt FROM posts
WHERE generator.displayName IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_POST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, strptime(postedTime, '%Y-%m-%dT%H:%M:%S.%gZ')) AS window_start,
       count(*)::BIGINT AS n_rows
FROM posts GROUP BY 1
"""

STREAM_POST_DEDUP_SQL = "SELECT DISTINCT * FROM posts"


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the text lines maintained by a streaming job."""
    out, ck = _dirs(spark, "stream_word_frequency")
    S.stream_word_counts(spark, _table(tables_dir, "text_lines"), out, ck)
    return S.read_keyed_updates(spark, out, ["word"])


def stream_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows per client maintained by a streaming job."""
    out, ck = _dirs(spark, "stream_client_counts")
    S.stream_client_counts(spark, _table(tables_dir, "posts"), out, ck)
    return S.read_keyed_updates(spark, out, ["displayName"])


def stream_hourly_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows per UTC hour maintained by a streaming job, late rows included."""
    out, ck = _dirs(spark, "stream_hourly_post_counts")
    S.stream_hourly_post_counts(spark, _table(tables_dir, "posts"), out, ck)
    return S.read_keyed_updates(spark, out, ["window_start"])


def stream_hourly_post_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly post counts emitted once per closed window (2-hour lateness bound)."""
    out, ck = _dirs(spark, "stream_hourly_post_counts_watermarked")
    S.stream_hourly_post_counts_watermarked(spark, _table(tables_dir, "posts"), out, ck)
    return spark.read.parquet(out)


def stream_post_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post id written once by a streaming de-duplication."""
    out, ck = _dirs(spark, "stream_post_dedup")
    S.stream_post_dedup(spark, _table(tables_dir, "posts"), out, ck)
    return spark.read.parquet(out)


def stream_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings written by the streaming parser (quarantine in a side sink)."""
    out, ck = _dirs(spark, "stream_rating_ingest")
    S.stream_rating_ingest(spark, _table(tables_dir, "rating_lines"), out, ck)
    return spark.read.parquet(f"{out}/valid").drop(S.BATCH_COLUMN)


def stream_rating_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest rating per movie maintained by a streaming job."""
    out, ck = _dirs(spark, "stream_rating_latest")
    S.stream_rating_latest(spark, _table(tables_dir, "rating_lines"), out, ck)
    return read_merged_table(spark, out)


def stream_invoice_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice baskets maintained by a streaming job."""
    out, ck = _dirs(spark, "stream_invoice_baskets")
    S.stream_invoice_baskets(spark, _table(tables_dir, "retail_lines"), out, ck)
    return S.read_keyed_updates(spark, out, ["invoice_no"])


_TIME = "try_strptime(invoice_date, '%m/%d/%Y %H:%M')"
STREAM_CLOSED_INVOICES_SQL = f"""
WITH l AS (SELECT invoice_no, stock_code, {_TIME} AS t FROM retail_lines
           WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND {_TIME} IS NOT NULL),
n AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY invoice_no ORDER BY t) >= INTERVAL 1 DAY, true) AS opens FROM l),
b AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY invoice_no ORDER BY t) AS nr FROM n)
SELECT invoice_no, min(t) AS first_ts, list_sort(list(DISTINCT stock_code)) AS items, count(DISTINCT stock_code)::INTEGER AS n_items
FROM b GROUP BY invoice_no, nr HAVING max(t) + INTERVAL 1 DAY <= (SELECT max(t) FROM l)
"""


def stream_closed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's basket, written once by a streaming job after a day without lines."""
    out, ck = _dirs(spark, "stream_closed_invoices")
    closing.stream_closed_invoices(spark, _table(tables_dir, "retail_lines"), out, ck)
    return closing.read_closed_invoices(spark, out)
