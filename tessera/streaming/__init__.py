"""Structured Streaming versions of the ingestion and counting jobs.

Every job takes a source path, an output path and a checkpoint path.  The
checkpoint holds source progress and aggregation state, so a job stopped
at any point resumes where it left off.  Sinks are exactly-once: either
Spark's file sink (with its commit log) or ``foreachBatch`` writing each
micro-batch to its own ``batch_id=<n>`` folder with overwrite, so a batch
that is re-run after a failure replaces its own output instead of adding
to it.
"""

from tessera.streaming.jobs import (
    read_keyed_updates,
    stream_source,
    stream_client_counts,
    stream_hourly_post_counts,
    stream_hourly_post_counts_watermarked,
    stream_invoice_baskets,
    stream_post_dedup,
    stream_rating_ingest,
    stream_retail_ingest,
    stream_word_counts,
)

__all__ = [
    "read_keyed_updates",
    "stream_source",
    "stream_client_counts",
    "stream_hourly_post_counts",
    "stream_hourly_post_counts_watermarked",
    "stream_invoice_baskets",
    "stream_post_dedup",
    "stream_rating_ingest",
    "stream_retail_ingest",
    "stream_word_counts",
]
