"""Streaming jobs over file sources."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import split_on_space
from tessera.session import child_names, path_exists
from tessera.operators.baskets import invoice_baskets
from tessera.operators.merge import compact_table, merge_batch_into_table
from tessera.sources.parsers import parse_rating_lines
from tessera.sources.posts import POST_SCHEMA, posted_at
from tessera.sources.retail import RETAIL_SCHEMA, with_invoice_time

LINE_SCHEMA = "line string"
BATCH_COLUMN = "batch_id"
# A keyed sink folds its batches into one base after every so many; readers of the sink's folder skip names with an underscore.
BATCHES_PER_BASE = 50
BASES = "_bases"
# Tasks that share the lines of one month when they are written by month.
TASKS_PER_MONTH = 16


def stream_source(spark: SparkSession, path: str, fmt: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``path`` with a declared schema.

    ``path`` is a folder that new files arrive in, or one file (such as a
    ``table.parquet`` file): the file source needs a folder, so a file path
    is read as its folder filtered to that file name.  A folder whose name
    has a suffix (a ``table.parquet`` folder) is read as a folder.  ``fmt`` is ``parquet``,
    ``json``, ``csv`` (``;``-separated with a header) or ``text`` (one
    ``line`` per row).
    """
    reader = spark.readStream
    folder, name = posixpath.split(path.rstrip("/"))
    if "." in name and _is_single_file(spark, path, fmt, schema):
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(path).select(F.col("value").alias("line"))
    reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("sep", ";").csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, fmt: str, schema: str) -> bool:
    """Whether ``path`` names one file rather than a folder of files.

    Asks the batch reader for its input files (a listing only; the schema
    is given, so nothing is read or inferred).
    """
    source = "text" if fmt == "text" else fmt
    reader = spark.read if fmt == "text" else spark.read.schema(schema)
    files = reader.format(source).load(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(path.rstrip("/")))


def _run(query: StreamingQuery, await_end: bool) -> StreamingQuery:
    if await_end:
        query.awaitTermination()
    return query


def _keyed_updates(df: DataFrame, keys: Sequence[str], out_path: str, checkpoint: str, await_end: bool) -> StreamingQuery:
    """Write changed keys of a streaming aggregate, one folder per micro-batch.

    Update mode emits only the keys whose value changed in the batch; each
    batch overwrites ``batch_id=<n>``, so a replayed batch is idempotent.
    From time to time the latest rows of all keys are written as a new base,
    so a read opens one base and a bounded number of batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % BATCHES_PER_BASE == 0:
            compact_keyed_updates(batch.sparkSession, out_path, keys, batch_id)

    q = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q, await_end)


def compact_keyed_updates(spark: SparkSession, out_path: str, keys: Sequence[str], through: int) -> None:
    """Write the table after batch ``through`` as a base of its own; batches up to it are no longer read.

    A base counts once Spark has marked it as complete, so a stop before that changes nothing.
    """
    latest = read_keyed_updates(spark, out_path, keys, through)
    latest.write.mode("overwrite").parquet(f"{out_path}/{BASES}/{through}")


def _last_base(spark: SparkSession, out_path: str, before: int | None) -> int | None:
    """The number of the last complete base, below ``before`` if that is given."""
    numbers = sorted((int(n) for n in child_names(spark, f"{out_path}/{BASES}") if before is None or int(n) < before), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{out_path}/{BASES}/{n}/_SUCCESS")), None)


def read_keyed_updates(spark: SparkSession, out_path: str, keys: Sequence[str], through: int | None = None) -> DataFrame:
    """The current table of a keyed-updates sink, or that after batch ``through``: each key's row from its latest batch."""
    deltas = spark.read.parquet(out_path)
    base = _last_base(spark, out_path, through)
    if through is not None:
        deltas = deltas.where(F.col(BATCH_COLUMN) <= through)
    if base is not None:
        folded = spark.read.parquet(f"{out_path}/{BASES}/{base}").withColumn(BATCH_COLUMN, F.lit(base))
        deltas = deltas.where(F.col(BATCH_COLUMN) > base).unionByName(folded)
    values = [c for c in deltas.columns if c not in keys and c != BATCH_COLUMN]
    latest = deltas.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_word_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Keep single-space token counts of a stream of text lines up to date."""
    lines = stream_source(spark, source, fmt, LINE_SCHEMA, max_files_per_trigger)
    counts = lines.select(F.explode(split_on_space(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return _keyed_updates(counts, ["word"], out_path, checkpoint, await_end)


def stream_client_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Running rows per non-NULL client display name of a post stream."""
    posts = stream_source(spark, source, fmt, POST_SCHEMA, max_files_per_trigger)
    name = F.col("generator.displayName")
    counts = posts.where(name.isNotNull()).groupBy(name.alias("displayName")).agg(F.count(F.lit(1)).alias("cnt"))
    return _keyed_updates(counts, ["displayName"], out_path, checkpoint, await_end)


def stream_hourly_post_counts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                              fmt: str = "parquet", max_files_per_trigger: int | None = None,
                              await_end: bool = True) -> StreamingQuery:
    """Rows per UTC hour of posting; late rows update their own hour, none is dropped."""
    posts = stream_source(spark, source, fmt, POST_SCHEMA, max_files_per_trigger)
    counts = posts.groupBy(F.window(posted_at(), "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return _keyed_updates(counts, ["window_start"], out_path, checkpoint, await_end)


def stream_hourly_post_counts_watermarked(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                                          lateness: str = "2 hours", fmt: str = "parquet",
                                          max_files_per_trigger: int | None = None,
                                          await_end: bool = True) -> StreamingQuery:
    """Hourly row counts emitted once per window after the watermark passes it.

    Rows later than ``lateness`` behind the latest posting time seen are
    dropped, which bounds the state to the open windows.  Spark judges
    lateness against the watermark of the previous micro-batch, so a late
    row is dropped from the batch after the one that moved the watermark
    past its window.  Append mode to a file sink writes each window exactly
    once, when the watermark closes it.
    """
    posts = stream_source(spark, source, fmt, POST_SCHEMA, max_files_per_trigger)
    counts = (
        posts.withColumn("posted_at", posted_at())
        .withWatermark("posted_at", lateness)
        .groupBy(F.window("posted_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_rows")
    )
    q = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    return _run(q, await_end)


def stream_post_dedup(spark: SparkSession, source: str, out_path: str, checkpoint: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Write each distinct post id once, whatever the redeliveries.

    The de-duplication state holds every id seen (no watermark), so a
    redelivery arriving at any later time is still dropped; the file sink
    commits each batch once.
    """
    posts = stream_source(spark, source, fmt, POST_SCHEMA, max_files_per_trigger)
    q = (
        posts.dropDuplicates(["id"]).writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    return _run(q, await_end)


def stream_rating_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Parse rating lines continuously into ``<out>/valid`` and ``<out>/quarantine``.

    Each micro-batch writes both sinks under its own ``batch_id`` folder
    with overwrite, so every line lands in exactly one sink exactly once
    across restarts.
    """
    lines = stream_source(spark, source, fmt, LINE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_rating_lines(batch)
        parsed.valid.write.mode("overwrite").parquet(f"{out_path}/valid/{BATCH_COLUMN}={batch_id}")
        parsed.rejected.write.mode("overwrite").parquet(f"{out_path}/quarantine/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    q = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    return _run(q, await_end)


def stream_invoice_baskets(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None,
                           await_end: bool = True) -> StreamingQuery:
    """Maintain one basket per invoice as its lines stream in.

    The aggregation state keeps each invoice's distinct codes; when more
    lines of an invoice arrive in a later micro-batch the updated basket is
    emitted again, and the sink keeps the latest version per invoice.
    """
    lines = stream_source(spark, source, fmt, RETAIL_SCHEMA, max_files_per_trigger)
    return _keyed_updates(invoice_baskets(lines), ["invoice_no"], out_path, checkpoint, await_end)


def stream_retail_ingest(spark: SparkSession, source: str, out_path: str, checkpoint: str, fmt: str = "csv",
                         max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Load invoice lines with the declared schema into a table partitioned by month.

    Source progress lives in the checkpoint and the file sink's commit log
    lists exactly the committed files, so a load stopped at any point and
    started again neither loses nor doubles rows.  Rows whose date does not
    parse get a NULL ``invoice_month`` partition.  The lines of a month are
    dealt to ``TASKS_PER_MONTH`` tasks at most, which bounds its files per micro-batch.
    """
    lines = with_invoice_time(stream_source(spark, source, fmt, RETAIL_SCHEMA, max_files_per_trigger))
    dealt = lines.repartition("invoice_month", F.pmod(F.xxhash64("invoice_no", "stock_code"), F.lit(TASKS_PER_MONTH)))
    q = (
        dealt.writeStream.outputMode("append").format("parquet")
        .partitionBy("invoice_month")
        .option("path", out_path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    return _run(q, await_end)


def stream_rating_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, await_end: bool = True) -> StreamingQuery:
    """Keep each user's latest rating per movie up to date while rating lines arrive.

    Every micro-batch is merged into the keyed table under its own number,
    so one that runs again after a stop counts no line twice.  Use one
    checkpoint for the life of a table, as it numbers the batches.
    """
    lines = stream_source(spark, source, fmt, LINE_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_table(parse_rating_lines(batch).valid, table_path, str(batch_id))
        if (batch_id + 1) % BATCHES_PER_BASE == 0:
            compact_table(batch.sparkSession, table_path)

    q = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    return _run(q, await_end)
