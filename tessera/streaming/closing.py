"""Baskets written once, when their invoice has gone quiet."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.retail import RETAIL_SCHEMA, with_invoice_time
from tessera.streaming.jobs import BATCH_COLUMN, stream_source

# When an invoice's latest closed basket closed, and the first and last second and the items of each open one.
STATE = "invoice_no string, closed long, first array<long>, last array<long>, items array<array<string>>"
OUTPUT = "invoice_no string, first_second long, items array<string>, late boolean"
# A time before all others, in seconds.
NEVER = -(1 << 62)


class OpenBaskets:
    """The open baskets of one invoice, and when the last closed one closed."""

    def __init__(self, closed: int, baskets: list[tuple[int, int, set[str]]], quiet: int):
        self.closed, self.baskets, self.quiet = closed, baskets, quiet

    def close(self, shown: int) -> list[tuple[int, set[str]]]:
        """Take out the baskets that had no line for ``quiet`` seconds before the time ``shown``."""
        done = [b for b in self.baskets if b[1] + self.quiet <= shown]
        self.baskets = [b for b in self.baskets if b[1] + self.quiet > shown]
        self.closed = max([self.closed, *(last + self.quiet for _, last, _ in done)])
        return [(first, items) for first, _, items in done]

    def add(self, lines: list[tuple[int, str]], shown: int) -> list[tuple[int, str]]:
        """Add lines (second and item); returns those that come after their basket's closing time."""
        late = [line for line in lines if line[0] < self.closed]
        parts = [(first, last, items, []) for first, last, items in self.baskets]
        together: dict[int, list[tuple[int, str]]] = {}
        for line in lines:
            if line[0] >= self.closed:
                together.setdefault(line[0], []).append(line)
        parts += [(second, second, {item for _, item in new}, new) for second, new in together.items()]
        joined: list[tuple[int, int, set[str], list]] = []
        for first, last, items, new in sorted(parts, key=lambda part: part[0]):
            if joined and first - joined[-1][1] < self.quiet:
                begun, until, before, lines_before = joined.pop()
                first, last, items, new = begun, max(until, last), before | items, lines_before + new
            joined.append((first, last, items, new))
        self.baskets = []
        for first, last, items, new in joined:
            if last + self.quiet <= shown:
                late += new
            else:
                self.baskets.append((first, last, items))
        return late


def _step(quiet: int, before: int, shown: int):
    """Adds each invoice's new lines to its open baskets and closes those that are quiet at the time ``shown``.

    Lines are late if their basket had closed at the time ``before``.
    """
    state_type = pa.struct([("closed", pa.int64()), ("first", pa.list_(pa.int64())), ("last", pa.list_(pa.int64())),
                            ("items", pa.list_(pa.list_(pa.string())))])
    done_type = pa.list_(pa.struct([("first_second", pa.int64()), ("items", pa.list_(pa.string())), ("late", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, states = [], []
            for closed, first, last, items, seconds, codes in zip(*(batch.column(i).to_pylist() for i in range(1, 7))):
                opened = [(a, b, set(c)) for a, b, c in zip(first or [], last or [], items or [])]
                baskets = OpenBaskets(NEVER if closed is None else closed, opened, quiet)
                late = baskets.add(sorted(zip(seconds or [], codes or [])), before)
                rows = [(begun, sorted(found), False) for begun, found in baskets.close(shown)]
                rows += [(second, [item], True) for second, item in late]
                done.append([dict(zip(("first_second", "items", "late"), row)) for row in rows])
                # A closing time is remembered while a line could still come that only it shows to be late.
                if baskets.baskets or baskets.closed + quiet > shown:
                    first, last, items = ([b[i] for b in baskets.baskets] for i in range(3))
                    states.append({"closed": baskets.closed, "first": first, "last": last, "items": [sorted(x) for x in items]})
                else:
                    states.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(done, done_type), pa.array(states, state_type)], ["invoice_no", "done", "state"])

    return run


def _close_baskets(lines: DataFrame, batch_id: int, out_path: str, state_path: str, quiet: int) -> None:
    """Write the baskets that close with a batch of lines, its late lines, and the baskets that stay open."""
    spark = lines.sparkSession
    opened, before = spark.createDataFrame([], STATE), NEVER
    if batch_id:
        opened = spark.read.schema(STATE).parquet(f"{state_path}/{batch_id - 1}/open")
        before = spark.read.parquet(f"{state_path}/{batch_id - 1}/shown").first()["shown"]
    lines = lines.persist()
    latest = lines.agg(F.max("second")).first()[0]
    shown = before if latest is None else max(before, latest)
    new = lines.groupBy("invoice_no").agg(F.collect_set(F.struct("second", "stock_code")).alias("_new"))
    both = opened.join(new, "invoice_no", "full").select(*opened.columns, "_new.second", "_new.stock_code")
    stepped = both.mapInArrow(
        _step(quiet, before, shown),
        "invoice_no string, done array<struct<first_second: long, items: array<string>, late: boolean>>, "
        "state struct<closed: long, first: array<long>, last: array<long>, items: array<array<string>>>").persist()
    stepped.where("state IS NOT NULL").select("invoice_no", "state.*").write.mode("overwrite").parquet(f"{state_path}/{batch_id}/open")
    spark.range(1).select(F.lit(shown).cast("long").alias("shown")).write.mode("overwrite").parquet(f"{state_path}/{batch_id}/shown")
    stepped.select("invoice_no", F.inline("done")).withColumn("n_items", F.size("items")).write.mode("overwrite").parquet(
        f"{out_path}/{BATCH_COLUMN}={batch_id}")
    stepped.unpersist()
    lines.unpersist()


def stream_closed_invoices(spark: SparkSession, source: str, out_path: str, checkpoint: str, quiet_hours: int = 24,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each invoice's basket once, after the stream has gone ``quiet_hours`` past its last line.

    Lines of one invoice that lie further apart form several baskets.  The
    sink has closed baskets, and late lines with ``late`` true; both exactly
    once, whatever restarts.

    Each micro-batch reads the baskets that the one before it left open and writes those that
    it leaves open itself, next to the stream's progress in ``checkpoint``.  A closed basket is not among them.  A
    batch that runs again after a stop starts from the same open baskets and writes the same
    folders.  Invoices pass through Python many at a time, so that many small ones cost little.
    """
    lines = with_invoice_time(stream_source(spark, source, fmt, RETAIL_SCHEMA, max_files_per_trigger)).where(
        "invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL")
    # Seconds since 1970 of the time as written, in no time zone.
    second = F.unix_date(F.to_date("invoice_ts")).cast("long") * 86400 + F.hour("invoice_ts") * 3600 + F.minute("invoice_ts") * 60
    quiet = quiet_hours * 3600
    query = lines.select("invoice_no", "stock_code", second.alias("second")).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _close_baskets(batch, batch_id, out_path, f"{checkpoint}/open-baskets", quiet)
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_closed_invoices(spark: SparkSession, out_path: str, late: bool = False) -> DataFrame:
    """The closed baskets of the sink, or its late lines (one item each)."""
    rows = spark.read.schema(f"{OUTPUT}, n_items int").parquet(out_path).where(F.col("late") == late)
    first = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + first_second * INTERVAL '1' SECOND")
    return rows.select("invoice_no", first.alias("first_ts"), "items", "n_items")
