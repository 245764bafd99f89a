"""Benchmark passages in training documents, found through a positional inverted index.

Every run of ten benchmark words has a rarest term.  The index has the postings
of these terms alone: document, position, and the terms on either side.  A
posting's position less the term's place in the benchmark item is where the
item would begin in the document; there the lists of the other terms must agree,
and the terms beside each posting are the part of those lists that can.
Frequent terms are never looked up by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import binary_array, text_slices
from tessera.llm.counts import count_table
from tessera.llm.tables import stored
from tessera.llm.words import word_hashes

#: Terms are counted in this many cells; sharing one only makes a term look less rare.
CELL_BITS = 20
#: Stand for what lies beyond the ends of a document and of an item; terms have odd numbers.
_NO_WORD, _NO_TERM = np.uint32(0), np.uint32(2)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with only A to Z put in lower case, and where each text's words start."""
    return word_hashes(texts, lower=pc.ascii_lower)[:2]


def _cells(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def beside(terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, reach: int, beyond: np.uint32) -> pa.Array:
    """For each position ``at``, the terms from ``reach`` before to ``reach`` after it as packed 32-bit numbers.

    ``starts`` and ``ends`` bound the text of each position; ``beyond`` stands for what lies outside.
    """
    places = at[:, None] + np.arange(-reach, reach + 1)
    short = terms.astype(np.uint32) | np.uint32(1)
    inside = (places >= starts[:, None]) & (places < ends[:, None])
    near = np.where(inside, short[np.clip(places, 0, max(len(terms) - 1, 0))], beyond) if len(at) else places.astype(np.uint32)
    return binary_array(near.ravel(), np.arange(len(at) + 1) * (2 * reach + 1))


def term_counts(docs: DataFrame) -> np.ndarray:
    """How often the terms of each cell occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield np.bincount(_cells(_terms(part.column("text"))[0]), minlength=1 << CELL_BITS)

    return count_table(docs.select("text"), count, 1 << CELL_BITS)


def rarest_terms(items: DataFrame, counts: np.ndarray, window: int) -> DataFrame:
    """``item_id``, ``term``, the ``item_terms`` beside it and its window's ``size``, for the rarest term of each window."""
    shared = items.sparkSession.sparkContext.broadcast(counts.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                terms, offsets = _terms(part.column("text"))
                uses = shared.value[_cells(terms)]
                owner, at = [], []
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    if start == end:
                        continue
                    size = min(window, end - start)
                    windows = np.lib.stride_tricks.sliding_window_view(uses[start:end], size)
                    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
                    at.append(start + chosen)
                    owner += [i] * len(chosen)
                if not at:
                    continue
                at, owner = np.concatenate(at), np.array(owner)
                starts, ends = offsets[:-1][owner], offsets[1:][owner]
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(owner)), pa.array(terms[at].view(np.int64)),
                     beside(terms, starts, ends, at, window - 1, _NO_TERM), pa.array(np.minimum(ends - starts, window))],
                    ["item_id", "term", "item_terms", "size"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, term long, item_terms binary, size long")


def index(docs: DataFrame, wanted: np.ndarray, reach: int) -> DataFrame:
    """One row per document with ``n_words`` and the ``postings`` of its terms in ``wanted`` cells."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                terms, offsets = _terms(part.column("text"))
                at = np.flatnonzero(shared.value[_cells(terms)])
                owner = np.searchsorted(offsets, at, side="right") - 1
                postings = pa.StructArray.from_arrays(
                    [pa.array(terms[at].view(np.int64)), pa.array(at - offsets[owner]),
                     beside(terms, offsets[owner], offsets[owner + 1], at, reach, _NO_WORD)],
                    ["term", "position", "doc_terms"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(at, offsets), pa.int32()), postings)],
                    ["doc_id", "n_words", "postings"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, postings array<struct<term long, position long, doc_terms binary>>")


def _agreeing(met: DataFrame, window: int, near: float) -> DataFrame:
    """What the terms beside each met posting say: words ``first`` to ``last`` are in exact windows, or ``close``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = window - 1
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, item = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, 2 * reach + 1)
                for c in ("doc_terms", "item_terms"))
            same = doc == item
            before = np.logical_and.accumulate(same[:, reach::-1], axis=1).sum(axis=1) - 1
            after = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1) - 1
            size = np.minimum(batch.column("size").to_numpy(), window)
            exact = before + after + 1 >= size
            common = sum((item == doc[:, k : k + 1]).any(axis=1) for k in range(2 * reach + 1))
            close = common >= near * (item != _NO_TERM).sum(axis=1)
            position = batch.column("position").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("passage"), pa.array(exact), pa.array(position - before), pa.array(position + after)],
                ["row", "passage", "exact", "first", "last"]).filter(pa.array(exact | close))

    return met.mapInArrow(run, "row long, passage long, exact boolean, first long, last long")


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, near: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items`` of every document.

    A document word is hit if it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item.  ``items`` are the ids of the
    items with such occurrences, in order as strings.  ``near_items`` are others that come
    close: where one of their rarest terms stands, the document has at least the
    share ``near`` of the item's terms that lie less than ``window`` words from it, in any order.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A to Z count as lower case.  Null and empty texts have no words.
    Each repeated row gets its own result; documents and items with a null id
    are searched like others, but a null item id is not listed.
    """
    lookups = rarest_terms(items, term_counts(docs), window).withColumn("passage", F.xxhash64("term", "item_terms"))
    lookups = stored(lookups, "lookups")

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.bincount(_cells(batch.column("term").to_numpy().view(np.uint64)), minlength=1 << CELL_BITS)

    wanted = count_table(lookups.select("term"), flag, 1 << CELL_BITS) > 0
    indexed = stored(index(docs, wanted, window - 1).withColumn("row", F.monotonically_increasing_id()), "postings")
    passages = lookups.drop("item_id").distinct()  # those that several items share are compared once
    met = indexed.select("row", F.explode("postings").alias("posting")).select("row", "posting.*").join(passages, "term")
    found = stored(_agreeing(met, window, near), "passages-found")

    listed = found.groupBy("row", "passage").agg(F.max("exact").alias("exact")).join(
        lookups.select("passage", F.col("item_id").cast("string").alias("item")).distinct(), "passage")
    listed = listed.groupBy("row").agg(*(
        F.array_sort(F.collect_set(F.when(which, F.col("item")))).alias(name)
        for name, which in (("items", F.col("exact")), ("near_items", ~F.col("exact")))))
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest("first", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    runs = found.where("exact").select("row", "first", "last").distinct()
    hits = runs.select("row", F.greatest(F.col("last") + 1 - fresh, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    none = F.array().cast("array<string>")
    return indexed.select("row", "doc_id", "n_words").join(listed, "row", "left").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"))
