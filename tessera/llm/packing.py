"""Pack tokenised documents into as few training sequences of fixed capacity as possible.

Best fit, largest documents first, in bulk-synchronous steps.  A step takes all
documents of one length at once: they look for the smallest gap that holds
them, their rank within the length decides who gets which gap, and the gaps
shrink before the next step.  Documents of one length are interchangeable, and
so are equal gaps, so a step works on runs of them.  What a step sees is thus
bounded by the capacity, not by the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import filled, offsets_of, text_slices
from tessera.llm.encoding import WordEncoder
from tessera.llm.tables import stored

_RANK_BITS = 44
#: Stands between words that are encoded together, this many at once; words that hold it are encoded singly.
_MARK, _JOINED = "~", 200


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordEncoder:
    """Encoder for white-space separated words by a tokenizer that drops white space.

    A Python worker keeps it for its next tasks, with the words it knows.
    """
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True

    (mark,) = tokenizer.encode(_MARK, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and their numbers; calls cost less for many words with marks between them."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _JOINED):
            some = words[start : start + _JOINED]
            if _MARK in "".join(some):
                own = [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                ids += [np.array(i, np.int32) for i in own]
                lengths.append(np.array([len(i) for i in own], np.int64))
            else:
                text = f" {_MARK} ".join([*some, ""])
                found = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
                ends = np.flatnonzero(found == mark)
                ids.append(found[found != mark])
                lengths.append(np.diff(ends, prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    return WordEncoder(encode)


def tokenized_pieces(docs: DataFrame, model: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, with ``end_id`` behind them, into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids_crc32``.  A null text counts as empty and still has its end id.
    ``model`` is the JSON of a tokenizer that drops white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                # Cuts that the tokenizer makes anyway leave fewer distinct words to encode.
                cut = pc.replace_substring_regex(pc.ascii_lower(filled(part.column("text"))), "([a-z])([.,])", r"\1 \2")
                split = pc.ascii_split_whitespace(cut)
                words = pc.list_flatten(split)
                ids, lengths = encoder.encode(pc.filter(words, pc.not_equal(words, "")))
                keep = np.asarray(pc.not_equal(words, ""))
                lengths_all = np.zeros(len(words), np.int64)
                lengths_all[keep] = lengths
                bounds = offsets_of(lengths_all)[np.asarray(split.offsets) - split.offsets[0].as_py()].tolist()
                rows: list[tuple] = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        rows.append((doc_id, piece, start, len(cut), zlib.crc32(cut)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit plan for ``counts[length]`` pieces of each length.

    Each row says where a run of pieces goes: length, first rank, pieces per
    sequence, first sequence, offset in the sequence.  Rows are in order of
    length and rank; a run ends where the next one of its length begins.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of (first sequence, sequences)
    sizes: list[int] = []  # sizes with gaps, ascending
    opened = 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = size // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, each, first, capacity - size))
                leave(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many:
                if left:  # fewer than fill one more gap
                    plan.append((length, rank, each, first + full, capacity - size))
                    leave(size - left * length, first + full, 1)
                    rank, left, full = rank + left, 0, full + 1
                leave(size, first + full, many - full)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Within a sequence the offsets are gapless from 0.  Pieces get their rank
    among those of equal length from a salted numbering, so a length that very
    many documents share is spread over all tasks.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    keys = [c for c in ("doc_id", "piece") if c in pieces.columns]
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(salts)))
    counts = stored(salted.groupBy("length", "_salt").count(), "length-counts")
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(not 0 < n <= capacity for n in lengths):
        raise ValueError("piece lengths must be from 1 to the capacity")
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_salt").orderBy(*keys)
    ranked = salted.withColumn("_rank", F.row_number().over(own)).join(firsts, ["length", "_salt"])
    ranked = ranked.select(*pieces.columns, (F.col("_first") + F.col("_rank") - 1).alias("_rank"))
    plan = spark.sparkContext.broadcast(plan_sequences(lengths, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        starts = (rows[:, 0] << _RANK_BITS) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            run = rows[np.searchsorted(starts, (length << _RANK_BITS) + rank, side="right") - 1]
            nth = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 3] + nth // run[:, 2]), pa.array(run[:, 4] + nth % run[:, 2] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.drop("sequence_id", "offset").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, model: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenise whole documents and pack them; one row per piece with its place in a sequence.

    Repeated rows are packed each; other columns of ``docs`` are ignored.
    """
    return pack(stored(tokenized_pieces(docs, model, end_id, capacity), "pieces"), capacity)
