"""Removal of lines that repeat an earlier line of any document, exactly or nearly.

An exact set-similarity join over the lines' words.  Words are ordered from rare
to frequent.  Two sets with a Jaccard similarity of the threshold or more must
share one of their first words, so only such pairs are looked at.  Sizes,
positions and bitmaps of the words bound how much the sets can have in common,
and pairs that may reach the threshold are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import filled, offsets_of, ragged_take, text_slices
from tessera.llm.counts import count_table
from tessera.llm.tables import all_columns, stored, with_text
from tessera.llm.words import mix, word_hashes

CELLS = 1 << 18
#: A line meets at most so many possible partners in the lists of one word before some are compared in full.
FIRST_PARTNERS = 3
#: The lines of a more frequent word are dealt into blocks of about this many, and each pair of blocks forms a list.
BLOCK = 1 << 17
#: Text that is split into words at once: little enough for the arrays made from it to stay in a processor's cache.
TEXT_AT_ONCE = 1 << 18
#: Lines whose words are sorted at once, and lines that a task remembers to send copies only once.
LINES_AT_ONCE, KNOWN_LINES = 1 << 20, 1 << 20
_HASH_BITS, _KEY_BITS = 32, 42
#: An entry is a list's number above these bits and the word's place in its line below; the last place stands for all further ones.
_PLACE_BITS = 16
_LAST_PLACE = (1 << _PLACE_BITS) - 1
#: Lines that are compared word by word are marked in this many bits.
_MARK_BITS = 25
#: Pairs that a task hands over at once.
_PAIRS_AT_ONCE = 1 << 16


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and where each text's lines start."""
    split = pc.split_pattern(filled(texts), "\n")
    return pc.list_flatten(split), np.asarray(split.offsets).astype(np.int64) - split.offsets[0].as_py()


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Rarity class (0 to 1023, rare first) of the words in each cell, from counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                words = word_hashes(part.column("text"))[0]
                yield np.bincount((words >> np.uint64(46)).astype(np.int64), minlength=CELLS)

    counts = count_table(docs.select("text"), count, CELLS)
    return np.minimum(np.log2(counts + 1) * 20, 1023).astype(np.uint64)


def line_sets(lines: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each line as numbers in order of rarity, and where each line's words start."""
    parts = []
    for start in range(0, len(lines), LINES_AT_ONCE):
        some = lines[start : start + LINES_AT_ONCE]
        words, offsets, _ = word_hashes(some)
        order = ranks[(words >> np.uint64(46)).astype(np.int64)] << np.uint64(_HASH_BITS) | words & np.uint64((1 << _HASH_BITS) - 1)
        owner = np.repeat(np.arange(len(some), dtype=np.uint64), np.diff(offsets))
        both = np.sort(owner << np.uint64(_KEY_BITS) | order)
        both = both[np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]]
        starts = np.searchsorted(both, np.arange(len(some) + 1, dtype=np.uint64) << np.uint64(_KEY_BITS))
        parts.append(((both & np.uint64((1 << _KEY_BITS) - 1)).astype(np.int64), np.diff(starts)))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    return np.concatenate([words for words, _ in parts]), offsets_of(np.concatenate([sizes for _, sizes in parts]))


def list_entries(words: np.ndarray, places: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that each word's line stands in, with the word's place, and their number for each word.

    ``lines`` has a number for each word's line.  A word's rarity class says how often it can occur.
    """
    blocks = np.maximum(np.ceil(np.exp2((words >> _HASH_BITS) / 20) / BLOCK), 1).astype(np.int64)
    own = (mix(lines.astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
    at = np.repeat(np.arange(len(words)), blocks)
    other = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    pair = (np.minimum(own[at], other) << 32) + np.maximum(own[at], other)
    lists = mix(mix(words[at].astype(np.uint64)) + pair.astype(np.uint64)) >> np.uint64(_PLACE_BITS)
    return (lists << np.uint64(_PLACE_BITS) | np.minimum(places, _LAST_PLACE)[at].astype(np.uint64)).view(np.int64), blocks


def _prefixes(docs: DataFrame, ranks: np.ndarray, threshold: float) -> DataFrame:
    """Each line with a word: ``doc_id``, ``number``, ``copy``, ``content`` (a hash of its words), ``size``, bitmap and ``entries``.

    The entries are those of its first words.  A line whose words the task has met in an earlier line is a ``copy``
    and has none, so copies are few in the lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                lines, firsts = _lines(part.column("text"))
                words, starts = line_sets(lines, shared.value)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[full]
                number, sizes, starts = full - firsts[owner], sizes[full], starts[full]
                doc = part.column("doc_id").to_numpy()[owner]
                mixed = mix(words.astype(np.uint64))
                content = mix(np.add.reduceat(mixed, starts)).view(np.int64)
                new, copy = np.zeros((2, len(full)), bool)
                for i, line in enumerate(zip(content.tolist(), doc.tolist(), number.tolist())):
                    before = known.get(line[0])
                    if before is None or line[1:] < before:
                        known[line[0]], new[i] = line[1:], True
                    else:
                        copy[i] = before < line[1:]
                if len(known) > KNOWN_LINES:
                    known = {}
                length = np.where(new, sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + 1, 0)
                first = ragged_take(words, starts, length)
                place = np.arange(len(first)) - np.repeat(np.cumsum(length) - length, length)
                line = (mix(doc.astype(np.uint64)) + number.astype(np.uint64)).repeat(length)
                entries, lists = list_entries(first, place, line)
                ends = offsets_of(lists)[offsets_of(length)]
                bit, upper = np.uint64(1) << (mixed & np.uint64(63)), mixed & np.uint64(64) > 0
                bits = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts) for half in (upper, ~upper)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(number.astype(np.int32)), pa.array(copy), pa.array(content), pa.array(sizes.astype(np.int32)),
                     *(pa.array(b.view(np.int64)) for b in bits), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(entries))],
                    ["doc_id", "number", "copy", "content", "size", "bits", "bits2", "entries"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, number int, copy boolean, content long, size int, bits long, bits2 long, entries array<long>")


def _marks(doc: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The bit, counted from 1, that marks each line."""
    return (mix(mix(doc.astype(np.uint64)) + number.astype(np.uint64)) >> np.uint64(64 - _MARK_BITS)).astype(np.int64) + 1


def _bitmap(marks: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits, counted from 1, in the column ``mark``."""
    parts = marks.groupBy(F.bitmap_bucket_number("mark").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    bitmap = np.zeros(1 << _MARK_BITS - 3, np.uint8)
    for row in parts.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["part"] - 1) * len(part) :][: len(part)] = part
    return bitmap


def _is_marked(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = marks - 1
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _line_words(docs: DataFrame, wanted: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``line`` and ``words`` of the ``wanted`` lines (a struct of ``doc_id`` and ``number``), and of a few others.

    The tasks that read the texts know the wanted lines and their documents from a bitmap of fixed size, so no text
    is shuffled.  Lines that share a bit with a wanted one come along.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, number = (batch.column(c).to_numpy() for c in ("doc_id", "number"))
            marks = np.concatenate([_marks(doc, number), _marks(doc, np.full(len(doc), -1))])
            yield pa.RecordBatch.from_arrays([pa.array(marks)], ["mark"])

    shared = docs.sparkSession.sparkContext.broadcast((ranks, _bitmap(wanted.select("line.*").mapInArrow(mark, "mark long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, bitmap = shared.value
        for batch in batches:
            doc = batch.column("doc_id").to_numpy()
            batch = batch.filter(pa.array(_is_marked(bitmap, _marks(doc, np.full(len(doc), -1)))))
            for part in text_slices(batch, "text", TEXT_AT_ONCE):
                lines, firsts = _lines(part.column("text"))
                owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
                doc, number = part.column("doc_id").to_numpy()[owner], np.arange(len(owner)) - firsts[owner]
                chosen = np.flatnonzero(_is_marked(bitmap, _marks(doc, number)))
                words, starts = line_sets(lines.take(pa.array(chosen)), ranks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[chosen]), pa.array(number[chosen].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words))],
                    ["doc_id", "number", "words"],
                )

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, number int, words array<long>")
    return found.select(F.struct("doc_id", "number").alias("line"), "words")


def _later_copies(lists: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Positions of all lines whose list has an earlier line, or the same one again, with the same content."""
    both = mix(mix(lists.astype(np.uint64)) + content.view(np.uint64))
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    several = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    several = several[np.lexsort((place[several], doc[several], both[several]))]
    return several[1:][both[several][1:] == both[several][:-1]]


def _possible_pairs(
    entry: np.ndarray, doc: np.ndarray, place: np.ndarray, bits: np.ndarray, bits2: np.ndarray, threshold: float, partners: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of later and earlier lines that share a list and may be similar.

    Lists are put in order of size, lines of one size from last to first.  The sizes that a line's partners can have
    are then a stretch of its list, and the line goes through it, nearest sizes first, until it has met ``partners``
    possible ones.
    """
    share = threshold / (1 + threshold)  # of both sizes together, the words in common that the threshold asks for
    size, at = place & (1 << 32) - 1, entry & _LAST_PLACE
    # Words before this one don't count: lines that share one of those meet in its list, too.
    most = np.floor((size - np.where(at == _LAST_PLACE, 0, at) + 1e-6) / share).astype(np.int64) - size
    lists = (entry - at).view(np.uint64)

    def key(size: np.ndarray) -> np.ndarray:
        return lists | np.clip(size, 0, _LAST_PLACE).astype(np.uint64)

    order = np.lexsort((~place, ~doc, key(size)))
    lists, size, most, doc, place, bits, bits2 = (x[order] for x in (lists, size, most, doc, place, bits, bits2))
    keys, own = key(size), np.arange(len(order))
    first = np.searchsorted(keys, key(np.ceil(threshold * size - 1e-5).astype(np.int64)))
    end = np.searchsorted(keys, key(most), "right")
    below, above = np.flatnonzero(np.minimum(own, end) > first), np.flatnonzero(end > own + 1)
    a, step = np.concatenate([below, above]), np.repeat([-1, 1], [len(below), len(above)])
    b = np.concatenate([np.minimum(own, end)[below] - 1, above + 1])
    stop, met = np.concatenate([first[below] - 1, end[above]]), np.zeros(len(order), np.int32)
    while len(a):
        near = np.flatnonzero(most[b] >= size[a])
        later, earlier = a[near], b[near]
        near = (doc[earlier] < doc[later]) | (doc[earlier] == doc[later]) & (place[earlier] < place[later])
        later, earlier = later[near], earlier[near]
        differ = sum(np.bitwise_count((x[later] ^ x[earlier]).view(np.uint64)).astype(np.int64) for x in (bits, bits2))
        total = size[later] + size[earlier]
        near = total - differ >= 2 * (share * total - 1e-6)
        later, earlier = later[near], earlier[near]
        np.add.at(met, later, 1)
        yield order[later], order[earlier]
        b = b + step
        on = np.flatnonzero((b != stop) & (met[a] < partners))
        a, b, step, stop = a[on], b[on], step[on], stop[on]


def _nearest_pairs(entries: DataFrame, threshold: float, partners: int) -> DataFrame:
    """Pairs of lines (``later``, ``earlier``) that share a first word and may be similar.

    Each task gets all ``entries`` of its lists.  Lines with the same words as an earlier one are told by their
    content and have no ``earlier``.  In a list, every other line meets ``partners`` possible ones, or all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        entry, doc, place, content, bits, bits2 = (table.column(c).to_numpy() for c in names)

        def rows(later: np.ndarray, earlier: np.ndarray | None) -> pa.RecordBatch:
            found = [pa.array(x) for at in (later, earlier) if at is not None for x in (doc[at], place[at] >> 32)]
            return pa.RecordBatch.from_arrays((found + [pa.nulls(len(later), pa.int64())] * 2)[:4], ["a", "an", "b", "bn"])

        copies = _later_copies(entry >> _PLACE_BITS, content, doc, place)
        yield rows(copies[entry[copies] & _LAST_PLACE == 0], None)  # they meet in the list of their first word, too
        single = np.delete(np.arange(len(entry)), copies)
        found, count = [], 0
        columns = (x[single] for x in (entry, doc, place, bits, bits2))
        for pair in _possible_pairs(*columns, threshold, partners):
            found.append(pair)
            count += len(pair[0])
            if count >= _PAIRS_AT_ONCE:
                yield rows(*(single[np.concatenate(x)] for x in zip(*found)))
                found, count = [], 0
        if count:
            yield rows(*(single[np.concatenate(x)] for x in zip(*found)))

    names = ["entry", "doc_id", "place", "content", "bits", "bits2"]
    dealt = entries.select(*names).repartition(F.shiftright("entry", _PLACE_BITS))
    found = dealt.mapInArrow(run, "a long, an long, b long, bn long").distinct()
    line = [F.struct(F.col(x).alias("doc_id"), F.col(f"{x}n").cast("int").alias("number")) for x in "ab"]
    return found.select(line[0].alias("later"), F.when(F.col("b").isNotNull(), line[1]).alias("earlier"))


def _all_pairs(entries: DataFrame, own: DataFrame, threshold: float) -> DataFrame:
    """Pairs of the lines with the entries ``own`` and every earlier line that shares a first word and may be similar.

    The bounds of ``_possible_pairs`` are conditions of the join, so only pairs that meet them leave it.
    """
    size, left, lists, line = {}, {}, {}, {}
    for x in "ab":
        entry, place = F.col(f"{x}.entry"), F.col(f"{x}.place")
        at = entry.bitwiseAND(_LAST_PLACE)
        size[x] = place.bitwiseAND((1 << 32) - 1)
        left[x] = size[x] - F.when(at == _LAST_PLACE, 0).otherwise(at)
        lists[x] = F.shiftright(entry, _PLACE_BITS)
        line[x] = F.struct(F.col(f"{x}.doc_id").alias("doc_id"), F.shiftright(place, 32).cast("int").alias("number"))
    total = size["a"] + size["b"]
    least = total * (threshold / (1 + threshold)) - 1e-6
    differ = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in ("bits", "bits2"))
    earlier = (F.col("b.doc_id") < F.col("a.doc_id")) | (
        (F.col("b.doc_id") == F.col("a.doc_id")) & (F.col("b.place") < F.col("a.place")))
    possible = earlier & (F.least(left["a"], left["b"]) >= least) & (total - differ >= 2 * least)
    both = own.alias("a").join(entries.alias("b"), (lists["a"] == lists["b"]) & possible)
    return both.select(line["a"].alias("later"), line["b"].alias("earlier")).distinct()


def removed_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and the ascending numbers (from 0) of its ``removed`` lines, those similar to an earlier one, if it has any.

    Lines come in order of document and number; case, punctuation and the order
    of words do not count, and lines without a word never repeat.  A line that is similar to one of the nearest
    possible partners is settled, so large groups of copies take linear time;
    the few that met enough partners, but no similar one, are compared with all.
    The lines of a very frequent word are compared in pairs of blocks, each in a task of its own.

    ``doc_id`` must be unique; rows without one are left out.  Texts may have any
    number of lines.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    ranks = word_ranks(docs)
    lines = stored(_prefixes(docs, ranks, threshold), "lines")

    def entries(lines: DataFrame) -> DataFrame:
        place = F.shiftleft(F.col("number").cast("long"), 32) + F.col("size")
        return lines.select("doc_id", place.alias("place"), "content", "bits", "bits2", F.explode("entries").alias("entry"))

    def similar(pairs: DataFrame) -> DataFrame:
        """The later line of each similar pair."""
        wanted = pairs.select(F.explode(F.array("later", "earlier")).alias("line")).distinct()
        words = stored(_line_words(docs, wanted, ranks), "line-words")
        both = pairs.join(words.toDF("later", "_a"), "later").join(words.toDF("earlier", "_b"), "earlier")
        common = F.size(F.array_intersect("_a", "_b"))
        return both.where(common >= threshold * (F.size("_a") + F.size("_b") - common) - 1e-6).select("later").distinct()

    found = stored(_nearest_pairs(entries(lines), threshold, FIRST_PARTNERS), "line-pairs")
    copies, pairs = found.where("earlier is null").select("later"), found.where("earlier is not null")
    repeats = stored(similar(pairs), "repeats")
    unsettled = pairs.groupBy("later").count().where(F.col("count") >= FIRST_PARTNERS).join(repeats, "later", "left_anti")
    unsettled = stored(unsettled.select("later.*"), "unsettled")
    if not unsettled.isEmpty():
        own = entries(lines.join(unsettled, ["doc_id", "number"], "left_semi"))
        repeats = repeats.union(similar(stored(_all_pairs(entries(lines), own, threshold), "line-pairs")))
    repeated = lines.where("copy").select("doc_id", "number").union(copies.union(repeats).select("later.*"))
    return repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("number")).alias("removed"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``number`` (from 0) of every line that is similar to an earlier one: see ``removed_lines``."""
    return removed_lines(docs, threshold).select("doc_id", F.explode("removed").alias("number"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without lines that repeat an earlier one; all columns stay and ``n_chars`` is counted again.

    Documents with no word left after the removal go, as all they said is
    kept elsewhere.  Documents from which nothing was removed stay as they are.
    """
    rows = docs.select("doc_id", F.struct(*all_columns(docs)).alias("_row"))
    joined = rows.join(removed_lines(docs, threshold), "doc_id", "left")
    lines = F.filter(F.split("_row.text", "\n"), lambda x, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("_row.text")).otherwise(F.array_join(lines, "\n"))
    changed = joined.select("_row", "removed", text.alias("_new")).where(F.col("removed").isNull() | F.col("_new").rlike(r"[\p{L}\p{N}]"))
    return with_text(changed, docs, "_row", F.col("_new"))
