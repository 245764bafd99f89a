"""Near-duplicate documents by consistent weighted sampling of their word shingles.

A document is a weighted set of shingles (runs of five words), weighted by
frequency in the document and, mildly, by rarity in the corpus.  Improved
consistent weighted sampling draws the same sample from two such sets with a
chance equal to their weighted Jaccard similarity.  Samples form bands; documents
that share a band are candidates, and their exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices
from tessera.llm.components import connected_components
from tessera.llm.counts import count_table
from tessera.llm.tables import all_columns, stored
from tessera.llm.words import mix, shingles, word_hashes

SHINGLE, BANDS, ROWS = 5, 10, 3
#: Shingles are counted in this many cells.
CELLS = 1 << 18
#: How much more a unique shingle weighs than one that every document has.
RARITY = 0.25
#: Texts that the others of a group are compared with, so groups of up to one more are compared in full.
LEADERS = 7
#: Where leaders leave a band in several classes, its texts also meet by so many of their rarest shingles.
RARE = 8
#: Longs of a text's bitmap.  Each shingle flips one bit, so texts differ in at least as many shingles as bits.
BITMAP = 16
#: Texts with a common rare shingle meet in blocks of about this many.
BLOCK = 1000
_KEY_BITS, _POOL = 44, 1 << 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their frequencies, and where each text's set starts."""
    words, offsets, _ = word_hashes(texts)
    keys, offsets = shingles(words, offsets, SHINGLE)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    both = np.sort(owner << np.uint64(_KEY_BITS) | keys >> np.uint64(64 - _KEY_BITS))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    distinct = both[first]
    starts = np.searchsorted(distinct, np.arange(len(offsets), dtype=np.uint64) << np.uint64(_KEY_BITS))
    return distinct & np.uint64((1 << _KEY_BITS) - 1), np.diff(np.append(first, len(both))), starts


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(_KEY_BITS - 18)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles in each cell, from the number of documents that have them.

    Cells that rare shingles share make them look a little less rare; all
    documents count, and the table's size does not depend on their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts = np.bincount(_cell(shingle_sets(part.column("text"))[0]), minlength=CELLS + 1)
                counts[CELLS] = part.num_rows
                yield counts

    counts = count_table(docs.select("text"), count, CELLS + 1)
    total = counts[CELLS]
    rarity = np.log1p(total / (1 + counts[:CELLS])) / np.log1p(total + 1)
    return (1 + RARITY * np.clip(rarity, 0, 1)).astype(np.float32)


@lru_cache(maxsize=1)
def _pool() -> tuple[np.ndarray, ...]:
    draw = np.random.default_rng(11)
    r = draw.gamma(2, 1, _POOL)
    return tuple(x.astype(np.float32) for x in (r, 1 / r, np.log(draw.gamma(2, 1, _POOL)) - r, draw.uniform(0, 1, _POOL)))


def bitmaps(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``BITMAP`` longs for each non-empty set, in which every shingle flips the bit of its hash."""
    at = (mix(keys) >> np.uint64(32)).astype(np.int64) % (64 * BITMAP)
    place = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys)))) * (64 * BITMAP) + at
    odd = (np.bincount(place, minlength=len(starts) * 64 * BITMAP) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(len(starts), BITMAP)


def band_keys(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of ``BANDS`` bands of ``ROWS`` weighted samples for each non-empty set.

    Every shingle looks up its random numbers by a hash of its own in a shared
    pool, so all texts see the same ones.
    """
    r, inverse, log_c, beta = _pool()
    logs, counts = np.log(weights), np.diff(np.append(starts, len(keys)))
    out = np.zeros((len(starts), BANDS), np.uint64)
    for sample in range(BANDS * ROWS):
        at = (mix(keys + np.uint64(sample << _KEY_BITS)) >> np.uint64(48)).astype(np.int32)
        rate, shift = r[at], beta[at]
        step = np.floor(logs * inverse[at] + shift)
        value = log_c[at] - rate * (step - shift)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
        chosen = least[np.searchsorted(least, starts)]
        drawn = mix(keys[chosen] * np.uint64(64) + step[chosen].astype(np.int64).astype(np.uint64) + np.uint64(sample))
        band = out[:, sample // ROWS]
        band[:] = mix(band + drawn)
    return out


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``content`` (a hash of its weighted set), ``weight``, ``bands`` and ``bits`` of each document with a word."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, counts, starts = shingle_sets(part.column("text"))
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                starts = starts[full]
                weight = shared.value[_cell(keys)] * counts.astype(np.float32)
                content = [
                    np.add.reduceat(mix(keys * np.uint64(odd) + counts.astype(np.uint64)), starts) for odd in (3, 5)
                ]
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                    for x in (band_keys(keys, weight, starts).view(np.int64), bitmaps(keys, starts))
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(full)), *(pa.array(c.view(np.int64)) for c in content),
                     pa.array(np.add.reduceat(weight.astype(np.float64), starts)), *lists],
                    ["doc_id", "content", "content2", "weight", "bands", "bits"],
                )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        sign, "doc_id long, content long, content2 long, weight double, bands array<long>, bits array<long>"
    )


def _may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether the weights and bitmaps of the rows ``a`` and ``b`` allow a similarity of ``threshold``; never false for similar texts.

    A shingle weighs at least 1, so what two texts do not share weighs at least as much as the number of bits that differ.
    """
    both = F.col(f"{a}.weight") + F.col(f"{b}.weight")
    differ = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP))
    lighter, heavier = F.least(f"{a}.weight", f"{b}.weight"), F.greatest(f"{a}.weight", f"{b}.weight")
    return (lighter >= threshold * heavier - 1e-2) & (differ <= (1 - threshold) / (1 + threshold) * both + 1e-2)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts have a weighted Jaccard similarity of ``threshold`` or more."""
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, "text_a"):
                for part in text_slices(half, "text_b"):
                    sets, sums = [], []
                    for column in ("text_a", "text_b"):
                        keys, counts, starts = shingle_sets(part.column(column))
                        owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
                        weight = shared.value[_cell(keys)] * counts
                        sets.append((owner.astype(np.uint64) << np.uint64(_KEY_BITS) | keys, weight, owner))
                        sums.append(np.bincount(owner, weight, part.num_rows))
                    (left, left_weight, owner), (right, right_weight, _) = sets
                    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
                    common = np.bincount(owner[i], np.minimum(left_weight[i], right_weight[j]), part.num_rows)
                    yield part.select(["a", "b"]).filter(pa.array(common >= threshold * (sums[0] + sums[1] - common) - 1e-6))

    pairs = stored(pairs, "possible-pairs")
    left, right = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _leader_pairs(groups: DataFrame, leaders: int, threshold: float) -> DataFrame:
    """Pairs of a group's ``leaders`` best linked texts with its texts of other classes that may be similar.

    ``groups`` has ``key``, ``node`` with its ``weight`` and ``bits``, its ``class_id`` and its number of ``links`` so far.
    """
    order = Window.partitionBy("key").orderBy(F.desc("links"), F.xxhash64("node"), "node")
    first = groups.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= leaders)
    pairs = groups.alias("x").join(first.alias("y"), "key").where((F.col("x.class_id") != F.col("y.class_id")) & _may_be_similar("x", "y", threshold))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def rare_shingles(texts: pa.Array, weights: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each text, one of which every text as similar as ``threshold`` has among its own.

    Returns the text's number, the shingle, the weight of the text from there on in
    order of rarity, and its whole weight.
    """
    keys, counts, starts = shingle_sets(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    weight = weights[_cell(keys)].astype(np.float64)
    order = np.lexsort((keys, -weight, owner))
    keys, sums = keys[order], np.concatenate([[0.0], np.cumsum((weight * counts)[order])])
    total = (sums[starts[1:]] - sums[starts[:-1]])[owner]
    left = sums[starts[1:]][owner] - sums[:-1]
    rare = left >= threshold * total - 1e-3
    return owner[rare], keys[rare], left[rare], total[rare]


def _possible_pairs(nodes: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """All pairs of ``nodes`` of different classes whose common rare shingles and bitmaps allow a similarity of ``threshold``.

    A shingle that many texts have is dealt out as pairs of blocks, so no task gets all of them.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, keys, left, total = rare_shingles(part.column("text"), shared.value, threshold)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(owner)) for c in ("node", "class_id", "bits")),
                     pa.array(keys.view(np.int64)), pa.array(left), pa.array(total)],
                    ["node", "class_id", "bits", "shingle", "left", "weight"],
                )

    rare = stored(nodes.join(texts, "node").select("node", "class_id", "bits", "text").mapInArrow(
        run, "node long, class_id long, bits array<long>, shingle long, left double, weight double"), "rare-shingles")
    uses = rare.groupBy("shingle").agg(
        F.min("class_id").alias("_a"), F.max("class_id").alias("_b"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    rare = rare.join(uses.where("_a < _b").select("shingle", "_blocks"), "shingle")
    own, other = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    row = [F.col(c) for c in ("shingle", "node", "class_id", "bits", "left", "weight")]
    a, b = rare.select(*row, own.alias("_x"), other.alias("_y")).alias("a"), rare.select(*row, own.alias("_y"), other.alias("_x")).alias("b")
    common = F.least("a.left", "b.left") >= threshold / (1 + threshold) * (F.col("a.weight") + F.col("b.weight")) - 1e-3
    met = a.join(b, ["shingle", "_x", "_y"]).where(
        (F.col("a.class_id") < F.col("b.class_id")) & common & _may_be_similar("a", "b", threshold))
    return met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def _by_rare_shingles(nodes: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The ``nodes`` once for each of ``RARE`` shingles, the least by hash among the text's rarest ones, as ``key``.

    What many texts of a band share is not rare among them, so these groups are small, and copies of one text meet in most of them.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, keys, *_ = rare_shingles(part.column("text"), shared.value, threshold)
                hashes = mix(keys)
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                least = np.arange(len(owner)) - np.searchsorted(owner, owner) < RARE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[least].view(np.int64)), *(part.column(c).take(pa.array(owner[least])) for c in columns)],
                    ["key", *columns])

    columns = ["node", "class_id", "links", "weight", "bits"]
    return nodes.join(texts.select("node", "text"), "node").select(*columns, "text").mapInArrow(
        run, "key long, node long, class_id long, links long, weight double, bits array<long>")


def _left_by_leaders(bands: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``class_id`` of the texts in bands that leaders left in several classes without comparing all of their pairs."""
    classed = bands.join(classes, "node", "left").select("key", "node", F.coalesce("class_id", "node").alias("class_id"))
    size = F.count(F.lit(1)).alias("_size")
    open_bands = classed.groupBy("key").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b"), size).where(
        (F.col("_a") < F.col("_b")) & (F.col("_size") > LEADERS + 1))
    return classed.join(open_bands.select("key"), "key", "left_semi").select("node", "class_id").distinct()


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id``, the least ``doc_id`` among a document and its near copies, direct or through others.

    Equal shingle sets are joined first, so exact copies cost one row each.  All
    texts of a band are compared with two leaders.  Where that leaves several
    classes in a band, its texts are compared with more leaders, and so are those that share a rare
    shingle, in groups that are mostly small enough to be compared in full.  So most of a large group is joined with a
    number of comparisons that grows with the number of its texts.  What is then still in several classes of a large band is
    compared wherever common rare shingles allow the similarity.  Pairs are left out only where weights, bitmaps or
    rare shingles prove that they are not similar, so all similar texts that share a band end up in one class.
    In that last step, the pairs held against these bounds can grow with the square of such a rest; hardly more than the
    similar ones pass and are compared in full.

    Similar texts may share no band: about one pair in a thousand just above the threshold.  With ``exact`` the last step covers all
    texts, not just those of large bands, and none is missed.

    Rarity weighs mildly.  With the full inverse document frequency, what a large group of near copies
    shares would weigh next to nothing, and its members would no longer be similar.

    Rows with the same ``doc_id`` are one document.  Null ids are left out; texts
    without a word are in no group.  Very long texts are compared whole.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    weights = shingle_weights(docs)
    signed = stored(signatures(docs, weights), "signatures")
    content = ["content", "content2"]
    first = F.min(F.struct("doc_id", "weight", "bands", "bits")).alias("first")
    texts = stored(signed.groupBy(*content).agg(first).select(*content, "first.weight", "first.bands", "first.bits", F.col("first.doc_id").alias("node")), "contents")
    members = signed.select("doc_id", *content).join(texts.select(*content, "node"), content).select("doc_id", "node")
    bands = texts.select("node", F.posexplode("bands")).select("node", F.xxhash64("pos", "col").alias("key"))
    bands = bands.join(bands.groupBy("key").count().where("count > 1").select("key"), "key")
    bands = stored(bands.join(texts.select("node", "weight", "bits"), "node"), "bands")
    if not exact:
        texts = texts.join(bands.select("node").distinct(), "node", "left_semi")
    texts = stored(texts.select("node", "weight", "bits").join(docs.withColumnRenamed("doc_id", "node"), "node"), "candidate-texts")

    pairs = _leader_pairs(bands.withColumn("class_id", F.col("node")).withColumn("links", F.lit(0)), 2, threshold)
    near = stored(similar_pairs(pairs, texts, weights, threshold), "near-pairs")
    classes = connected_components(near)
    degrees = near.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    classed = bands.join(classes.join(degrees, "node"), "node", "left").select(
        "key", "node", F.coalesce("class_id", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "weight", "bits")
    mixed = classed.groupBy("key").agg(F.min("class_id").alias("_a"), F.max("class_id").alias("_b")).where("_a < _b")
    mixed = stored(classed.join(mixed.select("key"), "key"), "mixed-bands")
    rare = _by_rare_shingles(mixed.drop("key").dropDuplicates(["node"]), texts, weights, threshold)
    pairs = _leader_pairs(mixed.unionByName(rare), LEADERS, threshold)
    near = near.union(stored(similar_pairs(pairs, texts, weights, threshold), "near-pairs"))
    classes = connected_components(near)
    if exact:
        rest = texts.select("node").join(classes, "node", "left").select("node", F.coalesce("class_id", "node").alias("class_id"))
    else:
        rest = _left_by_leaders(mixed.select("key", "node"), classes)
    rest = stored(rest, "classes")
    if not rest.isEmpty():
        more = similar_pairs(_possible_pairs(rest, texts, weights, threshold), texts, weights, threshold)
        classes = connected_components(near.union(stored(more, "near-pairs")))
    nodes = members.join(classes, "node", "left").select("doc_id", F.coalesce("class_id", "node").alias("class_id"))
    return docs.select("doc_id").distinct().join(
        nodes.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left"
    ).select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, exact: bool = False) -> DataFrame:
    """The documents that have the least ``doc_id`` of their class, with all columns; rows without an id stay.

    With ``exact``, similar texts that share no band count as well.
    """
    copies = duplicate_classes(docs, threshold, exact).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*all_columns(docs))
