"""Language identification by unigram piece models that sum over all segmentations.

A word's probability in a language is the sum, over every way to cut it into
pieces of a fixed vocabulary, of the product of the pieces' probabilities.  The
forward algorithm finds that sum in one pass over the word.  The piece
probabilities are learned with expectation maximisation from texts whose
language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import filled, text_slices
from tessera.llm.counts import count_table
from tessera.llm.tables import stored

MAX_PIECE = 8
#: Longer words are scored in parts of this many bytes.
MAX_WORD = 32
UNKNOWN = "und"
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), (0xD6E8FEB86659FD93, 0xA24BAED4963EE407)
_TABLE_BITS = 20
#: Every byte of a word multiplies its probability by this power of two, so that unlikely words don't vanish.
_SCALE = 30
#: Distinct words whose sums are held at once.
WORDS_AT_ONCE = 1 << 16


class PieceTable:
    """Ids of byte strings of up to ``MAX_PIECE`` bytes, looked up by their hashes for many words at once."""

    def __init__(self, tokens: list[bytes]):
        singles = [bytes([b]) for b in range(256)]
        longer = sorted({t for t in tokens if 1 < len(t) <= MAX_PIECE and t == t.lower()})
        self.pieces = singles + longer
        keys = np.array([self.key(p) for p in longer], np.uint64)
        self.keys = np.concatenate([np.zeros(257, np.uint64), keys])  # entry 0: no piece
        self.slots, left = [], np.arange(257, len(self.keys))
        for spread in _SPREAD:
            table = np.zeros(1 << _TABLE_BITS, np.int32)
            at = self.slot(self.keys[left], spread)
            table[at] = left
            self.slots.append(table)
            left = left[table[at] != left]
        self.rest = dict(zip(self.keys[left].tolist(), left.tolist()))
        self.lengths = np.array([0] + [len(p) for p in self.pieces])

    @staticmethod
    def key(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * int(_BASE) + b + 1) & (1 << 64) - 1
        return value

    @staticmethod
    def slot(keys: np.ndarray, spread: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(spread)) >> np.uint64(64 - _TABLE_BITS)

    def scaled(self, probs: np.ndarray) -> np.ndarray:
        """The pieces' probabilities, each times ``2 ** _SCALE`` for every byte."""
        return np.ldexp(probs, _SCALE * self.lengths[:, None])

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Entries of the pieces with these keys; 0 where there is none."""
        out = np.zeros(len(keys), np.int32)
        for table, spread in zip(self.slots, _SPREAD):
            found = table[self.slot(keys, spread)]
            np.copyto(out, found, where=self.keys[found] == keys)
        for key, entry in self.rest.items():
            out[keys == np.uint64(key)] = entry
        return out


@dataclass
class WordSet:
    """Distinct words by descending length, as bytes in columns, and how often each text has each."""

    data: np.ndarray
    active: list[int]
    order: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray

    def blocks(self) -> Iterator[WordSet]:
        """The same distinct words in sets of at most ``WORDS_AT_ONCE``."""
        for start in range(0, self.data.shape[1], WORDS_AT_ONCE):
            data = self.data[:, start : start + WORDS_AT_ONCE]
            active = [min(max(many - start, 0), data.shape[1]) for many in self.active]
            yield WordSet(data, active, self.order[start : start + WORDS_AT_ONCE], self.indices, self.offsets)


def letter_words(texts: pa.Array) -> WordSet:
    """The words (a letter, and the letters and marks behind it) of texts in lower case, each distinct word once."""
    lower = pc.replace_substring_regex(pc.utf8_lower(filled(texts)), r"[^\pL\pM]+", " ")
    lower = pc.replace_substring_regex(lower, r"(^| )\pM+", " ")
    split = pc.ascii_split_whitespace(lower)
    words = pc.list_flatten(split)
    if len(words) and pc.max(pc.binary_length(words)).as_py() > MAX_WORD:
        pieces, lengths = [], []
        for text in split.to_pylist():
            raw = [w.encode() for w in text]
            cut = [w[i : i + MAX_WORD] for w in raw for i in range(0, len(w), MAX_WORD)]
            pieces += cut
            lengths.append(len(cut))
        words, offsets = pa.array(pieces, pa.binary()), np.cumsum([0, *lengths])
    else:
        words, offsets = words.cast(pa.binary()), np.asarray(split.offsets).astype(np.int64)
    present = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    offsets = np.concatenate([[0], np.cumsum(present)])[offsets - offsets[0]]
    coded = words.filter(pa.array(present)).dictionary_encode()
    sizes = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False)
    order = np.argsort(-sizes, kind="stable")
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    flat = np.frombuffer(b"".join(coded.dictionary.to_pylist()) + bytes(MAX_WORD), np.uint8)
    data = flat[ends[order][None, :] + np.arange(int(sizes.max(initial=0)))[:, None]]
    active = [int((sizes > j).sum()) for j in range(len(data))]
    return WordSet(data, active, order, coded.indices.to_numpy(), offsets)


def forward(words: WordSet, table: PieceTable, probs: np.ndarray) -> tuple[np.ndarray, list]:
    """Sums over all segmentations of every prefix; ``probs`` has a row for each entry of ``table``.

    Also returns, for each end, the pieces that end there as (length, entries).
    """
    n, langs = words.data.shape[1], probs.shape[1]
    sums = np.zeros((len(words.data) + 1, n, langs))
    sums[0] = 1
    hashes = [np.zeros(n, np.uint64)]
    power, found = [np.uint64(1)], []
    with np.errstate(over="ignore"):
        for _ in range(MAX_PIECE):
            power.append(power[-1] * _BASE)
        for end, many in enumerate(words.active, 1):
            byte = words.data[end - 1, :many]
            hashes.append(hashes[-1][:many] * _BASE + byte + np.uint64(1))
            here = [(1, byte.astype(np.int32) + 1)]
            for size in range(2, min(MAX_PIECE, end) + 1):
                here.append((size, table.ids(hashes[end] - hashes[end - size][:many] * power[size])))
            total = sums[end]
            for size, entries in here:
                total[:many] += sums[end - size, :many] * probs[entries]
            found.append(here)
    return sums, found


def word_log_probs(words: WordSet, table: PieceTable, probs: np.ndarray) -> np.ndarray:
    """Log probability of each distinct word (in dictionary order) in each language."""
    out, probs = np.empty((words.data.shape[1], probs.shape[1])), table.scaled(probs)
    for block in words.blocks():
        sums, _ = forward(block, table, probs)
        sizes = np.zeros(block.data.shape[1], np.int64)
        for many in block.active:
            sizes[:many] += 1
        out[block.order] = np.log(sums[sizes, np.arange(len(sizes))]) - sizes[:, None] * _SCALE * np.log(2)
    return out


def expected_counts(words: WordSet, weights: np.ndarray, table: PieceTable, probs: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations; ``weights`` says how often each word occurs by language."""
    return sum(_expected_counts(block, weights[block.order], table, table.scaled(probs)) for block in words.blocks())


def _expected_counts(words: WordSet, weights: np.ndarray, table: PieceTable, probs: np.ndarray) -> np.ndarray:
    sums, found = forward(words, table, probs)
    back = np.zeros_like(sums)
    counts = np.zeros_like(probs)
    for end in range(len(words.active), 0, -1):
        many = words.active[end - 1]
        last = words.active[end] if end < len(words.active) else 0
        back[end, last:many] = weights[last:many] / sums[end, last:many]
        for size, entries in found[end - 1]:
            share = probs[entries] * back[end, :many]
            back[end - size, :many] += share
            share *= sums[end - size, :many]
            for lang in range(probs.shape[1]):
                counts[:, lang] += np.bincount(entries, share[:, lang], len(counts))
    counts[0] = 0
    return counts


@dataclass
class LanguageModel:
    """Piece probabilities (rows) by language (columns)."""

    languages: list[str]
    tokens: list[bytes]
    probs: np.ndarray


def fit(
    labelled: DataFrame, tokens: list[bytes], iterations: int = 2, smoothing: float = 50.0,
    max_documents: int = 20_000,
) -> LanguageModel:
    """Learn piece probabilities from the ``text`` and ``lang`` of rows where both are known.

    Each language is learned from about ``max_documents`` distinct texts, picked by
    their hash, or from all it has if they are fewer; copies count once, and rare
    languages are learned from a table of any size.  ``smoothing`` pieces are added to each language in the proportions
    of all languages together.  With no usable row every text gets ``und``.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    hashes = rows.select("lang", F.xxhash64("text").alias("_hash")).distinct()
    sizes = {r["lang"]: r["count"] for r in hashes.groupBy("lang").count().collect()}
    languages, table = sorted(sizes), PieceTable(tokens)
    shape = (len(table.keys), len(languages))
    lengths = table.lengths
    start = np.where(lengths, np.exp2(-2.0 * lengths), 0)
    probs = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    spark = labelled.sparkSession
    limits = [(lang, int(min(1.0, max_documents / n) * (1 << 30))) for lang, n in sizes.items()]
    limits = F.broadcast(spark.createDataFrame(limits, "lang string, _limit long"))
    picked = rows.join(limits, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("_limit"))
    sample = stored(picked.select("text", "lang").distinct(), "language-sample")
    for _ in range(iterations if languages else 0):
        shared = spark.sparkContext.broadcast((table, probs))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            table, probs = shared.value
            for batch in batches:
                for part in text_slices(batch, "text", 1 << 20):
                    words = letter_words(part.column("text"))
                    code = pc.index_in(part.column("lang"), pa.array(languages)).to_numpy()
                    lang = np.repeat(code, np.diff(words.offsets))
                    many = words.data.shape[1]
                    weights = np.bincount(words.indices * len(languages) + lang, minlength=many * len(languages))
                    if many:
                        yield expected_counts(words, weights.reshape(many, -1).astype(float), table, probs).ravel()

        counts = count_table(sample, count, shape[0] * shape[1]).reshape(shape)
        together = counts.sum(axis=1) + np.where(lengths, 1e-3, 0)
        counts += smoothing * (together / together.sum())[:, None]
        probs = counts / counts.sum(axis=0)
    return LanguageModel(languages, tokens, probs)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language given the text.

    Texts that are null or have no letter get ``und`` and score 0.  Very long
    texts are scored whole, their distinct words in blocks.  Each
    repeated row gets its own result; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table, names = PieceTable(model.tokens), np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                words = letter_words(part.column("text"))
                known = (np.diff(words.offsets) > 0) & (len(model.languages) > 0)
                best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
                if known.any():
                    logs = word_log_probs(words, table, model.probs)[words.indices]
                    total = np.add.reduceat(logs, words.offsets[:-1][known])
                    weight = np.exp(total - total.max(axis=1, keepdims=True))
                    best[known] = total.argmax(axis=1)
                    score[known] = weight.max(axis=1) / weight.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
