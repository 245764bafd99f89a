"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary file lists byte strings by merge rank.  Each becomes a piece of
a sentencepiece BPE model, its bytes written as printable characters and its
score the negative rank, so the library merges the lowest rank first.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_proto

from tessera.llm.batches import binary_array, filled, offsets_of, ragged_take, text_slices

#: How the rank files' tokenizer splits a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Unicode white space, as the split pattern understands it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Splits at white space only where SPLIT_PATTERN splits too, so each distinct chunk is split once.
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_FINE = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))

#: Words an encoder remembers before it starts afresh.
KNOWN_WORDS = 300_000


def parse_ranks(data: bytes) -> list[bytes]:
    """Byte strings of a rank file (base64 and rank per line), ordered by rank from 0."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()) if token)
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in pairs]


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else the next from U+0100."""
    spare = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def build_model(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model whose ids are the tokens' ranks."""
    chars, model = byte_characters(), model_proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chars[b] for b in token), score=-rank, type=1)
    model.pieces.add(piece="<unk>", score=0, type=2)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type, trainer.vocab_size, trainer.unk_id = 2, len(tokens) + 1, len(tokens)
    trainer.bos_id = trainer.eos_id = trainer.pad_id = -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class WordEncoder:
    """Encodes words through a dictionary, calling ``encode`` only for words not met lately.

    ``encode`` maps a list of words to their ids, flat, and the number of ids of each.
    At most ``KNOWN_WORDS`` words and those of one slice are remembered.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words, self.known = encode, {}
        self.ids, self.starts, self.lengths = array("i"), array("q"), array("q")

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and the number of ids of each word."""
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.known) > KNOWN_WORDS:
            self.__init__(self.encode_words)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = self.known
        new = [w for w in distinct if w not in known]
        if new:
            ids, lengths = self.encode_words(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.starts.frombytes((offsets_of(lengths)[:-1] + len(self.ids)).astype(np.int64).tobytes())
            self.lengths.frombytes(lengths.astype(np.int64).tobytes())
            self.ids.frombytes(ids.astype(np.int32).tobytes())
        at = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        at = at[coded.indices.to_numpy()]
        lengths = np.array(self.lengths)[at]
        return ragged_take(np.array(self.ids), np.array(self.starts)[at], lengths), lengths


class ByteBpe:
    """Encodes and decodes batches of texts by the ranks of one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=build_model(tokens))
        self.letters = np.array([ord(c) for c in byte_characters()], "<u4")
        self.words = WordEncoder(self._encode_words)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = offsets_of(self.token_sizes)[:-1]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [_FINE.findall(w) for w in words]
        raw = pa.array([p for found in parts for p in found], pa.string())
        ends = np.frombuffer(raw.buffers()[1], np.int32)[: len(raw) + 1].tolist()
        mapped = self.letters[np.frombuffer(raw.buffers()[2], np.uint8)[: ends[-1]]].tobytes().decode("utf-32-le")
        found = self.pieces.encode([mapped[a:b] for a, b in zip(ends[:-1], ends[1:])], num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum()))
        firsts = offsets_of(np.fromiter(map(len, parts), np.int64, len(parts)))
        return flat, np.diff(offsets_of(counts)[firsts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and where each text's ids start (one more entry at the end)."""
        words, counts = [], []
        for text in filled(texts).to_pylist():
            found = _CHUNKS.findall(text)
            words += found
            counts.append(len(found))
        ids, lengths = self.words.encode(pa.array(words, pa.string()))
        return ids, offsets_of(lengths)[offsets_of(np.array(counts, np.int64))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id lists, flat, and where each list's bytes start."""
        sizes = self.token_sizes[ids]
        return ragged_take(self.token_bytes, self.token_starts[ids], sizes), offsets_of(sizes)[offsets]


@lru_cache(maxsize=1)
def byte_bpe(ranks: bytes) -> ByteBpe:
    """The coder of a rank file's content; a Python worker keeps it for its next tasks."""
    return ByteBpe(parse_ranks(ranks))


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, its token ``ids`` and the ``decoded`` bytes of those ids, one row per document.

    ``ids`` are packed little-endian 32-bit integers.  A null text counts as
    empty and has no ids.  Repeated rows give repeated results; other columns
    of ``docs`` are ignored.  ``ranks`` is the content of a rank file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = coder.encode(part.column("text"))
                decoded, ends = coder.decode(ids, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binary_array(ids.astype("<i4"), offsets), binary_array(decoded, ends)],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
