"""Words of many texts as 64-bit hashes, computed with vector arithmetic on UTF-8 bytes.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, in
lower case; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.batches import filled

_BASE = 0x9E3779B97F4A7C15
#: For each byte, 1 if it is part of a word.
_WORD_BYTE = bytes(48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(
    texts: pa.Array, stem: int = 0, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and where each text's words start (one more entry at the end).

    The third array has the hashes of the words' first ``stem`` bytes.
    """
    lower = filled(lower(texts.cast(pa.string())))
    ends = np.frombuffer(lower.buffers()[1], np.int32)[: len(lower) + 1].astype(np.int64)
    if not ends[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(lower) + 1, np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(lower.buffers()[2], np.uint8)[: ends[-1]]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(_WORD_BYTE), bool)
    edge = inside[1:] != inside[:-1]
    cuts = ends[1:-1]
    both = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    bounds = np.flatnonzero(edge)
    if len(both):  # a text ends in a word and the next begins with one
        bounds = np.sort(np.concatenate([bounds, both, both]))
    starts, stops = bounds[::2], bounds[1::2]
    up, down = _powers(1 << max(22, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = np.add(data, 1, dtype=np.uint64)
    values *= up[: len(data)]
    np.cumsum(values, out=sums[1:])
    stems = mix((sums[np.minimum(stops, starts + stem)] - sums[starts]) * down[starts]) if stem else starts[:0]
    return mix((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, ends), stems


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words, never across texts.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.zeros(len(offsets), np.int64)
    np.cumsum(made, out=out_offsets[1:])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    at = np.repeat(offsets[:-1] - out_offsets[:-1], made) + np.arange(out_offsets[-1])
    last = np.repeat(offsets[1:], made)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
    return mix(value), out_offsets
