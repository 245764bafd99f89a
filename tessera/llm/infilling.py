"""Training texts for filling in the middle: two cuts between lines, and the parts in another order.

Where a text is cut depends on its number of lines.  A rolling hash divides the
text into chunks whose ends depend on their content, so texts that share a
passage share its chunks.  Line and character counts of chunks are remembered,
and those of a text's chunks add up to its own and say which chunk has a cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import filled, text_slices
from tessera.llm.words import mix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The rolling hash covers this many bytes.
WINDOW = 32
#: A chunk ends where these bits of the hash are zero, after about 1 KB; shorter chunks join the next.
_END_BITS, LEAST_CHUNK = np.uint32(0x3FF << 22), 128
#: A task remembers chunks of this many bytes in all before it starts afresh.
KNOWN_BYTES = 64 << 20
_BYTE_VALUES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions behind which the rolling hash ends a chunk.

    Each byte's value moves up one bit per step, so after ``WINDOW`` bytes it is gone.
    """
    rolling, span = _BYTE_VALUES[data], 1
    while span < WINDOW:
        rolling[span:] += rolling[:-span] << np.uint32(span)
        span *= 2
    return np.flatnonzero(rolling & _END_BITS == 0) + 1


class ChunkCounts:
    """Newlines and characters of chunks, counted once for each content that is remembered."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def count(self, chunk: bytes) -> tuple[int, int]:
        """Newlines and code points that begin in the chunk."""
        found = self.known.get(chunk)  # compares the content, not just its hash
        if found is None:
            found = chunk.count(b"\n"), characters(chunk)
            if self.size + len(chunk) > KNOWN_BYTES:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


def characters(data: bytes) -> int:
    """Number of code points that begin in UTF-8 ``data``."""
    return len(data) - int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80))


class ChunkedText:
    """Line and character positions of one text from the counts of its chunks."""

    def __init__(self, text: bytes, ends: list[int], counts: ChunkCounts):
        self.text, self.starts = text, [0]
        for end in [*ends, len(text)]:
            if end - self.starts[-1] >= LEAST_CHUNK or end == len(text) > self.starts[-1]:
                self.starts.append(end)
        found = [counts.count(text[a:b]) for a, b in zip(self.starts, self.starts[1:])]
        self.newlines = [0, *accumulate(n for n, _ in found)]
        self.characters = [0, *accumulate(n for _, n in found)]
        self.lines = self.newlines[-1] + (text[-1:] not in (b"", b"\n"))

    def after_lines(self, lines: int) -> tuple[int, int]:
        """Bytes and code points that the first ``lines`` lines take."""
        if lines > self.newlines[-1]:
            return len(self.text), self.characters[-1]
        if not lines:
            return 0, 0
        chunk = bisect_left(self.newlines, lines) - 1
        start = at = self.starts[chunk]
        for _ in range(lines - self.newlines[chunk]):
            at = self.text.index(b"\n", at) + 1
        return at, self.characters[chunk] + characters(self.text[start:at])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, its number of lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A hash of the seed and ``doc_id`` picks two places between lines.  ``rate``
    percent of the texts are rearranged, ``suffix_first`` percent of these with
    the suffix in front (``spm``), the others with the prefix in front
    (``psm``).  The rest, empty and null texts, and texts that hold one of the
    markers stay ``plain`` and have null lengths; the output of a null text is
    empty.  Each repeated row gives its own, equal result, a null ``doc_id``
    hashes like an empty one, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        prefix_mark, suffix_mark, middle_mark = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = filled(part.column("text"))
                bounds = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
                data = texts.buffers()[2].to_pybytes()[: bounds[-1]] if bounds[-1] else b""
                ends = chunk_ends(np.frombuffer(data, np.uint8))
                split = np.searchsorted(ends, bounds)
                draws = zip(*(part.column(f"h{i}").to_pylist() for i in range(1, 5)))
                rows = []
                for i, (h1, h2, h3, h4) in enumerate(draws):
                    start, text = int(bounds[i]), data[bounds[i] : bounds[i + 1]]
                    # The first hashes of a text would depend on the text before it.
                    own = [e for e in (ends[split[i] : split[i + 1]] - start).tolist() if WINDOW <= e < len(text)]
                    chunked = ChunkedText(text, own, counts)
                    n = chunked.lines
                    if not text or h3 % 100 >= rate or any(mark in text for mark in (prefix_mark, suffix_mark, middle_mark)):
                        rows.append((n, "plain", None, None, text))
                        continue
                    (a, chars_a), (b, chars_b) = (chunked.after_lines(k) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                    prefix, middle, suffix = text[:a], text[a:b], text[b:]
                    if h4 % 100 < suffix_first:
                        form, output = "spm", (suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)
                    else:
                        form, output = "psm", (prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle)
                    rows.append((n, form, chars_a, chars_b - chars_a, b"".join(output)))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return docs.select("doc_id", "text", *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that an ``output`` of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = [F.get(parts, F.lit(i)) for i in range(4)]
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
