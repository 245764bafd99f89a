"""Toxicity scores from maximum-scoring passages of token log-odds.

Every word has a log-odds score for occurring in toxic rather than clean texts,
with Dirichlet priors that lean on the word's stem and, behind that, on the
background.  One linear scan finds all maximal-scoring passages of a text.
Extreme-value statistics of such passages in clean texts tell how surprising
each passage is, and a logistic curve turns their total into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices
from tessera.llm.counts import count_table
from tessera.llm.words import word_hashes

STEM_BYTES = 4
#: Expected number of passages as high in a clean text, below which a passage is significant.
SIGNIFICANT = 0.05
_WORDS, _STEMS = 1 << 19, 1 << 16
_BINS, _BIN = 400, 0.25


@dataclass
class ToxicityModel:
    """Scores by word and stem, the tail of passage scores in clean texts, and the final curve."""

    words: np.ndarray
    stems: np.ndarray
    #: Passages in clean texts: per word and with a score over s, there are ``rate * exp(-decay * s)``.
    rate: float = 1.0
    decay: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, offsets, stems = word_hashes(texts, STEM_BYTES)
    return (words >> np.uint64(45)).astype(np.int64), (stems >> np.uint64(48)).astype(np.int64), offsets


def log_odds(counts: np.ndarray, prior: float, shrink: float) -> tuple[np.ndarray, np.ndarray]:
    """Word and stem tables from counts by class (clean, toxic); add a word's and its stem's part for its score.

    ``prior`` words of the background are added to a stem, and ``prior`` words of
    the stem to a word.  The word table holds the counts still, so that the two
    can be combined by ``word_scores``; ``shrink`` is the score that a word
    must exceed to speak for toxicity, so that scores are negative on average.
    """
    words, stems = counts[:, :_WORDS], counts[:, _WORDS:]
    size = words.sum(axis=1) + 1
    share = size / size.sum()
    stem_share = (stems[1] + prior * share[1]) / (stems.sum(axis=0) + prior)
    return np.stack([words[0], words[1]]).astype(np.float32), np.stack(
        [prior * (1 - stem_share), prior * stem_share, np.full(_STEMS, np.log(share[0] / share[1]) - shrink)]
    ).astype(np.float32)


def word_scores(model: ToxicityModel, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Log-odds of each word occurrence, less the shrinkage."""
    clean = model.words[0][words] + model.stems[0][stems]
    toxic = model.words[1][words] + model.stems[1][stems]
    return np.log(toxic / clean) + model.stems[2][stems]


def maximal_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, score) of a sequence, in one linear scan.

    No run can gain by growing or shrinking, and runs do not overlap.  Only
    positive positions can start a run, so the scan visits just those.
    """
    at = np.flatnonzero(scores > 0)
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, latest run with a lower start
    for i, left, right in zip(at.tolist(), sums[at].tolist(), sums[at + 1].tolist()):
        start, end = i, i + 1
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= left:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= right:
                runs.append((start, end, left, right, j))
                break
            start, left = runs[j][0], runs[j][2]
            del runs[j:]
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def evidence(model: ToxicityModel, runs: list[tuple[int, int, float]], n_words: int) -> list[tuple[int, int, float]]:
    """The significant passages (start, end, evidence) among the runs of a text.

    A passage's evidence is minus the log of how many passages as high a clean
    text of this length has.  It is significant if that is under ``SIGNIFICANT``.
    """
    offset = np.log(max(model.rate * n_words, 1e-9))
    judged = ((a, b, float(model.decay * score - offset)) for a, b, score in runs)
    return [run for run in judged if run[2] > -np.log(SIGNIFICANT)]


def _scored(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    words, stems, offsets = _slots(texts)
    scores = word_scores(model, words, stems)
    again = np.setdiff1d(np.flatnonzero(words[1:] == words[:-1]) + 1, offsets[:-1])  # a text's first word is new
    scores[again] = np.minimum(scores[again], 0)  # saying a word many times in a row is no passage
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield maximal_passages(scores[a:b]), b - a


def _logistic(counts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept for the chance of the second row's class, by Newton steps over binned counts."""
    x = (np.arange(_BINS) + 0.5) * _BIN
    n, y = counts.sum(axis=0), counts[1]
    design, weights = np.stack([x, np.ones(_BINS)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ design, -30, 30)))
        gradient = design @ (y - n * p) - 1e-2 * weights
        hessian = (design * (n * p * (1 - p))) @ design.T + 1e-2 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(weights[0]), float(weights[1])


def fit(
    docs: DataFrame, labels: DataFrame, prior: float = 10.0, shrink: float = 0.5, max_documents: int = 100_000
) -> ToxicityModel:
    """Learn from the documents with a row (``doc_id``, ``toxic`` 0 or 1) in ``labels``.

    The fit uses about ``max_documents`` labelled rows, picked by their id's
    hash.  They form two halves; passages of each are scored with the word
    counts of the other, so the tail and the curve are learned from unseen text.
    Null labels are ignored; without labels every text scores one half or less.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    pick = F.xxhash64(F.lit("toxicity"), "doc_id")
    known = known.where(F.pmod(pick, F.lit(1 << 30)) < int(share * (1 << 30)))
    known = known.withColumn("half", F.pmod(F.shiftright(pick, 32), F.lit(2)).cast("int"))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", "half")
    size = _WORDS + _STEMS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, stems, offsets = _slots(part.column("text"))
                kind = 2 * part.column("half").to_numpy() + part.column("toxic").to_numpy()
                doc = np.repeat(np.arange(len(kind)), np.diff(offsets))
                _, first = np.unique(doc * _WORDS + words, return_index=True)  # a word counts once in a text
                base = kind[doc[first]].astype(np.int64) * size
                yield np.bincount(np.concatenate([base + words[first], base + _WORDS + stems[first]]), minlength=4 * size)

    counts = count_table(sample, count, 4 * size).reshape(2, 2, size)
    halves = [ToxicityModel(*log_odds(counts[1 - half], prior, shrink)) for half in (0, 1)]
    shared = docs.sparkSession.sparkContext.broadcast(halves)

    def passages(batches: Iterator[pa.RecordBatch], judge: bool) -> Iterator[np.ndarray]:
        out = np.zeros(2 * _BINS if judge else 3)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for half, model in enumerate(shared.value):
                    own = part.filter(pa.array(part.column("half").to_numpy() == half))
                    if not own.num_rows:
                        continue
                    for toxic, (runs, n) in zip(own.column("toxic").to_pylist(), _scored(model, own.column("text"))):
                        if judge:
                            value = sum(r[2] for r in evidence(model, runs, n))
                            out[toxic * _BINS + min(int(value / _BIN), _BINS - 1)] += 1
                        elif not toxic:
                            high = [r[2] - 1 for r in runs if r[2] > 1]
                            out += len(high), sum(high), n
        yield out

    n_high, excess, n_words = count_table(sample, lambda b: passages(b, False), 3)
    decay = (n_high + 1) / (excess + 1)
    tail = {"decay": decay, "rate": (n_high + 1) / (n_words + 1) * np.exp(decay)}
    halves = [replace(model, **tail) for model in halves]
    shared = docs.sparkSession.sparkContext.broadcast(halves)
    slope, intercept = _logistic(count_table(sample, lambda b: passages(b, True), 2 * _BINS).reshape(2, _BINS))
    return ToxicityModel(*log_odds(counts.sum(axis=0), prior, shrink), **tail, slope=slope, intercept=intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, its toxicity ``score`` (0 to 1) and its ``passages``.

    ``passages`` lists start word, end word and evidence of every significant
    passage; the score grows with their total.  Null and empty texts have no
    passage and the lowest score.  Repeated rows give repeated results; other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [evidence(model, runs, n) for runs, n in _scored(model, part.column("text"))]
                values = np.array([sum(run[2] for run in runs) for runs in found])
                found = [[dict(zip(("start", "end", "evidence"), run)) for run in runs] for runs in found]
                curve = 1 / (1 + np.exp(-(model.slope * values + model.intercept)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(curve), pa.array(found, passage)], ["doc_id", "score", "passages"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<start: long, end: long, evidence: double>>"
    )
