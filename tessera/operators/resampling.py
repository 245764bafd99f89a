"""Confidence limits of ROC areas from resampled rows, in one pass over the sorted scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose weights are held at once.
ROWS_AT_ONCE = 512


def unit_weights(units: np.ndarray, samples: int) -> np.ndarray:
    """How often each sample draws each unit: Poisson numbers with mean 1 that depend on the unit alone."""
    keys = units.astype(np.int64).view(np.uint64)
    return np.stack([np.random.Generator(np.random.Philox(key=int(key))).poisson(1.0, samples) for key in keys]).astype(float)


class AreaSums:
    """For every sample, the weight of both classes and of the pairs in which the positive row scores higher."""

    def __init__(self, samples: int):
        self.positive, self.negative, self.pairs = np.zeros((3, samples))
        self.score, self.tied = None, np.zeros((2, samples))

    def add(self, scores: np.ndarray, positive: np.ndarray, weights: np.ndarray) -> None:
        """Add rows with scores in ascending order, none below those added before."""
        first = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
        tied = np.stack([np.add.reduceat(weights * which[:, None], first) for which in (positive, ~positive)])
        if scores[0] == self.score:
            tied[:, 0] += self.tied
        else:
            self.close()
        below = self.negative + np.cumsum(tied[1], axis=0) - tied[1] / 2
        self.pairs += (tied[0] * below)[:-1].sum(axis=0)
        self.positive += tied[0, :-1].sum(axis=0)
        self.negative += tied[1, :-1].sum(axis=0)
        self.score, self.tied = scores[-1], tied[:, -1]

    def close(self) -> None:
        """Count the rows with the last score, which may have gone on until now."""
        self.pairs += self.tied[0] * (self.negative + self.tied[1] / 2)
        self.positive += self.tied[0]
        self.negative += self.tied[1]
        self.tied = np.zeros_like(self.tied)


def roc_area_limits(scored: DataFrame, samples: int = 2000, level: float = 0.95) -> DataFrame:
    """``model``, ``low`` and ``high``: between them lies the ROC area of ``level`` of all resamples.

    ``scored`` has ``model``, ``unit``, ``label`` (0 or 1) and ``score``.  A resample draws
    units, each with all of its rows, at random with replacement.  Drawing each unit a Poisson number of times
    does the same without knowing how many there are.  Rows are sorted by score over all tasks; each task
    adds up its range, and only these sums meet.  Samples without both classes are left out.
    """
    sums = "model string, least double, positive array<double>, negative array<double>, pairs array<double>"

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[float, AreaSums]] = {}
        for frame in frames:
            for start in range(0, len(frame), ROWS_AT_ONCE):
                for model, rows in frame.iloc[start:start + ROWS_AT_ONCE].groupby("model"):
                    _, area = found.setdefault(model, (rows["score"].iloc[0], AreaSums(samples)))
                    weights = unit_weights(rows["unit"].to_numpy(), samples) * rows["n"].to_numpy()[:, None]
                    area.add(rows["score"].to_numpy(), rows["label"].to_numpy() == 1, weights)
        for model, (least, area) in found.items():
            area.close()
            yield pd.DataFrame({"model": [model], "least": [least], "positive": [area.positive],
                                "negative": [area.negative], "pairs": [area.pairs]})

    def limits(key: tuple, ranges: pd.DataFrame) -> pd.DataFrame:
        ranges = ranges.sort_values("least")
        positive, negative, pairs = (np.stack(ranges[c]) for c in ("positive", "negative", "pairs"))
        below = np.cumsum(negative, axis=0) - negative
        all_pairs = positive.sum(axis=0) * negative.sum(axis=0)
        both = all_pairs > 0
        areas = (pairs + positive * below).sum(axis=0)[both] / all_pairs[both]
        low, high = np.quantile(areas, [(1 - level) / 2, (1 + level) / 2]) if len(areas) else (None, None)
        return pd.DataFrame({"model": [key[0]], "low": [low], "high": [high]})

    rows = scored.groupBy("model", F.xxhash64("unit").alias("unit"), F.col("label").cast("int").alias("label"), "score").agg(
        F.count(F.lit(1)).alias("n"))
    parts = rows.repartitionByRange("model", "score").sortWithinPartitions("model", "score").mapInPandas(add_up, sums)
    return parts.groupBy("model").applyInPandas(limits, "model string, low double, high double")
