"""Count tables of fixed size over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PART = 1 << 14


def count_table(
    df: DataFrame, counts: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the count vectors of length ``size`` that ``counts`` yields for the batches of each task.

    A task adds up its own vectors first.  They are then summed part by part,
    in a stream, so memory depends on ``size`` alone, and only one vector
    reaches the driver.
    """

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()), pa.array([v.tobytes() for v in parts.values()], pa.binary())],
            ["part", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float64)
        for vector in counts(batches):
            total += vector
        starts = range(0, size, _PART)
        yield rows({i: total[s : s + _PART] for i, s in enumerate(starts) if total[s : s + _PART].any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("counts")):
                vector = np.frombuffer(data.as_buffer(), np.float64)
                parts[part] = parts[part] + vector if part in parts else vector.copy()
        yield rows(parts)

    schema = "part int, counts binary"
    out = np.zeros(size, np.float64)
    for row in df.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        start = row["part"] * _PART
        out[start : start + _PART] = np.frombuffer(row["counts"], np.float64)
    return out
