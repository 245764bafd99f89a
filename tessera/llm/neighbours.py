"""Approximate nearest neighbours by largest inner product, from several Hilbert orderings.

Each ordering projects the vectors on random directions, shifts the grid by a
random amount and sorts by place on a Hilbert curve.  A query is compared with
the key ranges around its own place in every ordering; the best rows of all
orderings are merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions and bits of each on the curve.
DIMENSIONS, BITS = 8, 2
#: The key ranges' bounds are fitted on about this many vectors, picked by id.
SAMPLE = 50_000
#: Ranges hold at least this many rows on average, and are split into groups of about GROUP_ROWS.
RANGE_ROWS, GROUP_ROWS = 200, 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid cells (0 to 2**bits - 1 in every dimension)."""
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            on = (axis >> bit) & 1 == 1
            swap = np.where(on, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(on, low, swap)
            axis ^= swap
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    keys = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


class Orderings:
    """Curve positions of vectors in ``count`` shifted orderings.

    Rows get one more coordinate that lifts them to the largest norm, and
    queries a zero there, so near on the sphere means a large inner product.
    """

    def __init__(self, size: int, count: int, norm: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.norm, self.count = norm, count
        directions = draw.normal(size=(size + 1, count * DIMENSIONS))
        self.directions = directions / np.linalg.norm(directions, axis=0) * np.sqrt(size)
        self.shifts = draw.uniform(-0.5, 0.5, size=count * DIMENSIONS)

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        scale = norms if query else np.full(len(vectors), self.norm)
        lift = np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))
        spread = 1 / (1 + np.exp(-1.7 * (np.column_stack([vectors / scale[:, None], lift]) @ self.directions)))
        cells = np.clip(np.floor(spread * (1 << BITS) + self.shifts), 0, (1 << BITS) - 1)
        keys = hilbert_keys(cells.reshape(-1, DIMENSIONS), BITS).reshape(-1, self.count)
        # Within a cell the first projection orders the rows.
        return keys + spread.reshape(len(vectors), self.count, DIMENSIONS)[:, :, 0]


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, first come first among equals."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, orderings: int = 16, ranges: int = 40
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, best first.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; queries are its rows where
    ``is_query`` holds.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  A query never finds itself.
    Vectors that are null, zero, of another length than the most common one,
    or hold a null or non-finite component take no part.  In each ordering a
    query sees three of ``ranges`` key ranges, so the share of rows compared,
    and with it recall, does not depend on the size of the table.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("query"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.where(usable & (norm > 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["size"])
    index = Orderings(common["size"], orderings, common["norm"])
    ranges = max(1, min(ranges, common["n"] // RANGE_ROWS))
    share = min(1.0, SAMPLE / common["n"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("embedding").toArrow()
    keys = index.keys(_matrix(sample.column(0).combine_chunks()), False) if sample.num_rows else np.zeros((1, orderings))
    bounds = np.quantile(keys, np.arange(1, ranges) / ranges, axis=0)
    groups = -(-common["n"] // (ranges * GROUP_ROWS))
    shared = spark.sparkContext.broadcast((index, bounds))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, bounds = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                data, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
                queries = np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False))
                own, asked = index.keys(data, False), index.keys(data[queries], True)
                for t in range(index.count):
                    at = np.searchsorted(bounds[:, t], own[:, t])
                    here = np.searchsorted(bounds[:, t], asked[:, t])
                    parts = [(np.arange(len(data)), at, ids % groups, False)]
                    for near in (here - 1, here, here + 1):
                        inside = (near >= 0) & (near < ranges)
                        parts += [(queries[inside], near[inside], np.full(inside.sum(), g), True) for g in range(groups)]
                    for take, place, group, query in parts:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((t * ranges + place) * groups + group), pa.array(np.full(len(take), query)),
                             batch.column("vec_id").take(pa.array(take)), batch.column("embedding").take(pa.array(take))],
                            ["place", "query", "vec_id", "embedding"],
                        )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        query = table.column("query").to_numpy()
        data, ids = _matrix(table.column("embedding").combine_chunks()), table.column("vec_id").to_numpy()
        asked, own, asked_ids, own_ids = data[query], data[~query], ids[query], ids[~query]
        found: list[np.ndarray] = []
        for start in range(0, len(asked), 64):
            # Rounded, so that equal vectors tie whatever order the products are summed in.
            scores = np.round(asked[start : start + 64] @ own.T, 12)
            scores[asked_ids[start : start + 64, None] == own_ids] = -np.inf
            for i, line in enumerate(scores, start):
                best = _best(line, k)
                best = best[line[best] > -np.inf]
                found.append(np.stack([np.full(len(best), i), best]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        exact = np.zeros(pairs.shape[1])
        for left, right in zip(asked.T, own.T):
            exact += left[pairs[0]] * right[pairs[1]]
        return pa.table({"query_id": asked_ids[pairs[0]], "vec_id": own_ids[pairs[1]], "score": exact})

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = rows.select("vec_id", "embedding", "query").mapInArrow(
        spread, f"place long, query boolean, vec_id long, embedding {kind}"
    )
    found = placed.groupBy("place").applyInArrow(compare, schema).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
