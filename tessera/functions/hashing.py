"""Deterministic per-key pseudo-random numbers for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key values.

    The first 8 hex digits of ``md5('<seed>:<k1>:<k2>...')`` read as an
    unsigned integer and divided by 2^32.  It does not depend on
    partitioning or row order, so equal keys always land on the same side
    of a split, and the same value can be computed in SQL engines that
    have ``md5``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)
