"""Validation of numeric text and statistics over integer arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer: optional sign, ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal number: ASCII digits with an optional fractional part.
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
# Number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_int32_text(col: Column) -> Column:
    """True when ``col`` is a base-10 integer that fits in 32 bits.

    ``try_cast`` alone would accept surrounding white space, so the
    pattern check comes first.  NULL input gives false.
    """
    return F.coalesce(col.rlike(INTEGER_PATTERN) & col.try_cast("int").isNotNull(), F.lit(False))


def is_int64_text(col: Column) -> Column:
    """True when ``col`` is a base-10 integer that fits in 64 bits."""
    return F.coalesce(col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """True when ``col`` is digits with an optional fractional part."""
    return F.coalesce(col.rlike(DECIMAL_PATTERN), F.lit(False))


def is_finite_text(col: Column) -> Column:
    """True when ``col`` is a number, with sign, fraction and exponent as needed, within the range of a double."""
    finite = F.abs(col.try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(col.rlike(NUMBER_PATTERN) & finite, F.lit(False))


def row_sum(nums: Column) -> Column:
    """Sum of an integer array as a 64-bit value; 0 for an empty array."""
    return F.aggregate(nums, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def row_sum_multiples(nums: Column, m: int = 5) -> Column:
    """Sum of the elements divisible by ``m`` (negatives and 0 included); 0 if none."""
    return row_sum(F.filter(nums, lambda x: x % F.lit(m) == F.lit(0)))


def join_numbers(nums: Column, sep: str = " ") -> Column:
    """Render integers in canonical decimal form joined by ``sep``."""
    return F.array_join(F.transform(nums, lambda x: x.cast("string")), sep)
