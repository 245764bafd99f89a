"""Column expressions shared by the sources, operators and plans."""

from tessera.functions.text import split_like_java, split_on_space
from tessera.functions.numeric import (
    is_int32_text,
    is_int64_text,
    is_decimal_text,
    row_sum,
    row_sum_multiples,
    join_numbers,
)
from tessera.functions.hashing import unit_hash

__all__ = [
    "split_like_java",
    "split_on_space",
    "is_int32_text",
    "is_int64_text",
    "is_decimal_text",
    "row_sum",
    "row_sum_multiples",
    "join_numbers",
    "unit_hash",
]
