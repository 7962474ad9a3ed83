"""Assign keys to ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, split, when

from hourbridge.functions import ColumnOrName, as_column

MIN_KEY = -(2**63)


def range_start(key: ColumnOrName, starts: Iterable[int]) -> Column:
    """Return the largest of ``starts`` that is <= ``key``, or `MIN_KEY`, by binary search over a constant array."""
    sorted_starts = sorted({MIN_KEY, *starts})
    boundaries = split(lit(",".join(map(str, sorted_starts))), ",").cast(
        "array<bigint>"
    )
    strides = lit(
        [1 << power for power in reversed(range(len(sorted_starts).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride) <= as_column(key), index + stride
        ).otherwise(index)

    return get(boundaries, aggregate(strides, lit(0), advance))
