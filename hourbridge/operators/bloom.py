"""A distributed Bloom filter stored as a table, so no single task or machine has to hold all of it.

Each key sets a few bits in one 64-bit word. The filter is built with a grouped bitwise OR and probed with
a join on the word index, which Spark plans as a broadcast join when the filter is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# About 21 bits of filter space per key, for a false positive rate of roughly 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def filter_size(keys: int) -> int:
    """Return the number of 64-bit words needed for the given number of keys."""
    return keys // KEYS_PER_WORD + 1


def build_filter(df: DataFrame, key: str, n_words: int) -> DataFrame:
    """Build the filter as rows of ``word`` and ``bits``. Words with no bits set are omitted."""
    return (
        _with_probe_columns(df, key, n_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame, n_words: int
) -> DataFrame:
    """Return the rows whose key is definitely not in the filter. Inserted keys are never returned."""
    probed = _with_probe_columns(df, key, n_words).join(bloom_filter, "word", "left")
    return probed.filter("(ifnull(bits, 0) & mask) != mask").select(*df.columns)


def _with_probe_columns(df: DataFrame, key: str, n_words: int) -> DataFrame:
    bit_positions = (
        f"int(shiftright(xxhash64({key}, 1), {6 * bit}) & 63)"
        for bit in range(BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    return df.selectExpr(
        "*", f"pmod(xxhash64({key}), {n_words}) AS word", f"{mask} AS mask"
    )
