"""Bottom-k MinHash sketches: document fingerprints made of the k smallest word-shingle hashes.

The smallest hashes of a union are among the smallest of its inputs, so sketches are mergeable and the
bottom k of a merge is a uniform sample of the union (Broder, "On the resemblance and containment of
documents", 1997). A sketch is an ascending ``array<bigint>``. Only building one needs a UDF; all other
operations are native Spark expressions.
Estimates are exact for sets with fewer than k shingles, and a null sketch yields null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    least,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from hourbridge.functions import ColumnOrName
from hourbridge.llm.arrays import build_list_array, counts_to_offsets, spread
from hourbridge.llm.corpus import named, iter_text_blocks
from hourbridge.llm.texts import TextBatch, build_shingle_sets

SKETCH_SIZE = 128
HASH_RANGE = float(2**63)


def build_sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Build the bottom-k sketch of the full text.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text, or one with no words, yields an empty sketch.
    """

    def sketch_batch(texts: TextBatch) -> pa.Array:
        shingles, counts = build_shingle_sets(texts, shingle_words)
        sketch_sizes = np.minimum(counts, k)
        return build_list_array(
            sketch_sizes,
            (shingles[spread(counts_to_offsets(counts)[:-1], sketch_sizes)] >> 1).view(
                np.int64
            ),
        )

    @arrow_udf("array<bigint>")
    def bottom_k(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [sketch_batch(TextBatch.of(block["text"])) for block in blocks]
        )

    return bottom_k(text)


def union_sketches(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity. Returns 1 if both sets are empty."""
    intersection = array_intersect(left, right)
    sample_size = least(
        array_size(left) + array_size(right) - array_size(intersection), lit(k)
    )
    return _safe_ratio(
        array_size(array_intersect(intersection, union_sketches(left, right, k))),
        sample_size,
    )


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``; 1 if ``query`` is empty.

    When ``reference`` holds k hashes, only hashes up to its largest are comparable. Returns null if a
    non-empty ``query`` is too small to have a hash in that range.
    """
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    n_comparable = array_size(F.filter(query, lambda value: value <= max_hash))
    n_matched = array_size(array_intersect(query, reference))
    return when(
        (n_comparable > 0) | (array_size(query) == 0),
        _safe_ratio(n_matched, n_comparable),
    )


def estimate_cardinality(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the set, with a relative standard error of about 1 / sqrt(k)."""
    estimate = try_divide(lit((k - 1) * HASH_RANGE), get(sketch, k - 1))
    return coalesce(F.round(estimate).cast("bigint"), array_size(sketch))


def serialize_sketch(sketch: Column) -> Column:
    """Serialize the sketch to a string, for stores that do not support arrays."""
    return array_join(sketch.cast("array<string>"), ".")


def deserialize_sketch(text: Column) -> Column:
    return array_remove(split(text, r"\."), "").cast("array<bigint>")


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one row per key, including null keys. Null sketches are treated as empty.

    Merging chunks of a text that overlap by one word less than the shingle width gives the full text's sketch.
    Each task emits only its k smallest hashes per key, so skewed keys are safe.
    """
    key = struct(*map(named, keys)).alias("key")
    hashes = df.select(key, explode_outer(named(sketch_col)).alias("hash")).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = hashes.withColumn("place", rank).filter(col("place") <= k)
    merged = smallest_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", col("hashes").alias(sketch_col))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, ``sketch`` and estimated n_shingles for every row, regardless of id. Other columns are ignored."""
    sketched = docs.select(
        "doc_id", build_sketch("text", k, shingle_words).alias("sketch")
    )
    return sketched.withColumn("n_shingles", estimate_cardinality("sketch", k))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Compare each row's ``text`` with the text columns in ``other_cols``, such as an earlier crawl of the page.

    Returns ``keep_cols``, ``sketch``, the estimated n_shingles, and ``<name>_sketch`` and ``<name>_resemblance``
    for each compared column. ``keep_cols`` must not collide with the generated names. Null text is treated as
    empty, texts are never truncated, and empty input returns no rows.
    """
    sketch_cols = {"text": "sketch"} | {name: f"{name}_sketch" for name in other_cols}
    sketched = df.select(
        *map(named, keep_cols),
        *(
            build_sketch(named(text_col), k).alias(alias)
            for text_col, alias in sketch_cols.items()
        ),
    )
    similarities = {
        f"{name}_resemblance": estimate_jaccard("sketch", named(sketch_cols[name]), k)
        for name in other_cols
    }
    return sketched.withColumns(
        {"n_shingles": estimate_cardinality("sketch", k)} | similarities
    )


def _safe_ratio(count: Column, total: Column) -> Column:
    return when(total > 0, count / total).when(count.isNotNull(), 1.0)
