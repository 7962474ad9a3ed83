"""Equi-joins that salt hot keys to handle skew and broadcast only after a size check."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from math import ceil, log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from hourbridge.operators.sizing import (
    UNKNOWN_BYTES,
    get_broadcast_threshold,
    fits_broadcast,
    plan_contains_pattern,
    estimate_source_bytes,
)
from hourbridge.session import get_target_parallelism
from hourbridge.sources.storage import stage

MAX_SALT_BUCKETS = 8192
# Approximate size of the left-side sample used to detect hot keys. The join itself uses every row.
SCOUTED_BYTES = 256 * 2**20
KEY_CELL_BITS = 16
MAX_KEY_CELLS = 2**16
MAX_INTERVALS = 16


def narrow_to(table: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Pre-filter a large table with a broadcast semi join on all columns of ``lookup_keys``.

    Spark cannot broadcast the preserved side of an outer or anti join, so it would shuffle the whole
    table to look up a few keys. If the keys fail the size check, the table is returned unchanged.
    """
    if not fits_broadcast(lookup_keys):
        return table
    return table.join(
        broadcast(lookup_keys), lookup_keys.columns, "left_semi"
    ).selectExpr(*table.columns)


def build_key_range_filter(lookup_keys: DataFrame, key: str) -> Column:
    """Build a range predicate covering all lookup keys, to enable data skipping on sorted files.

    The predicate is a union of a few intervals. It is always true if the keys span more than `MAX_KEY_CELLS` buckets.
    """
    buckets = (
        lookup_keys.filter(isnotnull(key))
        .groupBy(shiftright(key, KEY_CELL_BITS))
        .agg(F.min(key), F.max(key))
    )
    bounds = sorted(bucket[1:] for bucket in buckets.take(MAX_KEY_CELLS + 1))
    if not 0 < len(bounds) <= MAX_KEY_CELLS:
        return lit(bool(bounds))
    widest_gaps = nlargest(
        MAX_INTERVALS - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    index_ranges = pairwise([0, *sorted(widest_gaps), len(bounds)])
    return reduce(
        or_,
        (
            col(key).between(bounds[start][0], bounds[end - 1][1])
            for start, end in index_ranges
        ),
    )


def find_frequent_values(
    df: DataFrame, value: Column, inverse_support: int
) -> DataFrame:
    """Return ``value``, estimated ``count`` and ``share`` for values in at least ``1 / inverse_support`` of the rows.

    Runs in one pass with a fixed-size sketch per task and does not shuffle the rows. Counts are never
    underestimated, and are overestimated by less than an eighth of the threshold.
    """
    summary = df.select(value.alias("value")).selectExpr(
        "count(*) AS size",
        f"approx_top_k(value, {2 * inverse_support}, {32 * inverse_support}) AS top",
    )
    frequent = summary.selectExpr("size", "inline(top) AS (value, count)").filter(
        f"count * {inverse_support} >= size"
    )
    return frequent.selectExpr("value", "count", "count / size AS share")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``left.join(right, on, how)`` for inner, left, left_semi and left_anti joins.

    The right side is broadcast if it passes the size check. An aggregate may be far smaller than its
    source, so it is staged to measure its size. Otherwise, hot keys on the left are salted with a hash
    of the ``spread_by`` columns, and matching rows on the right are replicated to every salt bucket.
    Other keys join as usual. Hashing keeps the salt deterministic across task retries.

    Pass ``keys_from`` to detect hot keys in another DataFrame when ``left`` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the right side")
    join_keys = _names(on)
    can_broadcast = fits_broadcast(right)
    if (
        not can_broadcast
        and get_broadcast_threshold(right.sparkSession) > 0
        and plan_contains_pattern(right, "AGGREGATE")
    ):
        right = stage(right)
        can_broadcast = fits_broadcast(right)
    if can_broadcast:
        return left.join(broadcast(right), join_keys, how)
    if (
        plan_contains_pattern(right, "GENERATE")
        or how == "inner"
        and plan_contains_pattern(left, "GENERATE")
    ):
        # Force a sort-merge join: Spark's size estimate also ignores exploded rows, so it could auto-broadcast either side.
        right = right.hint("merge")
    key_source = left if keys_from is None else keys_from
    if fits_broadcast(key_source):
        return left.join(right, join_keys, how)

    dtypes = dict(left.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in join_keys)})"
    )
    num_buckets = _salt_buckets_per_key(key_source, key_hash)
    if num_buckets is None:
        return left.join(right, join_keys, how)
    salted_left = left.withColumn(
        "_slice", pmod(xxhash64(*_names(spread_by)), num_buckets)
    )
    replicated_right = right.withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*join_keys, "_slice"], how).drop(
        "_slice"
    )


def _salt_buckets_per_key(df: DataFrame, key_hash: str) -> Column | None:
    """Return each key's salt bucket count, scaled to its share of the rows, or None if there are no hot keys."""
    inverse_support = min(MAX_SALT_BUCKETS, 4 * get_target_parallelism(df.sparkSession))
    if SCOUTED_BYTES < (source_bytes := estimate_source_bytes(df)) < UNKNOWN_BYTES:
        df = df.sample(SCOUTED_BYTES / source_bytes, seed=0)
    hashes_by_bucket_count = defaultdict(list)
    for hot_key in find_frequent_values(df, expr(key_hash), inverse_support).collect():
        hashes_by_bucket_count[
            4 ** ceil(log(4 * inverse_support * hot_key.share, 4))
        ].append(str(hot_key.value))
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}L"
        for count, hashes in hashes_by_bucket_count.items()
    )
    return expr(f"CASE {cases} ELSE 1L END") if hashes_by_bucket_count else None


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
