"""Exact Jaccard similarity self-join that uses prefix filtering to avoid comparing all pairs.

Each set's items are sorted by ascending frequency. If two sets must share ``k`` items, the first
shared item is in both prefixes, where a prefix is all but the last ``k - 1`` items. Only sets that
share a prefix item become candidates, which are then verified in full. See Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection" (WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from hourbridge.functions.text import fingerprint
from hourbridge.operators.joins import skew_join
from hourbridge.operators.numbering import number_rows
from hourbridge.session import get_target_parallelism
from hourbridge.sources.storage import stage

RARITY_BUCKETS = 16_384
INITIAL_SEARCH_SIZE = 8
SEARCH_GROWTH_FACTOR = 4
# An (owner, window) group with more rows than this is searched using candidate queues.
CROWD = 256
ITEM_BITMASK_EXPR = (
    "aggregate(items, 0L, (bits, item) -> bits | shiftleft(1L, hash(item) & 63))"
)


def find_similar_sets(
    df: DataFrame, threshold: Fraction, *, within: int, min_size: int = 1
) -> DataFrame:
    """Find row pairs with similar ``items``, the same ``owner`` and ``at`` values at most ``within`` apart.

    ``df`` must have a unique id, an owner, an integer at, and distinct items. Returns first_id,
    second_id (the higher ID), similarity and apart. Rows that differ only in id are deduplicated
    for the search and expanded again in the result.
    """
    keyed_rows = _with_set_key(df).filter(size("items") >= min_size)
    sets = stage(keyed_rows.groupBy("key", "owner", "at", "items").count())
    self_pairs = sets.filter("count > 1").selectExpr(
        "key AS key_a", "key AS key_b", "0 AS apart", "1D AS similarity"
    )
    similar_pairs = stage(
        _verified(
            stage(_find_candidate_pairs(sets, threshold, within)), sets, threshold
        ).unionByName(self_pairs)
    )

    # The output can be far larger than the input, so repartition by row ID before the join fans out.
    left_matches = skew_join(
        keyed_rows.selectExpr("key AS key_a", "id AS id_a"),
        similar_pairs,
        "key_a",
        spread_by="id_a",
    )
    repartitioned = left_matches.repartition(
        get_target_parallelism(df.sparkSession), "id_a"
    )
    right_ids = keyed_rows.selectExpr("key AS key_b", "id AS id_b")
    return (
        skew_join(
            repartitioned, right_ids, "key_b", spread_by="id_a", keys_from=left_matches
        )
        .filter("key_a != key_b OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS first_id",
            "greatest(id_a, id_b) AS second_id",
            "similarity",
            "apart",
        )
    )


def find_earliest_similar(
    df: DataFrame, threshold: Fraction, *, within: int, min_size: int = 1
) -> DataFrame:
    """For each row, find the earliest by ``since`` and id among itself and its `find_similar_sets` matches.

    Returns id, earliest_id and similarity, which is null if the row itself is the earliest. Each row has a primary
    window of ``at`` and is replicated to the adjacent window in range, so its primary window holds all its matches.
    Most (owner, window) groups are small and need one shuffle. Only large groups use candidate queues, which
    shuffle far more.
    """
    df, group_keys = stage(df), ["owner", "window"]
    meets_min_size = f"size(items) >= {min_size}"
    is_comparable = "owner IS NOT NULL AND at IS NOT NULL AND size(items) > 0"
    windowed = df.filter(meets_min_size).selectExpr(
        "*", f"explode_outer({_window_ids_expr(within, within)}) AS window"
    )
    windowed = windowed.selectExpr(
        "*", f"window <=> {_window_ids_expr(within, 0)}[0] AS at_home"
    )
    large_groups = stage(
        windowed.groupBy(*group_keys)
        .count()
        .filter(f"count > {CROWD}")
        .select(*group_keys)
    )
    small_group_rows, large_group_rows = (
        skew_join(
            windowed.filter(is_comparable),
            large_groups,
            group_keys,
            how,
            spread_by="id",
        )
        for how in ("left_anti", "left_semi")
    )
    matches = _find_earliest_in_small_groups(small_group_rows, threshold, within)
    if not (
        large_group_rows := stage(
            large_group_rows.unionByName(windowed.filter(f"NOT ({is_comparable})"))
        )
    ).isEmpty():
        matches = matches.union(
            _find_earliest_in_large_groups(large_group_rows, threshold, within)
        )
    below_min_size = df.filter(f"({meets_min_size}) IS NOT TRUE").select("id")
    return matches.unionByName(below_min_size, allowMissingColumns=True).selectExpr(
        "id",
        "ifnull(best.first.id, id) AS earliest_id",
        "IF(best.first.id != id, best.similarity, NULL) AS similarity",
    )


def _find_earliest_in_small_groups(
    df: DataFrame, threshold: Fraction, within: int
) -> DataFrame:
    """Find earliest matches by comparing all pairs within each (owner, window) group.

    Returns id and ``best``, the earliest preceding match or null, for each row in its primary window.
    """
    intersection_size = "size(array_intersect(a.items, b.items))"
    union_size = "size(array_union(a.items, b.items))"
    matches_expr = f"""filter(together, b ->
        {_bitmask_filter_expr(threshold, "{side}.{name}")} AND abs(a.at - b.at) <= {within} AND b.first < a.first
        AND {intersection_size} * {threshold.denominator} >= {union_size} * {threshold.numerator})"""
    earliest_expr = f"array_min(transform({matches_expr}, b -> struct(b.first AS first, {intersection_size} / {union_size} AS similarity)))"
    row_struct = f"struct(struct(since, id) AS first, at, at_home, items, size(items) AS size, {ITEM_BITMASK_EXPR} AS mask)"
    return (
        df.repartition("owner", "window")
        .groupBy("owner", "window")
        .agg(expr(f"collect_list({row_struct}) AS together"))
        .selectExpr(
            f"inline(transform(filter(together, a -> a.at_home), a -> (a.first.id, {earliest_expr}))) AS (id, best)"
        )
    )


def _find_earliest_in_large_groups(
    df: DataFrame, threshold: Fraction, within: int
) -> DataFrame:
    """Return id and ``best``, the earliest match including the row itself, for each row in its primary window.

    Sets are indexed by prefix item into queues sorted oldest first. Each set probes the queues in range in
    exponentially growing batches, until no remaining candidate precedes its best match. The number of comparisons
    therefore depends on the position of the first match rather than on the total number of matches.
    """
    keyed_rows = _with_set_key(df)
    sets = stage(
        keyed_rows.groupBy("key", "owner", "at", "items").agg(
            F.min(struct("since", "id")).alias("first")
        )
    )
    queues, probes = _build_candidate_queues(sets, threshold, within)
    best_matches = sets.selectExpr(
        "key AS key_a", "struct(first, 1D AS similarity) AS best"
    )
    batch_start, batch_end = 0, INITIAL_SEARCH_SIZE
    while True:
        next_entries = queues.filter(f"place = {batch_start}").selectExpr(
            "queue", "first AS upcoming"
        )
        pending_probes = skew_join(
            probes.drop("upcoming", "best"), next_entries, "queue", spread_by="key_a"
        )
        if (
            probes := stage(
                pending_probes.join(best_matches, "key_a").filter(
                    "upcoming < best.first"
                )
            )
        ).isEmpty():
            break
        candidates = skew_join(
            probes,
            queues.filter(f"place >= {batch_start} AND place < {batch_end}"),
            "queue",
            spread_by="key_a",
        )
        earlier_candidates = candidates.filter(
            f"first < best.first AND {_bitmask_filter_expr(threshold)}"
        ).select("key_a", "key_b", "first")
        new_matches = _verified(
            stage(earlier_candidates.distinct()), sets, threshold
        ).selectExpr("key_a", "struct(first, similarity)")
        best_matches = stage(
            best_matches.union(new_matches)
            .groupBy("key_a")
            .agg(F.min("best").alias("best"))
        )
        batch_start = batch_end
        batch_end = batch_end * SEARCH_GROWTH_FACTOR
    primary_rows = keyed_rows.filter("at_home").selectExpr("id", "key AS key_a")
    return skew_join(
        primary_rows, best_matches, "key_a", "left", spread_by="id"
    ).select("id", "best")


def _build_candidate_queues(
    sets: DataFrame, threshold: Fraction, within: int
) -> tuple[DataFrame, DataFrame]:
    """Return an inverted index of each set b's position (``place``) per ``queue``, and the queues each set a must probe.

    Similar sets share an item that is in both prefixes and in the shorter prefix (``rarest``) of at least one,
    so entries inside and outside the shorter prefix go into separate queues.
    """
    prefixes = sets.selectExpr(
        "key",
        "owner",
        "at",
        "first",
        "items",
        "size(items) AS size",
        f"{ITEM_BITMASK_EXPR} AS mask",
    )
    prefixes = prefixes.selectExpr(
        "*",
        f"posexplode(slice(items, 1, {_prefix_length_expr(threshold)})) AS (rarity, item)",
    )
    prefixes = prefixes.withColumn(
        "rarest",
        expr(f"rarity < {_prefix_length_expr(2 * threshold / (1 + threshold))}"),
    )
    queue_keys = ["owner", "at", "item", "rarest"]
    entries, _ = number_rows(prefixes.drop("items", "rarity"), *queue_keys, "first")
    queue_offsets = stage(
        entries.groupBy(*queue_keys).agg(F.min("row_no").alias("queue"))
    )
    queues = skew_join(entries, queue_offsets, queue_keys, spread_by="key").selectExpr(
        "queue",
        "row_no - queue AS place",
        "first",
        "key AS key_b",
        "size AS size_b",
        "mask AS mask_b",
    )
    probe_keys = entries.withColumn(
        "at", expr(f"explode(sequence(at - {within}, at + {within}))")
    )
    probe_keys = probe_keys.withColumn(
        "rarest", expr("explode(IF(rarest, array(true, false), array(true)))")
    )
    probes = skew_join(
        probe_keys, queue_offsets, queue_keys, spread_by="key", keys_from=entries
    )
    return stage(queues), stage(
        probes.selectExpr("queue", "key AS key_a", "size AS size_a", "mask AS mask_a")
    )


def _with_set_key(df: DataFrame) -> DataFrame:
    """Sort each row's items by frequency and add ``key``, a fingerprint of ``owner``, ``at`` and ``items``."""
    return stage(
        df.withColumn("items", _sort_items_by_frequency(df)).withColumn(
            "key", fingerprint("owner", "at", "items")
        )
    )


def _sort_items_by_frequency(df: DataFrame) -> Column:
    """Return ``items`` sorted by approximate global frequency, rarest first.

    Any consistent order gives the same matches, so approximate counts suffice: one byte for each of a
    fixed number of hash buckets. Embedding them as a literal lets each row be sorted without a join.
    """

    def hash_bucket(item: Column) -> Column:
        return pmod(F.hash(item), RARITY_BUCKETS)

    counts = dict(
        df.select(explode("items").alias("item"))
        .groupBy(hash_bucket(col("item")))
        .count()
        .collect()
    )
    log_frequencies = lit(
        bytes(int(4 * log2(counts.get(index, 1))) for index in range(RARITY_BUCKETS))
    )

    def build_sort_key(item: Column) -> Column:
        return struct(
            substring(log_frequencies, hash_bucket(item) + 1, 1), item.alias("item")
        )

    return sort_array(transform("items", build_sort_key))["item"]


def _find_candidate_pairs(
    sets: DataFrame, threshold: Fraction, within: int
) -> DataFrame:
    """Return key_a, key_b and apart for each distinct candidate pair, excluding self-pairs."""

    def explode_prefix(side: str, min_overlap: Fraction, radius: int) -> DataFrame:
        prefix_expr = f"slice(items, 1, {_prefix_length_expr(min_overlap)})"
        aliased_columns = (
            f"{name} AS {name}_{side}" for name in ("key", "at", "size", "mask")
        )
        return (
            sets.selectExpr("*", "size(items) AS size", f"{ITEM_BITMASK_EXPR} AS mask")
            .selectExpr("*", f"explode({_window_ids_expr(within, radius)}) AS window")
            .selectExpr(
                "owner", "window", f"explode({prefix_expr}) AS item", *aliased_columns
            )
        )

    # The smaller set of a pair must share a larger fraction of its items, so a shorter prefix suffices.
    larger = explode_prefix("a", threshold, 0)
    smaller = explode_prefix("b", 2 * threshold / (1 + threshold), within)
    return (
        skew_join(larger, smaller, ["owner", "window", "item"], spread_by="key_a")
        .filter(_bitmask_filter_expr(threshold))
        .filter(
            f"abs(at_a - at_b) <= {within} AND (size_b < size_a OR size_b = size_a AND key_b < key_a)"
        )
        .selectExpr("key_a", "key_b", "abs(at_a - at_b) AS apart")
        .distinct()
    )


def _window_ids_expr(within: int, radius: int) -> str:
    """Build SQL for the IDs of windows within ``radius`` of ``at``. A radius of ``within`` spans at most two windows."""
    width = 2 * within + 1
    return (
        f"sequence(floor((at - {radius}) / {width}), floor((at + {radius}) / {width}))"
    )


def _prefix_length_expr(min_overlap: Fraction) -> str:
    """Build SQL for the prefix length guaranteed to include a shared item at the given overlap fraction."""
    max_unshared = 1 - min_overlap
    return f"int(size * {max_unshared.numerator} DIV {max_unshared.denominator}) + 1"


def _bitmask_filter_expr(
    threshold: Fraction, column_template: str = "{name}_{side}"
) -> str:
    """Build a cheap SQL predicate that prunes most pairs: each differing mask bit implies an item only one set has."""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    mask_a, mask_b, size_a, size_b = (
        column_template.format(name=name, side=side)
        for name in ("mask", "size")
        for side in "ab"
    )
    min_diff_size = (
        f"greatest(bit_count({mask_a} ^ {mask_b}), abs({size_a} - {size_b}))"
    )
    return f"{min_diff_size} * {max_diff_ratio.denominator} <= ({size_a} + {size_b}) * {max_diff_ratio.numerator}"


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    pairs = candidates
    for side in "ab":
        items = sets.selectExpr(f"key AS key_{side}", f"items AS items_{side}")
        pairs = skew_join(
            pairs,
            items,
            f"key_{side}",
            spread_by=["key_a", "key_b"],
            keys_from=candidates,
        )
    intersection_size = size(array_intersect("items_a", "items_b"))
    union_size = size(array_union("items_a", "items_b"))
    similar_pairs = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        *candidates.columns, (intersection_size / union_size).alias("similarity")
    )
