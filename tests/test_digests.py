"""Verify that range digests retain every differing key with few false positives."""

import random
from collections import Counter

import pytest

from hourbridge.operators import digests
from hourbridge.operators.digests import find_differing_ranges
from hourbridge.plans.sync import worklists
from hourbridge.sources.storage import create_literal_df, stage
from tests.builders import entry, entry_xml, pages, write_tables
from tests.support import index_by_key, nodes, get_query_plan

SCHEMA = "id bigint, a bigint, b bigint"


def get_retained_keys(spark, left, right):
    left, right = (
        stage(create_literal_df(spark, rows, SCHEMA)) for rows in (left, right)
    )
    retained_df = find_differing_ranges(left, right, "id").keep(left.union(right))
    assert nodes(get_query_plan(retained_df), "Exchange") == 0
    return {row.id for row in retained_df.collect()}


@pytest.mark.parametrize(
    ("ranges_per_level", "most_kept"), [(2**17, 1_000), (64, 20_000)]
)
def test_retains_all_differences_with_clustered_sparse_and_skewed_keys(
    spark, monkeypatch, ranges_per_level, most_kept
):
    monkeypatch.setattr(digests, "RANGES_PER_LEVEL", ranges_per_level)
    rng = random.Random(4)
    keys = [
        -(2**63),
        *range(-5_000, 5_000),
        *range(9 * 10**17, 9 * 10**17 + 70_000, 7),
        2**63 - 1,
    ]
    keys += [rng.getrandbits(62) for _ in range(5_000)] + [0] * 10_000
    left = [(key, None, key % 5) for key in keys]
    right = [
        *left[1:40],
        *left[42:15_000],
        *left[15_001:22_000],
        (left[22_000][0], 1, 9),
        *left[22_001:],
    ]
    right += [left[77], (10**9, 0, 0)]
    right[9_000] = (right[9_000][0], right[9_000][2], None)
    rng.shuffle(right)

    retained_keys = get_retained_keys(spark, left, right)

    differing_keys = {
        key
        for key, _, _ in (Counter(left) - Counter(right))
        + (Counter(right) - Counter(left))
    }
    assert (
        len(differing_keys) == 8
        and differing_keys <= retained_keys
        and len(retained_keys) < most_kept
    )


def test_handles_identical_empty_and_disjoint_tables(spark):
    rows = [(key, 1, 2) for key in range(500)]

    assert (
        get_retained_keys(spark, rows, rows[::-1])
        == get_retained_keys(spark, [], [])
        == set()
    )
    assert get_retained_keys(spark, [], rows) == set(range(500))


def test_prunes_matching_ranges_before_join(spark, tmp_path, monkeypatch):
    feed_records = [
        entry_xml(entry(key)) for key in range(1, 3_000) if key not in (7, 2_500)
    ]
    entries = list(map(entry, range(1, 3_000)))
    data_dir = write_tables(
        tmp_path, time_entries=entries, feed_pages=pages("time_entries", feed_records)
    )
    join_input_counts = []
    original_join = worklists.new_tombstones

    def join_spy(*dfs):
        join_input_counts.extend(df.count() for df in dfs)
        return original_join(*dfs)

    monkeypatch.setattr(worklists, "new_tombstones", join_spy)

    assert index_by_key(
        worklists.anti_join_missing(spark, data_dir), "id", "trusted"
    ) == {7: True, 2_500: True}
    assert max(join_input_counts) <= 4 * digests.LEAF_ROWS
