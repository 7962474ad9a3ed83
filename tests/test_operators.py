"""Test the generic operators against brute-force results on small synthetic datasets with skewed keys."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from hourbridge.operators.bloom import (
    build_filter,
    filter_definitely_absent,
    filter_size,
)
from hourbridge.operators.components import connected_components
from hourbridge.operators.forest import rollup_hierarchy
from hourbridge.operators.joins import skew_join
from hourbridge.operators.numbering import number_rows
from hourbridge.operators.overlap import find_earliest_similar, find_similar_sets
from hourbridge.operators.quantiles import compute_exact_quantiles
from hourbridge.operators.spelling import fuzzy_join
from hourbridge.sources.storage import create_literal_df, stage
from tests.support import assert_same_rows, index_by_key, get_query_plan, settings


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, as_if_large, dice, how):
    keys = [dice.choice([1, 1, None, dice.randrange(200)]) for _ in range(600)]
    left = create_literal_df(spark, enumerate(keys), "id bigint, key bigint")
    right = create_literal_df(
        spark,
        [(1, "twice"), (None, "null"), *((key, "once") for key in range(100))],
        "key int, label string",
    )

    assert_same_rows(
        skew_join(left, right, "key", how, spread_by="id"), left.join(right, "key", how)
    )


@pytest.mark.parametrize("scouted_bytes", [2**16, 2**30])
def test_skew_join_distributes_hot_key_across_partitions(
    spark, as_if_large, monkeypatch, scouted_bytes
):
    monkeypatch.setattr("hourbridge.operators.joins.SCOUTED_BYTES", scouted_bytes)
    left = spark.range(60_000).withColumn("key", expr("IF(id % 3 = 0, 1, id)"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_join(
            left, spark.range(60_000).toDF("key"), "key", spread_by="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 60_000 / 32


def test_skew_join_respects_broadcast_threshold(spark):
    left = stage(spark.range(9_000))
    right = stage(spark.range(5_000))

    assert "BroadcastHashJoin" in get_query_plan(
        skew_join(left, right, "id", spread_by="id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_query_plan(
            skew_join(left, right, "id", spread_by="id")
        )


def test_row_numbers_are_consecutive_regardless_of_key_distribution(
    spark, as_if_large, dice
):
    keys = [*range(300), *(dice.randrange(-(2**63), 2**63) for _ in range(300))]
    df = create_literal_df(spark, [[key] for key in keys], "id bigint").repartition(5)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.files.maxRecordsPerFile": "7",
        },
    ):
        numbered_df, count = number_rows(df, "id")

    assert count == 600 and index_by_key(numbered_df, "row_no", "id") == dict(
        enumerate(sorted(keys), start=1)
    )


def test_quantiles_are_exact_across_buckets(spark, dice):
    rows = [
        (key, Decimal(dice.randrange(-900, 900)) / 2, dice.randint(1, 4))
        for key in range(12)
        for _ in range(key * key + 1)
    ]
    values = defaultdict(list)
    for key, value, weight in sorted(rows):
        values[key] += [value] * weight

    df = create_literal_df(spark, rows, "key int, value decimal(12,4), weight int")
    actual = index_by_key(
        compute_exact_quantiles(df, "key", "value", "weight", {"half": 50, "most": 90}),
        "key",
        "half",
        "most",
    )

    assert actual == {
        key: tuple(group[-(-len(group) * percent // 100) - 1] for percent in (50, 90))
        for key, group in values.items()
    }


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_join_matches_brute_force(spark, dice):
    def mutate(text):
        pos = dice.randint(0, len(text))
        return (
            text[:pos]
            + dice.choice(["", "a", "ж", "😀"])
            + text[pos + dice.randint(0, 1) :]
        )

    known = {
        "".join(dice.choices("abж😀", k=size))
        for size in (1, 2, 3, 5, 15, 16, 17, 31, 32, 33, 70, 129)
        for _ in range(3)
    }
    texts = {
        variant
        for text in known
        for _ in range(3)
        for variant in (
            mutate(text),
            mutate(mutate(text)),
            mutate(mutate(mutate(text))),
        )
    }
    actual_df = fuzzy_join(
        create_literal_df(spark, zip(texts), "text string"),
        create_literal_df(spark, zip(known), "known string"),
    )

    pairs = [
        (text, other)
        for text in texts
        for other in known
        if abs(len(text) - len(other)) <= 2
    ]
    scored_pairs = [
        dict(text=text, known=other, distance=edit_distance(text, other))
        for text, other in pairs
    ]
    assert_same_rows(
        actual_df, [pair for pair in scored_pairs if pair["distance"] <= 2]
    )


@pytest.mark.parametrize("known", ["abcde", "abcdefghijklmnopqrstu"])
def test_fuzzy_join_matches_two_edits_at_any_position(spark, known):
    def generate_variants(text):
        edits = [("#", 0), ("#", 1), ("", 1)]
        return {
            text[:pos] + new + text[pos + num_deleted :]
            for pos in range(len(text) + 1)
            for new, num_deleted in edits
        }

    variants = {
        two_edits
        for one_edit in generate_variants(known)
        for two_edits in generate_variants(one_edit)
    }
    texts_df = create_literal_df(spark, zip(variants), "text string")

    assert (
        set(
            index_by_key(
                fuzzy_join(
                    texts_df, create_literal_df(spark, [[known]], "known string")
                ),
                "text",
            )
        )
        == variants
    )


def test_fuzzy_join_matches_brute_force_for_numbered_emails_with_shared_signatures(
    spark, as_if_large
):
    known_df = spark.range(10_000).selectExpr(
        "format_string('user%04d@x.org', id) AS known"
    )
    numbers = ["12x4", "007", "98765"]

    actual_df = fuzzy_join(
        create_literal_df(
            spark, [[f"user{number}@x.org"] for number in numbers], "text string"
        ),
        known_df,
    )

    expected = [
        dict(
            text=f"user{number}@x.org", known=f"user{other:04}@x.org", distance=distance
        )
        for number in numbers
        for other in range(10_000)
        if (distance := edit_distance(number, f"{other:04}")) <= 2
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_find_similar_sets_matches_brute_force(spark, as_if_large, dice, threshold):
    def sample_tokens():
        size = dice.choice([4, 6, 9, 14, 150])
        return [
            f"w{word}"
            for word in dice.sample(range(size), size - dice.randint(0, 1 + size // 4))
        ]

    rows = [
        (key, dice.choice([1, 1, 2]), dice.randint(-8, 8), sample_tokens())
        for key in range(400)
    ]
    actual_df = find_similar_sets(
        create_literal_df(
            spark, rows, "id int, owner int, at int, items array<string>"
        ),
        threshold,
        within=3,
        min_size=3,
    )

    expected = [
        dict(
            first_id=a[0],
            second_id=b[0],
            similarity=float(similarity),
            apart=abs(a[2] - b[2]),
        )
        for a, b in combinations((row for row in rows if len(row[3]) >= 3), 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 3
        if (similarity := Fraction(len({*a[3]} & {*b[3]}), len({*a[3], *b[3]})))
        >= threshold
    ]
    assert_same_rows(actual_df, expected)


def test_long_texts_are_compared_without_truncation(spark, dice):
    words = [f"w{number}" for number in range(4_000)]
    comments = [
        words,
        words[1_000:],
        words[1_001:],
        words[:2_000] + [f"x{word}" for word in words[2_000:]],
    ]
    rows = [(key, 1, 0, items) for key, items in enumerate(comments)]
    df = create_literal_df(
        spark, rows, "id int, owner int, at int, items array<string>"
    )
    assert sorted(
        pair[:2] for pair in find_similar_sets(df, Fraction(3, 4), within=0).collect()
    ) == [(0, 1), (1, 2)]

    known = "".join(dice.choices("abc", k=20_000))
    texts_df = create_literal_df(
        spark, [(1, f"x{known}x"), (2, f"{known}xxx")], "id int, text string"
    )
    assert index_by_key(
        fuzzy_join(texts_df, create_literal_df(spark, [[known]], "known string")),
        "id",
        "distance",
    ) == {1: 2}


def test_connected_components_handles_long_chain_hub_and_random_edges(spark, dice):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (dice.randrange(2000, 2200), dice.randrange(2200, 2400)) for _ in range(150)
    ]
    groups = []
    for edge in ({a, b} for a, b in edges if a != b):
        groups = [
            edge.union(*(group for group in groups if group & edge)),
            *(group for group in groups if not group & edge),
        ]

    actual_df = (
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
        .groupBy("component")
        .agg(collect_list("node"))
    )

    assert sorted(sorted(nodes) for _, nodes in actual_df.collect()) == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize("with_loops", [False, True])
def test_rollup_hierarchy_handles_deep_chains_hubs_and_cycles(spark, dice, with_loops):
    parents = (
        {node: node - 1 for node in range(130)}
        | dict.fromkeys(range(200, 300), 64)
        | {300: None}
    )
    if with_loops:
        parents |= {node: 400 + (node - 399) % 37 for node in range(400, 437)} | {
            node: node + 1 for node in range(350, 400)
        }
        parents |= {500: 500, 501: 500} | {
            node: dice.randrange(600, 705) for node in range(600, 700)
        }
    expected = {node: [None, None, 0] for node in parents}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] not in parents:
            expected[node][:2] = path[-1], len(path) - 1
        for ancestor in path:
            expected[ancestor][2] += node

    nodes_df = create_literal_df(
        spark,
        [(node, parent, node) for node, parent in parents.items()],
        "node bigint, parent bigint, weight bigint",
    )

    assert index_by_key(
        rollup_hierarchy(nodes_df, ["weight"]), "node", "root", "depth", "weight"
    ) == {node: tuple(row) for node, row in expected.items()}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_words = filter_size(30_000)
    bloom_filter = build_filter(spark.range(0, 60_000, 2), "id", num_words)

    absent_counts = dict(
        filter_definitely_absent(spark.range(60_000), "id", bloom_filter, num_words)
        .groupBy(col("id") % 2)
        .count()
        .collect()
    )

    assert 0 not in absent_counts and absent_counts[1] > 0.995 * 30_000


def test_find_earliest_similar_handles_dense_and_sparse_windows(
    spark, dice, monkeypatch
):
    monkeypatch.setattr("hourbridge.operators.overlap.CROWD", 40)
    days = [*range(-15, 22), *[0, 3, 6] * 10]
    rows = [
        (
            key,
            key % 2,
            dice.choice(days),
            dice.randrange(50),
            dice.sample("abcdef", dice.randint(2, 5)),
        )
        for key in range(200)
    ]
    rows += rows[:10]

    def find_expected_match(key, owner, at, since, items):
        candidates = [
            (
                other_since,
                other_key,
                len({*items} & {*other_items}) / len({*items, *other_items}),
            )
            for other_key, other_owner, other_at, other_since, other_items in rows
            if other_owner == owner
            and abs(at - other_at) <= 3
            and min(len(items), len(other_items)) >= 3
        ]
        _, earliest_id, similarity = min(
            (match for match in candidates if match[2] >= 0.75),
            default=(since, key, None),
        )
        return {
            "id": key,
            "earliest_id": earliest_id,
            "similarity": None if earliest_id == key else similarity,
        }

    df = create_literal_df(
        spark, rows, "id bigint, owner bigint, at int, since int, items array<string>"
    )

    assert_same_rows(
        find_earliest_similar(df, Fraction(3, 4), within=3, min_size=3),
        [find_expected_match(*row) for row in rows],
    )
