from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa

from hourbridge.llm import near_dedup, queries
from hourbridge.llm.near_dedup import (
    ForestConfig,
    drop_near_duplicates,
    cluster_shingle_sets,
    near_duplicate_groups,
)
from hourbridge.llm.texts import TextBatch, build_shingle_sets
from tests.llm.corpora import (
    documents,
    edited,
    generate_prose,
    repetitive_texts,
    shingles,
    expected_similarity_groups,
    stored,
)
from tests.support import index_by_key, records


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_exhaustive_comparison_matches_brute_force(monkeypatch):
    monkeypatch.setattr(near_dedup, "MATRIX_CELLS", 2_000)
    texts = [
        edited(generate_prose(seed % 3, 200), seed, seed % 5) for seed in range(150)
    ]

    component_ids = cluster_shingle_sets(
        *build_shingle_sets(TextBatch.of(pa.array(texts)), 5), 85
    )

    assert dict(enumerate(component_ids)) == expected_similarity_groups(
        dict(enumerate(texts)), 85
    )


def test_pairs_at_threshold_collide_at_expected_rate():
    forest = ForestConfig.reaching(0.999, 85, 5)
    texts = [
        numbered_words(f"p{pair}w", count)
        for pair in range(1_000)
        for count in (104, 89)
    ]
    shingle_sets, sizes = build_shingle_sets(TextBatch.of(pa.array(texts)), 5)

    roots = forest.children(
        shingle_sets, sizes, np.zeros_like(sizes), forest.trees
    ).to_pylist()

    collisions = np.equal(roots[::2], roots[1::2])
    assert abs(collisions.mean() - 0.85**forest.tokens_per_step) < 0.015
    assert collisions.any(axis=1).all()


def test_groups_match_brute_force_on_edge_cases_chains_and_threshold_pairs(spark):
    threshold_texts = [
        numbered_words("a", 104),
        numbered_words("A", 89),
        numbered_words("b", 104),
        numbered_words("b", 88),
    ]
    chain = [
        " ".join(numbered_words("c", 400).split()[start : start + 104])
        for start in range(0, 100, 7)
    ]
    texts = [*repetitive_texts(), *threshold_texts, *reversed(chain)]

    groups = index_by_key(
        near_duplicate_groups(documents(spark, texts, clashing=True), 85), "doc_id"
    )

    expected = expected_similarity_groups(dict(enumerate(texts)), 85)
    for key, text in enumerate(texts):
        assert list(groups[key].values()) == [
            key,
            len(shingles(text)),
            expected[key],
            expected[key] == key,
        ]


def test_splitting_large_nodes_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF_WEIGHT", 40 * near_dedup.MIN_WEIGHT)
    variants = [edited(generate_prose(1, 150), seed, seed % 4) for seed in range(200)]
    texts = [
        *variants,
        *(edited(text, -seed - 999, 2) for seed, text in enumerate(variants[:60])),
    ]

    groups = near_duplicate_groups(documents(spark, texts), 85)

    assert index_by_key(groups, "doc_id", "component_id") == expected_similarity_groups(
        dict(enumerate(texts)), 85
    )


def make_templated_texts(count, own_words=12):
    return [
        f"{numbered_words('t', 100)} {numbered_words(f'd{key}w', own_words)}"
        for key in range(count)
    ]


def test_near_duplicates_injected_among_templated_pages_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "LEAF_WEIGHT", 40 * near_dedup.MIN_WEIGHT)
    pages = make_templated_texts(500, own_words=20)
    variants = [
        " ".join(pages[key].split()[: 105 + key % 16] + [f"x{key}"] * (key % 5))
        for key in range(80)
    ]
    texts = [*pages, *variants]

    groups = index_by_key(
        near_duplicate_groups(documents(spark, texts), 85), "doc_id", "component_id"
    )

    assert (
        groups == expected_similarity_groups(dict(enumerate(texts)), 85)
        and 400 < len(set(groups.values())) < 560
    )


def test_only_templated_pages_with_candidate_matches_are_shuffled_to_cells(
    spark, monkeypatch
):
    pages = make_templated_texts(16_000)
    shuffled_counts = []
    original_links_within = near_dedup._links_within

    def links_within_spy(cells, *args):
        shuffled_counts.append(cells.distinct().count())
        return original_links_within(cells, *args)

    monkeypatch.setattr(near_dedup, "_links_within", links_within_spy)
    groups = near_duplicate_groups(
        documents(spark, [*pages, *(f"{page} more" for page in pages[:50])]), 85
    )

    assert index_by_key(groups.filter("NOT kept"), "doc_id", "component_id") == {
        16_000 + key: key for key in range(50)
    }
    assert sum(shuffled_counts) < 500


def test_boundary_block_pairs_are_linear_unless_exhaustive(spark):
    boundary_df = spark.range(12).selectExpr(
        "id AS doc_id",
        "id AS row_hash",
        "0L AS pivot",
        "id < 5 AS linked",
        "IF(id < 5, 5L, 7L) AS own_blocks",
        "IF(id < 5, 7L, 5L) AS other_blocks",
    )

    def collect_candidate_pairs(exhaustive):
        cells = defaultdict(list)
        for row in records(
            near_dedup._assign_boundary_cells(boundary_df, exhaustive=exhaustive)
        ):
            cells[row["cell"]].append(row["doc_id"])
        return sorted(tuple(sorted(members)) for members in cells.values())

    assert collect_candidate_pairs(True) == list(product(range(5), range(5, 12)))
    assert collect_candidate_pairs(False) == [
        (0, 5),
        (0, 7),
        (1, 6),
        (1, 8),
        (2, 9),
        (3, 10),
        (4, 11),
    ]


def test_filter_unresolved_drops_unlinked_rows_already_in_pivot_component(spark):
    boundary_df = spark.range(5).selectExpr(
        "id AS doc_id", "9L AS pivot", "0L AS pivot_id", "id < 2 AS linked"
    )
    components_df = spark.range(4).selectExpr(
        "id AS node", "IF(id < 3, 1L, 3L) AS component"
    )

    assert sorted(
        index_by_key(
            near_dedup._filter_unresolved(boundary_df, components_df), "doc_id"
        )
    ) == [0, 1, 3, 4]


def test_deduplication_keeps_columns_null_ids_and_one_row_per_id(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    docs = documents(
        spark,
        [text_a, text_a, edited(text_a, 1, 1), text_a, text_b, None],
        ids=[4, 4, 9, None, 7, 8],
        clashing=True,
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted((row["doc_id"] for row in records(deduplicated_df)), key=str) == [
        4,
        7,
        8,
        None,
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, samples):
    sample_dir = f"{samples}/sf0.01"

    groups = index_by_key(
        queries.near_duplicate_documents(spark, sample_dir), "doc_id", "component_id"
    )

    assert groups == expected_similarity_groups(
        stored(sample_dir, "documents", "doc_id", "text"), 85
    )
