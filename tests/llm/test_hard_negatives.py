"""Test angular bounds and mined triples against brute-force pairwise scoring on synthetic vectors."""

from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hourbridge.llm import angular_bounds, hard_negatives
from hourbridge.llm.angular_bounds import (
    VectorBatch,
    find_top_k_in_windows,
    compute_norms_and_angles,
    compute_score_bounds,
    fit_reference_directions,
)
from hourbridge.llm.hard_negatives import mine_hard_negatives
from tests.support import records


def make_clustered_vectors(seed, num_rows, width=16, clusters=12, noise=0.1):
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(clusters, size=num_rows)
    return (
        rng.normal(size=(clusters, width))[cluster_ids]
        + noise * rng.normal(size=(num_rows, width)),
        cluster_ids,
    )


def build_vectors(components, labels, num_directions=16):
    norms, angles = compute_norms_and_angles(
        components, fit_reference_directions(components, num_directions)
    )
    return VectorBatch(
        np.arange(len(labels)),
        labels,
        components.astype(np.int32),
        norms,
        angles.astype(float),
    )


def table(spark, rows, label_type=pa.int32()):
    types = {
        "vec_id": pa.int64(),
        "label": label_type,
        "embedding": pa.list_(pa.float64()),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def brute_force_triples(
    rows, anchor_stride, positives=5, negatives=3, percent_band=(50, 95)
):
    valid = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(
            x is not None and isfinite(x) for x in vector
        ):
            valid[key] = min(valid.get(key, (label, vector)), (label, vector))
    quantized = {
        key: [floor(256 * x) for x in vector] for key, (_, vector) in valid.items()
    }
    triples = []
    for anchor in (key for key in valid if key % anchor_stride == 0):
        scores = {
            key: sum(x * y for x, y in zip(quantized[anchor], quantized[key]))
            for key in valid
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if valid[key][0] == valid[anchor][0]][
            :positives
        ]:
            low, high = (percent * scores[positive] for percent in percent_band)
            negative_ids = [
                key
                for key in ranked
                if valid[key][0] != valid[anchor][0]
                and low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(negative_ids[:negatives], 1):
                triples.append(
                    (anchor, positive, rank, key, scores[positive], scores[key])
                )
    return sorted(triples)


def collect_mined_triples(df, anchor_stride, **options):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                df, col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("width", [1, 2, 3, 64])
def test_bounds_hold_for_parallel_opposite_zero_and_huge_vectors(width):
    small = np.random.default_rng(width).integers(-3, 4, size=(60, width))
    components = np.concatenate(
        (small, -small, small * 50_000_000, small * 50_000_000 + 1, small[:1] * 0)
    )
    vectors = build_vectors(components, np.zeros(len(components)))
    scores = components @ components.T

    for direction, strip in vectors.strips():
        lower, upper = compute_score_bounds(vectors, strip, direction)
        strip_lower, strip_upper = strip.extent.score_bounds(vectors)
        exact_scores = scores[:, strip.ids]
        assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
        assert (strip_lower <= exact_scores.min(axis=1)).all() and (
            exact_scores.max(axis=1) <= strip_upper
        ).all()


@pytest.fixture
def scored(monkeypatch):
    """Record the number of candidate pairs left after bounds pruning in each strip."""
    counts = []
    original_scores_between = angular_bounds.scores_between

    def scores_between_spy(anchors, rows, candidate_mask, *limits):
        counts.append(candidate_mask.sum())
        return original_scores_between(anchors, rows, candidate_mask, *limits)

    monkeypatch.setattr(angular_bounds, "scores_between", scores_between_spy)
    return counts


def test_anchor_is_scored_against_only_the_first_duplicates(scored):
    components = np.tile([[3, 4], [3, 4], [4, 3]], (10_000, 1))
    vectors = build_vectors(components, np.arange(len(components)) % 2)[::-1]
    anchors = vectors[-600:]
    score_limit = np.full((600, 1), 100)

    anchor_ids, _, ids, scores = find_top_k_in_windows(
        anchors, -score_limit, score_limit, vectors, 2, same_label=True
    )

    assert [ids[anchor_ids == anchor].tolist() for anchor in (0, 4, 598, 5)] == [
        [4, 6],
        [0, 6],
        [0, 4],
        [11, 17],
    ]
    assert (scores == 25).all() and sum(scored) <= 6 * len(anchors)


def test_prunes_most_pairs_of_clustered_vectors(scored):
    points, cluster_ids = make_clustered_vectors(1, 4_000, width=8, clusters=16)
    vectors = build_vectors(np.floor(256 * points), cluster_ids)
    anchors = vectors[::50]

    self_scores = (anchors.norms[:, None] ** 2).astype(np.int64)
    matches = find_top_k_in_windows(
        anchors, self_scores // 2, self_scores * 95 // 100, vectors, 3, same_label=False
    )

    assert matches.shape[1] > len(anchors) and sum(scored) < 0.15 * len(anchors) * len(
        vectors
    )


def test_unbounded_window_searches_anchor_cluster_first(scored):
    points, cluster_ids = make_clustered_vectors(4, 4_000, width=32, clusters=16)
    vectors = build_vectors(np.floor(256 * points), cluster_ids * 0)
    anchors = vectors[::50]
    score_limit = np.full((80, 1), 2**62)

    anchor_ids, _, _, scores = find_top_k_in_windows(
        anchors, -score_limit, score_limit, vectors, 5, same_label=True
    )

    exact_scores = np.where(
        anchors.ids[:, None] == vectors.ids,
        -inf,
        anchors.components @ vectors.components.T,
    )
    assert [scores[anchor_ids == key].tolist() for key in anchors.ids] == (
        -np.sort(-exact_scores)[:, :5]
    ).tolist()
    assert sum(scored) < 0.1 * len(anchors) * len(vectors)


@pytest.mark.parametrize(
    "options", [{}, {"positives": 2, "negatives": 7, "percent_band": (0, 110)}]
)
def test_small_tiles_with_label_skew_and_duplicates_match_brute_force(
    spark, monkeypatch, as_if_large, options
):
    monkeypatch.setattr(hard_negatives, "TILE_ROW_BYTES", 20_000)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHOR_BYTES", 8_000)
    monkeypatch.setattr(angular_bounds, "STRIP_ROWS", 16)
    monkeypatch.setattr(angular_bounds, "ANCHORS_AT_ONCE", 8)
    points, _ = make_clustered_vectors(2, 900, width=4, noise=0.4)
    points[::3] = points[0]
    rows = [
        (key - 400, key % 5 if key % 2 else 0, vector)
        for key, vector in enumerate((points / 64).tolist())
    ]

    expected = brute_force_triples(rows, 10, **options)

    assert (
        len(expected) > 1_000
        and collect_mined_triples(table(spark, rows), 10, **options) == expected
    )


def test_handles_edge_case_rows_string_labels_and_conflicting_columns(spark):
    points, cluster_ids = make_clustered_vectors(3, 60, width=3, clusters=2, noise=1)
    rows = [
        (key, f"kind {cluster_id}", vector)
        for key, (cluster_id, vector) in enumerate(zip(cluster_ids, points.tolist()))
    ]
    invalid_rows = [
        (None, "kind 0", [1.0] * 3),
        (70, None, [1.0] * 3),
        (71, "kind 0", None),
    ]
    invalid_rows += [
        (72 + i, "kind 1", [1.0, value, 1.0])
        for i, value in enumerate([None, nan, inf, -inf])
    ]
    ragged_rows = [
        (80, "kind 0", []),
        (81, "kind 1", [0.0] * 3),
        (82, "kind 1", [2.0]),
        (83, "alone", [1.0] * 5),
    ]
    large_norm_rows = [
        (90 + i, f"kind {i % 2}", [4e6 - 3e5 * i, 1e6 + i / 7, 1.0]) for i in range(6)
    ]
    rows += [
        *rows[:5],
        (6, "kind 0", [-9.0] * 3),
        *invalid_rows,
        *ragged_rows,
        *large_norm_rows,
    ]
    conflicting_cols = (
        f"'x' AS {name}"
        for name in (
            "cell",
            "bucket",
            "norm",
            "is_anchor",
            "score",
            "rank",
            "tile",
            "x",
        )
    )

    assert collect_mined_triples(
        table(spark, rows, pa.string()).selectExpr("*", *conflicting_cols), 1
    ) == brute_force_triples(rows, 1)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, [1.0]), (3, 1, [1.0])],
        [(0, 0, [1.0]), (2, 0, [1.0])],
        [(key, key % 2, [0.0]) for key in range(4)],
    ],
    ids=["empty", "no anchors", "one label", "all zero"],
)
def test_degenerate_tables(spark, rows):
    assert collect_mined_triples(table(spark, rows), 2) == brute_force_triples(rows, 2)


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        collect_mined_triples(table(spark, [(0, 0, [1e30])]), 1)


def test_sample_embeddings_match_brute_force(spark, samples):
    embeddings = spark.read.parquet(f"{samples}/sf0.1/embeddings.parquet")
    rows = [
        (row["vec_id"], row["label"], row["embedding"]) for row in records(embeddings)
    ]

    assert collect_mined_triples(embeddings, 50) == brute_force_triples(rows, 50)
