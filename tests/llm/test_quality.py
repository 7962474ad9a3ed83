import zlib
from collections import Counter
from math import log1p, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourbridge.llm import quality, queries
from hourbridge.llm.quality import (
    fit_bradley_terry,
    classify_documents,
    drop_low_quality,
    fit_ranker,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    repetitive_texts,
    stored,
    words_of,
)
from tests.support import index_by_key, records


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))

    fitted = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), ridge=0.1
    )

    assert fitted == pytest.approx(weights, abs=0.08)


def plain_features(text):
    data = text.encode()
    words = [word.encode() for word in words_of(text)]
    lines = [line for line in data.split(b"\n") if line]
    byte_probs = [n / len(data) for n in Counter(data).values()]
    trigrams = [
        tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    ]
    return [
        *(
            sqrt(sum(byte in byte_class for byte in data) / len(data))
            for byte_class in quality.BYTE_CLASSES
        ),
        -sum(p * log2(p) for p in byte_probs),
        log1p(len(words)),
        log1p(np.mean([len(word) for word in words])),
        np.mean([len(word) <= 3 for word in words]),
        np.mean([len(word) > 20 for word in words]),
        max(Counter(words).values()) / len(words),
        log1p(len(words) / len(lines)),
        *(1 - len(set(parts)) / len(parts) for parts in (words, trigrams, lines)),
    ]


def test_features_fit_and_quantile_match_reference_implementation(spark):
    texts = [text for text in repetitive_texts() if words_of(text)]
    pairs = [(key, (7 * key + 3) % len(texts)) for key in range(len(texts))]
    docs = documents(spark, texts)
    features = np.array(list(map(plain_features, texts)))
    scaled = (
        6
        * (features - features.min(axis=0))
        / np.maximum(np.ptp(features, axis=0), 0.1)
    )
    ramp_features = np.array(
        [
            [min(max(value - knot, 0), 1) for value in row for knot in range(6)]
            for row in scaled
        ]
    )
    differences = np.array(
        [ramp_features[winner] - ramp_features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(ramp_features.shape[1])
    for _ in range(20_000):
        weights += 0.002 * (
            1 / (1 + np.exp(differences @ weights)) @ differences - weights
        )

    ranker = fit_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    actual = index_by_key(
        classify_documents(docs, ranker, reject_share=0.3),
        "doc_id",
        "strength",
        "accepted",
    )

    strengths, accepted = zip(*(actual[key] for key in range(len(texts))))
    assert strengths == pytest.approx(
        ramp_features @ weights, abs=quality.STRENGTH_STEP
    )
    assert list(accepted) == [
        sum(other <= strength for other in strengths) > 0.3 * len(texts)
        for strength in strengths
    ]


def test_ignores_labels_and_preferences_for_unmatched_documents(spark):
    docs = documents(
        spark,
        [
            generate_prose(seed, 80).replace(" ", " " if seed < 15 else "### ")
            for seed in range(20)
        ],
    )
    labels = spark.range(10**6).selectExpr(
        "id AS doc_id", "IF(id < 20, int(id < 15), id % 2) AS label"
    )
    matched_df = quality.preferences_from_labels(docs, labels.filter("doc_id < 20"))
    unmatched_df = spark.range(20, 10**6).selectExpr("id % 25", "id")

    assert records(quality.preferences_from_labels(docs, labels)) == records(matched_df)
    assert (
        fit_ranker(docs, matched_df.union(unmatched_df)).weights.tolist()
        == fit_ranker(docs, matched_df).weights.tolist()
    )


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    held_out = {key for key in labels if zlib.crc32(str(key).encode()) % 3 == 1}
    flipped = [1 - label if key in held_out else label for key, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped}),
        tmp_path / "labels.parquet",
    )
    texts_only = pq.read_table(
        sample_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")

    scores = index_by_key(queries.quality_scores(spark, str(sample_dir)), "doc_id")

    assert np.mean([scores[key]["predicted"] == labels[key] for key in held_out]) > 0.97
    assert {key for key in labels if scores[key]["held_out"]} == held_out
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scores.values()
    )
    assert (
        index_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id") == scores
    )


def test_rejects_requested_fraction_without_splitting_ties(spark):
    clean, low_quality = [generate_prose(seed, 80) for seed in range(15)], [
        generate_prose(seed, 80).replace(" ", "### ") for seed in range(5)
    ]
    docs = documents(spark, [*clean, *low_quality], clashing=True)
    pairs = [(winner, 15 + winner % 5) for winner in range(15)] + [(None, 3), (99, 16)]
    ranker = fit_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )

    accepted = index_by_key(
        classify_documents(docs, ranker, reject_share=0.25, keep=docs.columns),
        "doc_id",
        "accepted",
    )
    tied_df = classify_documents(
        documents(spark, [clean[0]] * 4), ranker, reject_share=0.5
    )

    assert accepted == {key: key < 15 for key in range(20)}
    assert [row["accepted"] for row in records(tied_df)] == [True] * 4


def test_drops_only_blank_texts_without_usable_labels(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS, ids=[None, 1, 1, 1, None, 2, 3, 4], clashing=True
    )

    filtered_df = drop_low_quality(
        docs,
        spark.createDataFrame(
            [(2, 1), (3, None), (None, 0)], "doc_id bigint, label int"
        ),
    )

    assert filtered_df.columns == docs.columns
    assert sorted(row["text"] for row in records(filtered_df)) == sorted(
        EDGE_CASE_TEXTS[3:]
    )
