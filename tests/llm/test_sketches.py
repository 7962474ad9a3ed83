import pytest
from pyspark.sql.functions import col

from hourbridge.llm import sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    shingles,
)
from tests.support import index_by_key, get_query_plan, records


def compute_sketch_metrics(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    sketches_df = pairs_df.select(
        sketches.build_sketch("one", k).alias("one"),
        sketches.build_sketch("other", k).alias("other"),
    )
    metric_cols = sketches.estimate_jaccard(
        "one", "other", k
    ), sketches.estimate_containment("one", "other", k)
    return [
        tuple(row)
        for row in sketches_df.select(
            *metric_cols, sketches.estimate_cardinality("one", k)
        ).collect()
    ]


def compute_exact_metrics(left_text, right_text):
    left = shingles(left_text)
    right = shingles(right_text)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_prose(1, 50),
        edited(generate_prose(1, 50), 1, 2),
        generate_prose(1, 20),
    ]
    pairs = [(left, right) for left in texts for right in texts]

    assert compute_sketch_metrics(spark, pairs, 128) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    text = generate_prose(1, 20_000)
    pairs = [
        (text, edited(text, 1, 1_500)),
        (text[: len(text) // 3], text),
        (text, generate_prose(2, 20_000)),
    ]

    for estimate, pair in zip(compute_sketch_metrics(spark, pairs, 1_024), pairs):
        assert estimate == pytest.approx(
            compute_exact_metrics(*pair), rel=0.1, abs=0.01
        )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_prose(1, 2_000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 2_000, 100)]
    docs = documents(
        spark,
        [*chunks, None, " ".join(words), None],
        ids=[1] * 21 + [2, None],
        clashing=True,
    )

    merged_df = sketches.merge_sketches(
        sketches.fingerprint_documents(docs), ["doc_id"]
    )

    actual = index_by_key(merged_df, "doc_id", "sketch")
    assert actual[1] == actual[2] and len(actual[1]) == 128 and actual[None] == []
    assert "WindowGroupLimit" in get_query_plan(merged_df)


def test_sketch_serialization_round_trips(spark):
    sketches_df = sketches.fingerprint_documents(
        documents(spark, [*EDGE_CASE_TEXTS, generate_prose(1, 500)])
    )

    rows = records(
        sketches_df.withColumn(
            "again",
            sketches.deserialize_sketch(sketches.serialize_sketch(col("sketch"))),
        )
    )

    assert all(row["again"] == row["sketch"] for row in rows)
    assert sketches.fingerprint_documents(documents(spark, [])).collect() == []
