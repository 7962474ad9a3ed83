"""Test that exact duplicates dominating a table are spread across tasks without changing results."""

from collections import Counter
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hourbridge.llm import near_dedup, phrase_dedup, repeated_rows, suffix_dedup
from hourbridge.llm.corpus import select_keyed_texts
from hourbridge.llm.repeated_rows import SkewedDuplicates
from hourbridge.llm.token_files import read_token_files, write_token_files
from hourbridge.llm.warc import WarcOptions, read_warc, write_warc
from tests.llm.corpora import (
    documents,
    edited,
    generate_prose,
    expected_similarity_groups,
    without_recurring_words,
    without_repeated_bytes,
)
from tests.support import assert_same_rows, records

TEXTS = [
    edited(generate_prose(1, 120), 1, 1),
    generate_prose(1, 120),
    generate_prose(2, 50),
    None,
    edited(generate_prose(1, 120), 2, 4),
]
COPIES = Counter({0: 1, 1: 3_000, 2: 2, 3: 1, 4: 1})


@pytest.fixture
def docs(spark):
    ids = list(COPIES.elements())
    return documents(spark, [TEXTS[key] for key in ids], ids, clashing=True)


def test_collapses_only_skewed_duplicates_and_restores_every_copy(
    docs, as_if_large, monkeypatch
):
    monkeypatch.setattr(repeated_rows, "COPIED_BYTES_PER_RUN", 50_000)
    df = select_keyed_texts(docs)

    duplicates = SkewedDuplicates.of(df, F.length("text"))
    collapsed_df = duplicates.fold(df)
    restored_rows = records(
        duplicates.unfold(collapsed_df).withColumn("task", spark_partition_id())
    )

    assert sorted(row["doc_id"] for row in records(collapsed_df)) == [0, 1, 2, 2, 3, 4]
    assert duplicates.folded_bytes == sum(
        len(TEXTS[key].encode()) for key in (0, 1, 2, 2, 4)
    )
    assert (
        max(Counter(row.pop("task") for row in restored_rows).values()) < COPIES[1] / 2
    )
    assert_same_rows(restored_rows, df)


@pytest.mark.parametrize("texts", [[], ["twice", "twice"]])
def test_plan_is_unchanged_without_skewed_duplicates(spark, texts):
    df = select_keyed_texts(documents(spark, texts, [None] * len(texts)))

    duplicates = SkewedDuplicates.of(df, F.length("text"))

    assert (
        duplicates.fold(df) is duplicates.unfold(df) is duplicates.tell_apart(df) is df
    )
    assert duplicates.folded_bytes == len("".join(texts))


@pytest.mark.parametrize(
    "module, operator, plainly, length",
    [
        pytest.param(
            suffix_dedup,
            suffix_dedup.remove_repeated_bytes,
            without_repeated_bytes,
            100,
            id="bytes",
        ),
        pytest.param(
            phrase_dedup,
            phrase_dedup.remove_recurring_words,
            without_recurring_words,
            35,
            id="words",
        ),
    ],
)
def test_repeated_spans_are_detected_in_one_copy_and_removed_from_all(
    docs, module, operator, plainly, length
):
    with patch.object(
        module, "shared_segments", wraps=module.shared_segments
    ) as shared_segments_spy:
        cleaned = records(operator(docs, length))

    expected = plainly(TEXTS, length)
    assert shared_segments_spy.call_args.args[0].count() == 6
    assert Counter(row["doc_id"] for row in cleaned) == COPIES
    assert all(
        (row["removed"], row["kept"]) == expected[row["doc_id"]] for row in cleaned
    )


def test_near_duplicates_are_compared_with_one_copy(docs):
    with patch.object(
        near_dedup, "_links_within", wraps=near_dedup._links_within
    ) as links_within_spy:
        groups = records(near_dedup.near_duplicate_groups(docs, 85))

    expected = expected_similarity_groups(dict(enumerate(TEXTS)), 85)
    assert links_within_spy.call_args.args[1].filter("doc_id = 1").count() == 1
    assert Counter(row["doc_id"] for row in groups) == COPIES
    assert all(row["component_id"] == expected[row["doc_id"]] for row in groups)


def test_duplicates_are_sharded_across_token_files_in_id_order(spark, docs, tmp_path):
    manifest = records(write_token_files(docs, str(tmp_path), shard_bytes=500_000))

    rows = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    assert max(entry["documents"] for entry in manifest) < COPIES[1] / 2
    assert [row["doc_id"] for row in rows] == list(COPIES.elements())
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert len({tuple(row["ids"]) for row in rows}) == len(TEXTS)


def test_duplicates_are_sharded_across_warc_files_as_revisit_records(spark, tmp_path):
    rows = [(1, "http://example.org/a", TEXTS[1])] * COPIES[1] + [
        (2, "http://example.org/b", TEXTS[1])
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")

    manifest = records(
        write_warc(pages, str(tmp_path), WarcOptions(shard_bytes=500_000))
    )

    counts_df = (
        read_warc(spark, str(tmp_path))
        .groupBy("page_id", "record_type", "refers_to")
        .count()
    )
    assert max(entry["records"] for entry in manifest) < COPIES[1] / 2
    assert sorted(counts_df.collect()) == [
        (1, "revisit", 2, COPIES[1]),
        (2, "response", None, 1),
    ]
