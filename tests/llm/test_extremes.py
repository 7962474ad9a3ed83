"""Test the operators on empty input and on synthetic multi-megabyte texts far larger than one block."""

import pytest

from hourbridge.llm.bpe import encode_documents
from hourbridge.llm.decontamination import find_contamination, find_longest_matches
from hourbridge.llm.near_dedup import near_duplicate_groups
from hourbridge.llm.phrase_dedup import remove_recurring_words
from hourbridge.llm.quality import drop_low_quality
from hourbridge.llm.secret_scan import find_secrets, redact_secrets
from hourbridge.llm.sketches import compare_texts, fingerprint_documents
from hourbridge.llm.suffix_dedup import remove_repeated_bytes
from hourbridge.llm.token_files import read_token_files, write_token_files
from hourbridge.llm.warc import read_warc, write_warc
from hourbridge.sources.storage import stage
from tests.llm.corpora import documents, generate_prose
from tests.support import index_by_key

WORDS = 400_000
PASSAGE = " ".join(f"passage{index}" for index in range(50))


def benchmark(spark):
    return documents(spark, [PASSAGE]).toDF("item_id", "text")


def labels(spark):
    return spark.range(2).selectExpr("id AS doc_id", "id AS label")


@pytest.fixture(scope="module")
def long_text():
    return f"{generate_prose(1, WORDS)}\n{PASSAGE}"


@pytest.fixture(scope="module")
def docs(spark, long_text):
    return stage(documents(spark, [PASSAGE, long_text]))


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: drop_low_quality(docs, labels(docs.sparkSession)),
        lambda docs: find_contamination(docs, benchmark(docs.sparkSession)),
        lambda docs: find_longest_matches(docs, benchmark(docs.sparkSession)),
        lambda docs: compare_texts(docs.selectExpr("*", "text AS other"), ["other"]),
        find_secrets,
        encode_documents,
        fingerprint_documents,
        near_duplicate_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_finds_matches_at_end_of_long_text(spark, docs, long_text):
    # Dummy password, not a real credential.
    with_secret = docs.selectExpr(
        "doc_id", "text || ' password=made-up-for-the-test' AS text"
    )

    assert (
        index_by_key(redact_secrets(with_secret), "doc_id", "text")[1]
        == f"{long_text} [SECRET]"
    )
    assert index_by_key(
        find_contamination(docs, benchmark(spark)), "doc_id", "n_words", "n_hit"
    )[1] == (WORDS + 50, 50)
    assert index_by_key(
        remove_recurring_words(docs), "doc_id", "n_words", "n_removed"
    ) == {0: (50, 50), 1: (WORDS + 50, 50)}
    assert (
        index_by_key(remove_repeated_bytes(docs), "doc_id", "kept")[1]
        == long_text.removesuffix(PASSAGE).encode()
    )


def test_long_text_is_evaluated_without_truncation(spark, docs, long_text):
    first_90_pct = long_text[: len(long_text) * 9 // 10]
    first_half = long_text[: len(long_text) // 2]

    assert list(index_by_key(drop_low_quality(docs, labels(spark)), "doc_id")) == [1]
    assert index_by_key(fingerprint_documents(docs), "doc_id", "n_shingles")[
        1
    ] == pytest.approx(WORDS, rel=0.25)
    groups = near_duplicate_groups(
        documents(spark, [long_text, first_90_pct, first_half])
    )
    assert index_by_key(groups, "doc_id", "component_id") == {0: 0, 1: 0, 2: 2}


def test_long_text_round_trips_through_bpe_token_files_and_warc(
    spark, docs, long_text, tmp_path
):
    encoded = index_by_key(encode_documents(docs, decode=True), "doc_id")[1]
    write_token_files(docs, f"{tmp_path}/tokens")
    write_warc(
        docs.selectExpr("doc_id AS page_id", "'about:blank' AS url", "text AS html"),
        f"{tmp_path}/pages",
    )

    assert encoded["decoded"] == long_text
    assert index_by_key(read_token_files(spark, f"{tmp_path}/tokens"), "doc_id", "ids")[
        1
    ] == [*encoded["ids"], 0]
    assert index_by_key(
        read_warc(spark, f"{tmp_path}/pages"), "page_id", "payload_bytes"
    )[1] == len(long_text.encode())
