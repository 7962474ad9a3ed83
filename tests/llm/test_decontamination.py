import re
from collections import defaultdict

import pytest

from hourbridge.llm import decontamination, queries
from hourbridge.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.llm.corpora import (
    LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sha256,
    stored,
)
from tests.support import index_by_key, nodes, get_query_plan, records

EDGE_CASE_ITEMS = {3: "Short Item!", 4: None, 5: "?!", 6: "la " * 12, 7: "漢字"}
ITEMS = {
    2: generate_prose(1, 30),
    10: generate_prose(1, 18),
    8: generate_prose(2, 25),
    **EDGE_CASE_ITEMS,
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_prose(7, 9)} {generate_prose(1, 30).replace('ta', 'TA').replace(' ', ' -- ')} {generate_prose(8, 9)}",
    f"{generate_prose(1, 9)} break {generate_prose(2, 10)} and a SHORT_item",
    "short",
    "item",
    generate_prose(9, 200),
]


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected_contamination(texts: dict, items: dict) -> dict:
    items_by_ngram, results = defaultdict(set), {}
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items.items()
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        matched_positions, matched_items = set(), set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        results[doc_id] = (len(words), len(matched_positions), sorted(matched_items))
    return results


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize("part_bytes, shard_bytes", [(2**20, 2**20), (300, 200)])
def test_contamination_matches_brute_force_across_part_and_shard_sizes(
    spark, monkeypatch, part_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    docs = documents(spark, TEXTS, clashing=True)

    result = find_contamination(
        docs, benchmark(spark, [*ITEMS.items()] * 2), keep=docs.columns
    )

    assert index_by_key(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == expected_contamination(dict(enumerate(TEXTS)), ITEMS)
    assert nodes(
        get_query_plan(result), "MapInArrow"
    ) == 1 and "Scan parquet" not in get_query_plan(result)


def test_longest_matches_report_first_occurrence(spark):
    docs = documents(
        spark, ["x a b c y", "b c d e", "z z b c d e", None], ids=[1, 9, 4, None]
    )

    result = find_longest_matches(
        docs, benchmark(spark, [(1, "a b c d e f")]), min_words=2
    )

    expected = {0: (3, 1, 1), 1: (4, 4, 2), 2: (3, 4, 3), 3: (2, 4, 4)}
    assert (
        index_by_key(result, "item_start", "n_words", "doc_id", "doc_start") == expected
    )


def test_drop_contaminated_filters_per_row_without_shuffle(spark):
    docs = documents(
        spark,
        ["a b c", "a b c", "a c", "a c", None],
        ids=[1, None, 1, 1, None],
        clashing=True,
    )

    clean_docs = drop_contaminated(docs, benchmark(spark, [(None, "B, c")]))

    assert clean_docs.columns == docs.columns and "Exchange" not in get_query_plan(
        clean_docs
    )
    assert [row["text"] for row in records(clean_docs)] == ["a c", "a c", None]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5


def test_contamination_query_matches_brute_force_on_sample_corpus(spark, samples):
    folder = f"{samples}/sf0.01"
    expected = expected_contamination(
        stored(folder, "documents", "doc_id", "text"),
        stored(folder, "benchmark", "item_id", "text"),
    )

    result = queries.benchmark_contamination(spark, folder)

    actual = index_by_key(
        result, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    for doc_id, (n_words, n_hit, item_ids) in expected.items():
        assert actual[doc_id] == (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
