"""Test threshold rules against pure-Python reference counts on synthetic texts and the sample corpus."""

import re
from collections import Counter
from decimal import Decimal
from math import inf, nan

import pytest

from hourbridge.llm import quality_rules
from hourbridge.llm.quality_rules import (
    COUNT_EXPRESSIONS,
    STOP_WORDS,
    Rule,
    apply_rules,
    drop_rule_breakers,
    read_rules,
    rule_toll,
)
from hourbridge.llm.queries import quality_rule_results
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_prose,
    repetitive_texts,
    stored,
    words_of,
)
from tests.support import assert_same_rows, index_by_key, get_query_plan

LINES = '- a point\n • more…\nso on... \r\n\n \n- a point\n- a point \n"Done."\n<b>#1 & 50%</b> | ÉTÉ, The END!\n \n'


def make_valid_text(seed, num_words=60):
    return " the ".join(generate_prose(seed, num_words).split())


def expected_text_stats(text):
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)

    def count_matching_lines(pattern):
        return sum(bool(re.search(pattern, line, re.ASCII)) for line in lines)

    return {
        "text_chars": len(text),
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_digits": sum(character in "0123456789" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_stop_words": sum(
            word.strip(".,;:!?\"'()").lower() in STOP_WORDS for word in words
        ),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
        "n_sentence_lines": count_matching_lines(r"[.!?\"]\s*$"),
    }


def test_counts_match_reference_including_multi_megabyte_text(spark):
    long_text = f"{generate_prose(7, 400_000)}\n{generate_prose(7, 50_000)}"
    texts = [
        *repetitive_texts(),
        LINES,
        "a " * 8,
        "a " * 9,
        "a b c\x1cd\x85",
        long_text,
    ]

    actual = index_by_key(
        apply_rules(documents(spark, texts), [], counts=list(COUNT_EXPRESSIONS)),
        "doc_id",
    )

    for key, text in enumerate(texts):
        assert actual[key] == {
            "doc_id": key,
            **expected_text_stats(text),
            "failed": [],
            "kept": True,
        }


def test_each_default_rule_rejects_violating_text(spark):
    violations = {
        "too_short": "the shortest possible note",
        "repeated_passages": f"{make_valid_text(1)} {make_valid_text(1)}",
        "word_length": " ".join(
            f"the {word * 5}" for word in generate_prose(2, 30).split()
        ),
        "symbols": make_valid_text(3).replace("the ", "the #"),
        "letterless_words": f"{make_valid_text(4)} {' '.join(map(str, range(100, 160)))}",
        "capitals": make_valid_text(5).upper(),
        "stop_words": " ".join(f"word{i}" for i in range(40)),
        "repeated_lines": "\n".join(
            f"{make_valid_text(seed, 20)}\nHome" for seed in range(10, 15)
        ),
        "bullet_lines": "\n".join(
            f"- {make_valid_text(seed, 20)}" for seed in range(20, 25)
        ),
        "cut_off_lines": "\n".join(
            f"{make_valid_text(seed, 20)}..." for seed in range(30, 35)
        ),
    }
    docs = documents(spark, [make_valid_text(0), None, "", *violations.values()])

    expected = [[], ["too_short"], ["too_short"], *([name] for name in violations)]
    assert index_by_key(apply_rules(docs), "doc_id", "failed") == dict(
        enumerate(expected)
    )
    assert list(index_by_key(drop_rule_breakers(docs), "doc_id")) == [0]
    assert index_by_key(rule_toll(docs), "rule", "documents", "alone") == dict.fromkeys(
        violations, (1, 1)
    ) | {"too_short": (3, 3)}


def test_rules_from_table_have_exact_bounds_and_support_row_filters(spark, monkeypatch):
    rules = [
        ("digits", "n_digits", "text_chars", 0.1, 0.3, None),
        ("long", "n_words", None, None, 1.0, "doc_id > 4"),
    ]
    rules_df = spark.createDataFrame(rules * 2, list(Rule._fields))
    texts = [
        "aaaaaaaaaa1",
        "aaaaaaaaa1",
        "aaaaaaa123",
        "aaaaaa123",
        "aaa 1",
        "aaa 1",
        None,
    ]

    failed = index_by_key(
        apply_rules(documents(spark, texts), read_rules(rules_df)), "doc_id", "failed"
    )

    assert failed == dict(enumerate([["digits"], [], [], ["digits"], [], ["long"], []]))
    with pytest.raises(ValueError, match="unknown counts n_vowels"):
        apply_rules(documents(spark, texts), [Rule("vowels", "n_vowels", at_least=1)])
    monkeypatch.setattr(quality_rules, "MAX_RULES", 1)
    with pytest.raises(ValueError, match="at most 1"):
        read_rules(rules_df)


def test_handles_nan_infinite_huge_and_string_bounds_from_threshold_files(spark):
    rules = [
        Rule("blank", "n_words", at_least=nan, at_most=nan),
        Rule("endless", "n_digits", "n_capitals", at_least=-inf, at_most=inf),
        Rule("huge", "word_chars", "n_words", at_least=-1e300, at_most=1e300),
        Rule("unreachable", "n_words", at_least=inf),
        Rule(
            "typed", "n_digits", "text_chars", at_least="0.2", at_most=Decimal("0.25")
        ),
    ]

    failed = index_by_key(
        apply_rules(documents(spark, ["abc 1", "abc 12", None]), rules),
        "doc_id",
        "failed",
    )

    assert failed == {
        0: ["unreachable"],
        1: ["unreachable", "typed"],
        2: ["unreachable"],
    }


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark,
        [make_valid_text(1), make_valid_text(1), make_valid_text(2), None],
        ids=[5, 5, None, None],
        clashing=True,
    )

    result_df = apply_rules(docs, counts=["n_words"], keep=docs.columns)

    assert set(result_df.columns) == {
        "doc_id",
        "text",
        "failed",
        *CONFLICTING_COLUMN_NAMES,
    }
    row_counts = Counter(
        map(tuple, result_df.select("doc_id", "n_words", "kept", "`a.b`").collect())
    )
    assert row_counts == {
        (5, 119, True, "a.b"): 2,
        (None, 119, True, "a.b"): 1,
        (None, 0, False, "a.b"): 1,
    }
    assert_same_rows(drop_rule_breakers(docs), docs.filter("text IS NOT NULL"))
    assert all(
        transform(documents(spark, [])).isEmpty()
        for transform in (apply_rules, drop_rule_breakers, rule_toll)
    )


def test_sample_query_runs_in_one_pass_without_udfs_and_mostly_matches_labels(
    spark, samples
):
    sample_dir = samples / "sf0.01"
    result_df = quality_rule_results(spark, str(sample_dir))
    actual = index_by_key(result_df, "doc_id")
    plan = get_query_plan(result_df.filter("kept AND n_words > 30"))

    assert not re.search("Exchange|Python|Arrow", plan) and plan.count(r"\S+") == 1
    for key, text in stored(sample_dir, "documents", "doc_id", "text").items():
        row, expected = actual[key], expected_text_stats(text)
        assert all(row[name] == expected[name] for name in row.keys() & expected.keys())
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])
    label_matches = [
        actual[key]["kept"] == label
        for key, label in stored(sample_dir, "labels", "doc_id", "quality").items()
    ]
    assert sum(label_matches) >= 0.85 * len(label_matches)
