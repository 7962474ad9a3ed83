"""Test longest common extensions (LCE) and periodic runs against brute force on synthetic strings."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from hourbridge.llm import periodic_runs as module
from hourbridge.llm.extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    STEPS_TO_SAMPLES,
    LCEIndex,
)
from hourbridge.llm.periodic_runs import find_periodic_runs
from hourbridge.llm.queries import summarize_periodic_runs
from tests.llm.corpora import (
    documents,
    drop_repeated_words,
    expected_periodic_runs,
    generate_prose,
    repetitive_texts,
    sha256,
    words_of,
)
from tests.support import index_by_key, get_query_plan


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def as_triples(row):
    return [(run["start"], run["length"], run["period"]) for run in row["runs"]]


def test_any_two_positions_share_an_offset_into_the_difference_cover():
    first, second = np.indices(STEPS_TO_SAMPLES.shape)

    assert np.isin(
        (np.array([first, second]) + STEPS_TO_SAMPLES) % MODULUS, DIFFERENCE_COVER
    ).all()


@pytest.mark.parametrize(
    "symbols",
    [
        [],
        [3],
        [0] * 200,
        [0, 256] * 62,
        fibonacci_word(300),
        random.Random(1).choices(range(2), k=93) * 3,
    ],
    ids=["empty", "single", "constant", "alternating", "fibonacci", "cube"],
)
def test_lce_lengths_match_brute_force(symbols):
    first, second = np.nonzero(~np.eye(len(symbols), dtype=bool))

    lengths = LCEIndex(np.array(symbols, np.int32)).lengths(first, second)

    assert lengths.tolist() == [
        len(commonprefix([symbols[start:] for start in pair]))
        for pair in zip(first, second)
    ]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(12, 2), (1, 2), (5, 3)])
def test_runs_and_collapsed_texts_match_brute_force(
    spark, monkeypatch, min_words, min_repeats
):
    monkeypatch.setattr(module, "GRID_POINTS_AT_ONCE", 5_000)
    rng = random.Random(2)
    small_vocab_texts = [
        " ".join(rng.choices("abc"[: 2 + size % 2], k=size)) for size in range(150)
    ]
    periodic_texts = [
        f"{generate_prose(seed, seed % 5)} {f'{generate_prose(seed + 1, seed)} ' * (2 + seed % 3)}"
        for seed in range(1, 70)
    ]
    nested = ("x y " * 7 + "z ") * 4
    texts = [
        *repetitive_texts(),
        *small_vocab_texts,
        *periodic_texts,
        nested,
        nested,
        " ".join(map(str, fibonacci_word(400))),
    ]

    actual = index_by_key(
        find_periodic_runs(documents(spark, texts), min_words, min_repeats), "doc_id"
    )

    for key, words in enumerate(map(words_of, texts)):
        expected = expected_periodic_runs(words, min_words, min_repeats)
        assert (actual[key]["n_words"], as_triples(actual[key])) == (
            len(words),
            expected,
        )
        assert words_of(actual[key]["collapsed"]) == drop_repeated_words(
            words, expected
        )


def test_multi_megabyte_texts_are_searched_in_full(spark):
    period = " ".join(f"w{i}" for i in range(200_000))

    actual = index_by_key(
        find_periodic_runs(
            documents(spark, ["again " * 400_000, f"a {period} {period} w0 b"])
        ),
        "doc_id",
    )

    assert (as_triples(actual[0]), actual[0]["collapsed"]) == (
        [(0, 400_000, 1)],
        "again ",
    )
    assert (
        as_triples(actual[1]) == [(1, 400_001, 200_000)]
        and actual[1]["collapsed"] == f"a {period} b"
    )


def test_whitespace_is_preserved_and_summary_reports_first_longest_run(spark):
    text = "\tIntro:\n" + "é ü " * 6 + "\n\nthen  " + "no " * 12 + "end\r\n"
    runs_df = find_periodic_runs(documents(spark, [text, None]))

    assert index_by_key(runs_df, "doc_id", "collapsed") == {
        0: "\tIntro:\né ü \n\nthen  no end\r\n",
        1: "",
    }
    assert [
        tuple(row) for row in summarize_periodic_runs(runs_df).sort("doc_id").collect()
    ] == [
        (
            0,
            2,
            1,
            12,
            2,
            6000,
            sha256("1,12,2\n14,12,1\n"),
            sha256("Intro: é ü then no end"),
        ),
        (1, 0, None, None, None, None, sha256(""), sha256("")),
    ]


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = documents(
        spark, ["go " * 20] * 3, ids=[1, 1, None], clashing=True
    ).selectExpr("*", "'old' AS runs")

    runs_df = find_periodic_runs(docs, keep=docs.columns)

    assert sorted(runs_df.columns) == sorted(
        [*docs.columns, "collapsed"]
    ) and "Exchange" not in get_query_plan(runs_df)
    assert [(row.n_words, row.collapsed, row["a.b"]) for row in runs_df.collect()] == [
        (20, "go ", "a.b")
    ] * 3
    assert find_periodic_runs(documents(spark, [])).isEmpty()
    assert index_by_key(
        find_periodic_runs(documents(spark, [None, ""])), "doc_id", "runs"
    ) == {0: [], 1: []}
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(docs, min_repeats=1)
