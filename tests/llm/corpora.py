"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 😀 漢字",
    "a\0b \0",
    "x" * 700,
    "la " * 400,
]
# Column names that collide with the operators' output or internal columns.
CONFLICTING_COLUMN_NAMES = "row others score strength kept ids spans secrets n_words matches row_hash shard _0 kept_0 a.b".split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ren", "io", "mul", "é", "sha", "or", "qui", "de", "n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def repetitive_texts() -> list[str | None]:
    """Build exact and near duplicates, a shared passage, in-document repeats, and two copies of each edge case."""
    base = generate_prose(1, 300)
    passage = generate_prose(2, 60)
    with_passage = [
        f"{generate_prose(100 + seed, seed % 9)} {passage} {generate_prose(200 + seed, seed % 7)}"
        for seed in range(25)
    ]
    near_duplicates = [edited(base, seed, 1 + seed) for seed in range(6)]
    self_repeating = (
        f"{generate_prose(3, 50)} {generate_prose(4, 20)}\n{generate_prose(3, 50)}"
    )
    periodic = [
        f"{generate_prose(300 + repeats, 40)} {f'w{repeats} ' * repeats}{generate_prose(400 + repeats, 40)}"
        for repeats in range(24, 40)
    ]
    respaced = base.replace(" ", "\t ")
    return [
        *EDGE_CASE_TEXTS,
        base,
        *near_duplicates,
        *with_passage,
        base,
        respaced,
        self_repeating,
        *periodic,
        generate_prose(5, 200),
        *EDGE_CASE_TEXTS,
    ]


def documents(spark, texts, ids=None, clashing=False):
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def stored(folder, table: str, key: str, value: str) -> dict:
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(sorted(zip(columns[key], columns[value])))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(flags: list[bool]) -> list[dict]:
    mask = "".join("x" if flag else "." for flag in flags)
    return [{"start": run.start(), "end": run.end()} for run in re.finditer("x+", mask)]


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").translate(LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def without_repeated_bytes(texts, length: int) -> list[tuple[list[dict], bytes]]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        drop_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                drop_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        results.append(
            (
                runs(drop_mask),
                bytes(byte for byte, flag in zip(data, drop_mask) if not flag),
            )
        )
    return results


def without_recurring_words(texts, length: int) -> list[tuple[list[dict], str]]:
    def get_ngrams(words):
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(words_of(text)))
    results = []
    for words in map(words_of, texts):
        drop_mask = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                drop_mask[start : start + length] = [True] * length
        results.append(
            (
                runs(drop_mask),
                " ".join(word for word, flag in zip(words, drop_mask) if not flag),
            )
        )
    return results


def expected_similarity_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    neighbours = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                neighbours[left_id].append(right_id)
                neighbours[right_id].append(left_id)
    groups = {}
    for component_id in sorted(shingle_sets):
        frontier = [component_id]
        while frontier:
            if (key := frontier.pop()) not in groups:
                groups[key] = component_id
                frontier += neighbours[key]
    return groups


def expected_periodic_runs(
    words: list[str], min_words: int = 12, min_repeats: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, sorted by start and then period."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        for span in runs([left == right for left, right in zip(words, words[period:])]):
            length = span["end"] - span["start"] + period
            if length >= max(min_words, min_repeats * period):
                min_periods.setdefault((span["start"], length), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def drop_repeated_words(
    words: list[str], periodic_runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        index
        for start, length, period in periodic_runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped]
