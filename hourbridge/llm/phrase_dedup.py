"""Remove every occurrence of recurring passages from a corpus, using sharded Aho-Corasick automata.

Documents are hash-partitioned into shards. Each recurring passage is extracted once and sent to the shards
in which it was counted. Each shard compiles its passages into an automaton and streams all its
documents through it. Automaton size is therefore bounded by the shard, regardless of how many passages the
corpus has, and no document is scanned for passages that it cannot contain.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, lit, pmod

from hourbridge.llm.arrays import (
    build_list_array,
    merge_spans,
    parent_indices,
    build_span_lists,
    spread,
    window_hashes,
)
from hourbridge.llm.corpus import (
    ROW_KEY,
    SPANS_TYPE,
    build_arrow_batch,
    ddl_to_arrow_schema,
    compute_group_count,
    group_evenly,
    select_keyed_texts,
    iter_text_blocks,
    count_text_bytes,
)
from hourbridge.llm.repeated_rows import SkewedDuplicates
from hourbridge.llm.segments import (
    ORIGINAL,
    CANDIDATE,
    AnchoredWindows,
    sort_and_dedupe_candidates,
    shared_segments,
)
from hourbridge.llm.texts import TextBatch, WordSpans

SHARD_BYTES = 4 * 2**20
GROUP_BYTES = 4 * 2**20
# An automaton uses about 80 bytes per word, so a shard whose passages exceed this size builds several sequentially.
AUTOMATON_BYTES = 4 * 2**20
MATCH_BATCH_SIZE = 2**16


def remove_recurring_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word in a window of ``min_words`` words that also occurs at another position in the corpus.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the original input, may
    overlap and never cross documents; the first occurrence is removed too. Returns one row per input row: doc_id,
    n_words, n_removed, ``removed`` (the maximal removed spans, in words) and ``kept`` (the remaining words,
    joined by spaces).

    Null texts have no words. Rows with a null or duplicate id are processed normally, but exact duplicate
    rows count as one document, and every copy gets the same result. Other columns are ignored.
    Texts are never truncated, and empty input gives empty output.
    """
    rows = select_keyed_texts(docs)
    skewed_duplicates = SkewedDuplicates.of(rows, length("text"))
    corpus = skewed_duplicates.fold(rows)
    size = skewed_duplicates.folded_bytes
    num_shards = compute_group_count(docs.sparkSession, size, SHARD_BYTES)
    columns = f"doc_id bigint, row_hash bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary"
    schema = ddl_to_arrow_schema(columns)

    def clean_shard(documents: pa.Table, passages: pa.Table) -> pa.Table:
        words = TextBatch.of(documents["text"]).words()
        spans = locate(words, pc.unique(passages["text"]), min_words)
        return pa.table(
            build_arrow_batch(
                [
                    documents["doc_id"],
                    documents["row_hash"],
                    *_remove_word_spans(words, *spans),
                ],
                schema,
            )
        )

    documents = corpus.select(
        "doc_id", "row_hash", "text", pmod("row_hash", lit(num_shards)).alias("shard")
    )
    passages = _passages_by_shard(corpus, size, min_words, num_shards)
    cogrouped = group_evenly(documents, "shard", num_shards).cogroup(
        group_evenly(passages, "shard", num_shards)
    )
    cleaned = skewed_duplicates.unfold(cogrouped.applyInArrow(clean_shard, columns))
    return cleaned.drop("row_hash").withColumn("kept", col("kept").cast("string"))


def _passages_by_shard(
    corpus: DataFrame, size: int, min_words: int, num_shards: int
) -> DataFrame:
    """Return the ``shard`` and ``text`` of passages that cover exactly the recurring windows of ``min_words`` words."""
    segments = shared_segments(
        corpus,
        size,
        AnchoredWindows.of(min_words, words=True),
        [ORIGINAL, CANDIDATE],
        num_shards,
    )
    schema = ddl_to_arrow_schema("shard int, text binary")

    def verify_candidates(group: pa.Table) -> pa.Table:
        group = sort_and_dedupe_candidates(group)
        rows, passages = find_recurring_passages(
            TextBatch.of(group["text"]).words(), min_words
        )
        return pa.table(
            build_arrow_batch(
                [group["row_hash"].to_numpy()[rows] % num_shards, passages.to_arrow()],
                schema,
            )
        )

    candidates = segments.filter(col("role") == CANDIDATE)
    num_groups = compute_group_count(
        corpus.sparkSession, count_text_bytes(candidates), GROUP_BYTES
    )
    candidates = candidates.select(
        "anchor",
        *ROW_KEY,
        "start",
        "text",
        pmod("anchor", lit(num_groups)).alias("part"),
    )
    partial_matches = group_evenly(candidates, "part", num_groups).applyInArrow(
        verify_candidates, "shard int, text binary"
    )
    full_matches = segments.filter(col("role") == ORIGINAL).select(
        explode("shards").alias("shard"), "text"
    )
    return full_matches.unionByName(partial_matches)


def find_recurring_passages(
    words: WordSpans, min_words: int
) -> tuple[np.ndarray, TextBatch]:
    """Return the row index and text of each maximal span of consecutive windows that recur within these texts."""
    hashes = words.hashes()
    window_counts = words.counts - min_words + 1
    rows = parent_indices(window_counts)
    window_starts = spread(words.offsets[:-1], window_counts)
    keys = window_hashes(hashes, min_words)[window_starts]
    order = np.argsort(keys)
    hash_matches = np.flatnonzero(np.diff(keys[order]) == 0)
    windows = sliding_window_view(hashes, min_words)
    is_duplicate = np.zeros(len(window_starts), bool)
    for batch in np.array_split(
        hash_matches, len(hash_matches) // MATCH_BATCH_SIZE + 1
    ):
        pairs = order[[batch, batch + 1]]
        is_duplicate[
            pairs[
                :,
                (
                    windows[window_starts[pairs[0]]] == windows[window_starts[pairs[1]]]
                ).all(axis=1),
            ]
        ] = True
    rows, starts, ends = merge_spans(
        rows[is_duplicate], window_starts[is_duplicate], window_starts[is_duplicate] + 1
    )
    return rows, words.passages(starts, ends - starts + min_words - 1)


class _AutomatonAlphabet:
    """Encodes each word as one of only 32 letters, because automaton nodes search their edges linearly.

    Different words can map to the same letter, so every match must be verified with `checksums`.
    """

    def __init__(self, words: WordSpans, min_words: int) -> None:
        hashes = words.hashes()
        self.letters = (
            ((hashes >> 59).astype(np.uint8) + ord("A")).tobytes().decode("ascii")
        )
        self._min_words = min_words
        self._running = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(window_hashes(hashes, min_words)))
        )

    def checksums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the sum of the window hashes in each span."""
        return self._running[ends - self._min_words + 1] - self._running[starts]


def locate(
    words: WordSpans, passages: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and start and end word offsets of each maximal span covered by passage matches."""
    encoded_docs = _AutomatonAlphabet(words, min_words)
    span_batches = [np.empty((3, 0), np.int64)]
    for block in iter_text_blocks(
        [pa.record_batch({"text": passages})], AUTOMATON_BYTES
    ):
        phrases = TextBatch.of(block["text"]).words()
        encoded_phrases = _AutomatonAlphabet(phrases, min_words)
        lengths = phrases.counts
        checksums = encoded_phrases.checksums(phrases.offsets[:-1], phrases.offsets[1:])
        automaton = _build_automaton(encoded_phrases.letters, phrases.offsets.tolist())
        matches = (
            (last + 1, phrase_id)
            for last, phrase_ids in automaton.iter(encoded_docs.letters)
            for phrase_id in phrase_ids
        )
        while batch := list(islice(matches, MATCH_BATCH_SIZE)):
            ends, phrase_ids = np.array(batch).T
            starts = ends - lengths[phrase_ids]
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            is_valid = (ends <= words.offsets[rows + 1]) & (
                encoded_docs.checksums(starts, ends) == checksums[phrase_ids]
            )
            span_batches.append(
                np.array(merge_spans(rows[is_valid], starts[is_valid], ends[is_valid]))
            )
        automaton.clear()
    rows, starts, ends = merge_spans(*np.hstack(span_batches))
    return rows, starts - words.offsets[rows], ends - words.offsets[rows]


def _build_automaton(letters: str, offsets: list[int]) -> ahocorasick.Automaton:
    ids_by_pattern = defaultdict(list)
    for phrase_id, (start, end) in enumerate(zip(offsets, offsets[1:])):
        ids_by_pattern[letters[start:end]].append(phrase_id)
    automaton = ahocorasick.Automaton()
    for pattern, phrase_ids in ids_by_pattern.items():
        automaton.add_word(pattern, phrase_ids)
    automaton.make_automaton()
    return automaton


def _remove_word_spans(
    words: WordSpans, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    counts = words.counts
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[spread(words.offsets[rows] + starts, ends - starts)] = False
    removed_counts = np.bincount(rows, ends - starts, len(counts)).astype(np.int64)
    remaining_words = build_list_array(
        counts - removed_counts, words.to_arrow().filter(keep_mask)
    )
    cleaned_texts = pc.binary_join(remaining_words, pa.scalar(b" ", pa.large_binary()))
    return [
        counts,
        removed_counts,
        build_span_lists(len(counts), rows, starts, ends),
        cleaned_texts,
    ]
