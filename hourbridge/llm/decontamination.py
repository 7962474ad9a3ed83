"""Detect benchmark contamination in training documents using a suffix array per corpus shard.

Each task builds a word-level suffix array for every shard it reads, then binary-searches it for every
suffix of every test item. The corpus is read once and never shuffled. A small benchmark is broadcast.
A large one is written to shared storage in size-bounded parts, which each task reads in turn with pyarrow.

Words are runs of digits, a-z and non-ASCII characters, after lowercasing A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    expr,
    sort_array,
    struct,
)

from hourbridge.llm.arrays import (
    changes,
    build_list_array,
    merge_spans,
    parent_indices,
    build_span_lists,
    spread,
)
from hourbridge.llm.corpus import (
    SPANS_TYPE,
    build_arrow_batch,
    ddl_to_arrow_schema,
    map_texts,
    named,
    broadcast_with_worker_cache,
    repartition_if_small,
    materialize,
    iter_text_blocks,
    encode_utf8,
)
from hourbridge.llm.suffix_arrays import (
    search_suffixes,
    build_suffix_array,
    add_terminators,
)
from hourbridge.llm.texts import TextBatch

SHARD_BYTES = 2 * 2**20
BENCHMARK_PART_BYTES = 8 * 2**20


class _EncodedWords:
    """Texts dictionary-encoded as one sequence of word ids, with a terminator after each text."""

    def __init__(self, texts: TextBatch) -> None:
        texts = texts.lowered()
        words = texts.words(
            (texts.data - ord("a") < 26)
            | (texts.data - ord("0") < 10)
            | (texts.data > 127)
        )
        encoded = words.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.counts = words.counts
        self.symbols, self.offsets = add_terminators(
            encoded.indices.to_numpy(), self.counts
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to the index of its text and its word offset within that text."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        return rows, positions - self.offsets[rows]


class _TestSet(_EncodedWords):
    def __init__(self, items: pa.Table) -> None:
        super().__init__(TextBatch.of(items["text"]))
        self.item_ids = items["item_id"].combine_chunks()

    def search_in(self, shard: _EncodedWords, order: np.ndarray) -> Iterator:
        """Return the `search_suffixes` steps for all test suffixes against the shard's suffix array, ``order``."""
        shard_word_ids = (
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(-2).to_numpy() + 1
        )
        return search_suffixes(
            shard.symbols, order, np.append(-1, shard_word_ids)[self.symbols]
        )


class _Benchmark(NamedTuple):
    """Task-side view of a benchmark: its parts, a sort depth above any item's word count, and the target shard size."""

    parts: Callable[[], Iterable[_TestSet]]
    depth: int
    shard_bytes: int

    @classmethod
    def of(cls, benchmark: DataFrame) -> _Benchmark:
        items = benchmark.select("item_id", encode_utf8("text").alias("text")).filter(
            "length(text) > 0"
        )
        total_bytes, max_item_bytes = items.selectExpr(
            "ifnull(sum(length(text)), 0)", "ifnull(max(length(text)), 0)"
        ).first()
        # Every shard is searched for the whole benchmark, so use fewer, larger shards for a larger benchmark.
        sizing = max_item_bytes // 2 + 2, max(
            SHARD_BYTES, min(total_bytes, BENCHMARK_PART_BYTES)
        )
        if total_bytes <= BENCHMARK_PART_BYTES:
            get_test_set = broadcast_with_worker_cache(
                benchmark.sparkSession, _TestSet, items.distinct().toArrow()
            )
            return cls(lambda: [get_test_set()], *sizing)
        files = materialize(
            items.distinct().repartition(
                ceil(total_bytes / BENCHMARK_PART_BYTES), *items.columns
            )
        ).inputFiles()
        return cls(lambda: (_TestSet(pq.read_table(uri)) for uri in files), *sizing)

    def sort(self, texts: TextBatch) -> tuple[_EncodedWords, np.ndarray]:
        """Encode the texts as a shard and return it with its suffix array."""
        shard = _EncodedWords(texts)
        return shard, build_suffix_array(shard.symbols, self.depth)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find document spans matching at least ``min_words`` consecutive words of a test item, or a whole shorter item.

    ``benchmark`` has item_id and text. Returns one row per input row, regardless of id, with the ``keep``
    columns, n_words, ``matches`` (spans in word offsets), n_hit (matched word count), longest_match (in words)
    and item_ids (distinct, ascending). These replace ``keep`` columns of the same name.

    A null text has no words and matches nothing. An item with a null id matches but is omitted from item_ids.
    Texts are never split; an oversized text gets its own shard. Empty input produces empty output.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    output_ddl = f"n_words bigint, matches {SPANS_TYPE}, n_hit bigint, longest_match bigint, item_ids array<{id_type}>"
    prepared_benchmark = _Benchmark.of(benchmark)
    match_fn = partial(
        _match_shard,
        prepared_benchmark,
        min_words,
        ddl_to_arrow_schema(f"item_id {id_type}").types[0],
    )
    matches = map_texts(
        repartition_if_small(docs),
        match_fn,
        output_ddl,
        keep,
        block_bytes=prepared_benchmark.shard_bytes,
    )
    return matches.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Return the rows with no `find_contamination` match, preserving all columns."""
    other_columns = [name for name in docs.columns if name != "text"]
    packed_docs = docs.select("text", struct(*map(named, other_columns)).alias("row"))
    clean_docs = find_contamination(
        packed_docs, benchmark, min_words, packed_docs.columns
    ).filter("longest_match = 0")
    return clean_docs.select("text", "row.*").select(*map(named, docs.columns))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """For each suffix of each test item, find its longest prefix that occurs verbatim in the corpus.

    Returns item_id, item_start, n_words, and the match's first occurrence as doc_id and doc_start.
    Starts are zero-based word offsets. Matches shorter than ``min_words`` are not reported. A null text
    matches nothing, and a row with a null id is reported only if no other row contains the match.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    output_ddl = f"item_id {id_type}, item_start bigint, n_words bigint, doc_id bigint, doc_start bigint"
    schema = ddl_to_arrow_schema(output_ddl)
    prepared_benchmark = _Benchmark.of(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block.sort_by("doc_id")
            for block in iter_text_blocks(batches, prepared_benchmark.shard_bytes)
        ):
            shard, order = prepared_benchmark.sort(TextBatch.of(block["text"]))
            for part in prepared_benchmark.parts():
                yield build_arrow_batch(
                    _find_longest_in_shard(
                        block["doc_id"], shard, order, part, min_words
                    ),
                    schema,
                )

    matches = repartition_if_small(
        docs.select("doc_id", encode_utf8("text").alias("text"))
    ).mapInArrow(search_partition, output_ddl)
    best_match = expr(
        "min_by(struct(n_words, doc_id, doc_start), struct(-n_words, doc_id IS NULL, doc_id, doc_start))"
    )
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.*")
    )


def _match_shard(
    benchmark: _Benchmark, min_words: int, id_type: pa.DataType, texts: TextBatch
) -> list:
    """Return n_words, matched spans, matched word count, longest match and item ids for each document in a shard."""
    shard, order = benchmark.sort(texts)
    match_lengths = np.zeros(len(order), np.int32)
    num_docs = len(texts)
    hit_rows = [np.empty(0, np.int64)]
    hit_items = [pa.array([], id_type)]
    for part in benchmark.parts():
        rows, items = _find_matching_pairs(shard, order, part, min_words, match_lengths)
        hit_rows.append(rows)
        hit_items.append(part.item_ids.take(items).cast(id_type))
    hit_rows = np.concatenate(hit_rows)
    item_ids_by_row = pa.concat_arrays(hit_items).take(np.argsort(hit_rows))

    positions = np.flatnonzero(match_lengths)
    rows, starts = shard.locate(positions)
    longest_per_row = np.zeros(num_docs, np.int32)
    np.maximum.at(longest_per_row, rows, match_lengths[positions])
    rows, starts, ends = merge_spans(rows, starts, starts + match_lengths[positions])
    spans = build_span_lists(num_docs, rows, starts, ends)
    hit_word_counts = np.bincount(rows, ends - starts, num_docs)
    return [
        shard.counts,
        spans,
        hit_word_counts,
        longest_per_row,
        build_list_array(np.bincount(hit_rows, None, num_docs), item_ids_by_row),
    ]


def _find_matching_pairs(
    shard: _EncodedWords,
    order: np.ndarray,
    test_set: _TestSet,
    min_words: int,
    match_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching (document, item) pairs, updating ``match_lengths`` in place with the longest match per position."""
    item_by_suffix = parent_indices(test_set.counts + 1)
    num_docs = len(shard.counts)
    min_lengths = np.minimum(test_set.counts, min_words)[item_by_suffix]
    pairs = [np.empty(0, np.int64)]
    for length, suffixes, low, high in test_set.search_in(shard, order):
        long_enough = min_lengths[suffixes] <= length
        suffixes = suffixes[long_enough]
        low = low[long_enough]
        high = high[long_enough]
        # Suffixes with the same matched prefix share a range, so deduplicate to scan each range once.
        range_starts, first_indices, range_by_suffix = np.unique(
            low, return_index=True, return_inverse=True
        )
        range_sizes = high[first_indices] - range_starts
        positions = order[spread(range_starts, range_sizes)]
        match_lengths[positions] = np.maximum(match_lengths[positions], length)

        is_new_match = min_lengths[suffixes] == length
        if is_new_match.any():
            doc_ranges, rows = np.divmod(
                _dedupe_sorted(
                    parent_indices(range_sizes) * num_docs + shard.locate(positions)[0]
                ),
                num_docs,
            )
            items, item_ranges = np.divmod(
                _dedupe_sorted(
                    item_by_suffix[suffixes[is_new_match]] * len(range_starts)
                    + range_by_suffix[is_new_match]
                ),
                len(range_starts),
            )
            starts = np.searchsorted(doc_ranges, item_ranges)
            hit_counts = np.bincount(doc_ranges)[item_ranges]
            pairs.append(
                rows[spread(starts, hit_counts)] << 32 | np.repeat(items, hit_counts)
            )
    return np.divmod(_dedupe_sorted(np.concatenate(pairs)), 2**32)


def _find_longest_in_shard(
    doc_ids: pa.Array,
    shard: _EncodedWords,
    order: np.ndarray,
    test_set: _TestSet,
    min_words: int,
) -> list:
    lengths, lows, highs = np.zeros((3, len(test_set.symbols)), np.int64)
    for length, suffixes, low, high in test_set.search_in(shard, order):
        lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high
    suffixes = np.flatnonzero(lengths >= max(min_words, 1))
    rows, starts = shard.locate(
        np.array(
            [order[lows[suffix] : highs[suffix]].min() for suffix in suffixes], np.int64
        )
    )
    items, item_starts = test_set.locate(suffixes)
    return [
        test_set.item_ids.take(items),
        item_starts,
        lengths[suffixes],
        doc_ids.take(rows),
        starts,
    ]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[changes(values)]
