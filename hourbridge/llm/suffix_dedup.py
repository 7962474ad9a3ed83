"""Exact substring deduplication using merged Burrows-Wheeler transforms, keeping the first occurrence.

`shared_segments` splits the corpus so that identical substrings are grouped together. Grouped segments
are distributed round-robin across shards, and each shard is transformed separately. Merging the
transforms gives the longest common prefix (LCP) of adjacent suffixes, and a run of large LCP values
covers all occurrences of one substring.

A segment can occur any number of times, so only its first two occurrences enter the merge: one to keep
and one to remove. Further copies are collapsed beforehand and removed in full, like the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, lit, pmod, struct

from hourbridge.llm import bwt
from hourbridge.llm.arrays import (
    alone,
    changes,
    merge_spans,
    counts_to_offsets,
    parent_indices,
    slices_by_size,
    build_span_lists,
    spread,
)
from hourbridge.llm.corpus import (
    ROW_KEY,
    SPANS_TYPE,
    build_arrow_batch,
    ddl_to_arrow_schema,
    compute_group_count,
    group_evenly,
    select_keyed_texts,
    map_texts,
)
from hourbridge.llm.repeated_rows import SkewedDuplicates
from hourbridge.llm.segments import (
    COPY,
    CANDIDATE,
    AnchoredWindows,
    sort_and_dedupe_candidates,
    shared_segments,
)
from hourbridge.llm.suffix_arrays import add_terminators
from hourbridge.llm.texts import TextBatch

GROUP_BYTES = 4 * 2**20
# Approximate bytes per merge, sized to keep each pass in the CPU cache. An anchor is never split across merges.
MERGE_BYTES = 2**17
SHARDS_PER_MERGE = 4


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings are
    compared on the UTF-8 input, may overlap and never span documents. Returns one row per input row: doc_id,
    n_bytes, ``removed`` (the maximal removed spans) and ``kept`` (the remaining bytes). ``kept`` is binary
    because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the text.
    Exact duplicate rows count as one document and all get the same result. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    keyed_docs = select_keyed_texts(docs)
    role = col("role")
    windows = AnchoredWindows.of(min_bytes, words=False, witnesses=2)
    duplicates = SkewedDuplicates.of(keyed_docs, length("text"))
    corpus = duplicates.fold(keyed_docs)
    segments = shared_segments(
        corpus, duplicates.folded_bytes, windows, [COPY, CANDIDATE]
    )
    repeats = _find_candidate_repeats(segments.filter(role == CANDIDATE), min_bytes)
    repeats = repeats.unionByName(
        segments.filter(role == COPY).select(*repeats.columns)
    )
    repeats_by_doc = repeats.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "length")).alias("repeats")
    )
    columns = f"n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    keep_cols = ["doc_id", "row_hash"]
    cleaned = map_texts(
        corpus.join(repeats_by_doc, ROW_KEY, "left"),
        _remove_repeated_spans,
        columns,
        keep_cols,
        arguments=["repeats"],
    )
    return duplicates.unfold(cleaned).drop("row_hash")


def _find_candidate_repeats(candidates: DataFrame, min_bytes: int) -> DataFrame:
    columns = "row_rank bigint, row_hash bigint, start int, length int"
    schema = ddl_to_arrow_schema(columns)

    def find_group_repeats(group: pa.Table) -> pa.Table:
        group = sort_and_dedupe_candidates(group)
        anchor_starts = np.append(
            np.flatnonzero(changes(group["anchor"].to_numpy())), len(group)
        )
        batches = []
        for anchor_slice in slices_by_size(
            np.add.reduceat(group["length"].to_numpy(), anchor_starts[:-1]), MERGE_BYTES
        ):
            segments = group[
                anchor_starts[anchor_slice.start] : anchor_starts[anchor_slice.stop]
            ]
            rows, starts, ends = find_repeated_spans(
                TextBatch.of(segments["text"]), min_bytes
            )
            rank, row_hash, segment_starts = (
                segments[name].to_numpy()[rows] for name in (*ROW_KEY, "start")
            )
            batches.append(
                build_arrow_batch(
                    [rank, row_hash, segment_starts + starts, ends - starts], schema
                )
            )
        return pa.Table.from_batches(batches, schema).combine_chunks()

    n_groups = compute_group_count(
        candidates.sparkSession,
        candidates.agg(F.sum("length")).first()[0] or 0,
        GROUP_BYTES,
    )
    bucketed = candidates.select(
        "anchor", *schema.names, "text", pmod("anchor", lit(n_groups)).alias("part")
    )
    return group_evenly(bucketed, "part", n_groups).applyInArrow(
        find_group_repeats, columns
    )


def find_repeated_spans(
    texts: TextBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal span of substrings that also start earlier in the batch."""
    symbols, offsets = add_terminators(texts.data, texts.lengths)
    transforms, suffixes = [], []
    # Similar texts are adjacent, so round-robin sharding leaves few ties for each shard's suffix sort.
    for shard in range(min(SHARDS_PER_MERGE, len(texts))):
        positions = spread(
            offsets[:-1][shard::SHARDS_PER_MERGE],
            texts.lengths[shard::SHARDS_PER_MERGE] + 1,
        )
        last_column, order = bwt.transform(symbols[positions])
        transforms.append(last_column)
        suffixes.append(positions[order])
    merged_order, lcp = bwt.merge(transforms, min_bytes)

    is_run_start = lcp < min_bytes
    is_repeated = ~alone(is_run_start)
    positions = np.concatenate(suffixes)[merged_order[is_repeated]]
    is_run_start = is_run_start[is_repeated]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_run_start))
    repeat_positions = positions[
        positions != first_positions[np.cumsum(is_run_start) - 1]
    ]
    rows = np.searchsorted(offsets, repeat_positions, "right") - 1
    return merge_spans(
        rows,
        repeat_positions - offsets[rows],
        repeat_positions - offsets[rows] + min_bytes,
    )


def _remove_repeated_spans(texts: TextBatch, repeats: pa.ListArray) -> list:
    starts, lengths = (field.to_numpy() for field in repeats.flatten().flatten())
    rows, starts, ends = merge_spans(
        parent_indices(repeats.value_lengths().fill_null(0).to_numpy()),
        starts,
        starts + lengths,
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[spread(texts.offsets[rows] + starts, ends - starts)] = False
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    cleaned_texts = TextBatch(
        texts.data[keep_mask], counts_to_offsets(texts.lengths - removed_counts)
    )
    return [
        texts.lengths,
        build_span_lists(len(texts), rows, starts, ends),
        cleaned_texts.to_arrow(),
    ]
