"""Co-locate identical windows of a corpus without shuffling every window.

A window's anchor is its minimizer: the lowest hash among its substrings of a third of its length, so identical
windows have the same anchor. Consecutive windows that share an anchor form a segment. Only a small record per
segment is shuffled, keyed by anchor. A segment whose anchor occurs nowhere else cannot repeat and is dropped;
the others are assigned a role.

Group size per task is bounded. A skewed bucket is salted into slices, each of which is deduplicated locally.
Its remaining segments, like those of an anchor with too many candidates, get another pass with each
full window as its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, xxhash64
from xxhash import xxh3_64_intdigest

from hourbridge.llm.arrays import (
    alone,
    changes,
    build_list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
    sliding_reduce,
    spread,
    window_hashes,
)
from hourbridge.llm.corpus import (
    ROW_KEY,
    build_arrow_batch,
    ddl_to_arrow_schema,
    compute_group_count,
    group_evenly,
    repartition_if_small,
    materialize,
    iter_text_blocks,
)
from hourbridge.llm.texts import BYTE_MASKS, TextBatch

COPY = (
    "copy"  # An exact duplicate of a segment, represented by its earlier occurrences.
)
ORIGINAL = "original"  # The first occurrence of a segment that has duplicates.
CANDIDATE = "rival"  # A representative occurrence that may share windows with another one, or with itself.
OVERFLOW = "crowded"  # The first occurrence of a segment that needs another pass.

MAX_WINDOW = 2**15
MAX_CANDIDATES = 2048
BUCKET_RECORDS = 2**19
RECORDS_PER_BATCH = 2**19
# Bucket sizes are estimated from one in this many pieces. That only affects salting; every piece is processed.
SKEW_SAMPLE_INTERVAL = 64
# Anchors are computed for this many positions at a time, so the arrays fit in the CPU cache.
CHUNK_SIZE = 2**15
SHORT_WORD_BYTES = 5

# ``piece`` is the offset of the segmented text within its document, always 0 on the first pass.
# ``periodic`` flags that the anchor may occur more than once in the segment.
RECORD_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("row_rank", "<i8"),
        ("row_hash", "<i8"),
        ("piece", "<i4"),
        ("start", "<i4"),
        ("length", "<u2"),
        ("periodic", "<u2"),
        ("digest", "<u8"),
    ]
)
SEGMENT_SCHEMA = """
    role string, shards array<int>, anchor bigint, row_rank bigint, row_hash bigint, piece int, start int, length int"""


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows of ``length`` symbols (words or bytes), anchored by substrings of ``anchor`` symbols.

    The first ``witnesses`` occurrences of a segment are compared as its representatives; the rest are deduplicated.
    """

    length: int
    anchor: int
    of_words: bool
    witnesses: int

    @classmethod
    def of(cls, length: int, *, words: bool, witnesses: int = 1) -> AnchoredWindows:
        if not 1 <= length <= MAX_WINDOW:
            raise ValueError(f"a window has from 1 to {MAX_WINDOW} symbols")
        return cls(length, max(1, (length - 1) // 3 - 1), words, witnesses)

    @property
    def per_segment(self) -> int:
        return self.length - self.anchor + 1


def shared_segments(
    corpus: DataFrame,
    corpus_bytes: int,
    windows: AnchoredWindows,
    roles: list[str],
    n_shards: int = 1,
) -> DataFrame:
    """Return the segments with the given ``roles`` from a `select_keyed_texts` corpus of size ``corpus_bytes``.

    ``start`` and ``length`` are measured in symbols. Every role except `COPY` includes its ``text``. An `ORIGINAL`
    lists the ``shards`` (row_hash modulo ``n_shards``) that contain it or any of its duplicates.
    """
    pieces_df = corpus.select(*ROW_KEY, lit(0).alias("piece"), "text")
    est_records = (
        corpus_bytes
        / (SHORT_WORD_BYTES if windows.of_words else 1)
        * 2
        / (windows.per_segment + 1)
    )
    role, results = col("role"), []
    while True:
        segments_df = materialize(
            _classify_segments(
                repartition_if_small(pieces_df),
                est_records,
                windows,
                [*roles, OVERFLOW],
                n_shards,
            )
        )
        with_text_df = materialize(
            _attach_segment_texts(pieces_df, segments_df.filter(role != COPY), windows)
        )
        results += [
            with_text_df.filter(role != OVERFLOW),
            segments_df.filter(role == COPY).withColumn("text", lit(None)),
        ]
        overflow_df = with_text_df.filter(role == OVERFLOW)
        est_records = overflow_df.agg(
            F.sum(col("length") - windows.length + 1)
        ).first()[0]
        if not est_records:
            return reduce(DataFrame.unionByName, results)
        pieces_df = overflow_df.select(*ROW_KEY, col("start").alias("piece"), "text")
        windows = replace(windows, anchor=windows.length)


def _classify_segments(
    pieces_df: DataFrame,
    est_records: float,
    windows: AnchoredWindows,
    roles: list[str],
    n_shards: int,
) -> DataFrame:
    n_buckets = compute_group_count(pieces_df.sparkSession, est_records, BUCKET_RECORDS)
    skewed_buckets = (
        _find_skewed_buckets(pieces_df, windows, n_buckets)
        if est_records > 2 * BUCKET_RECORDS
        else {}
    )
    packed_ddl = "part int, sliced boolean, records binary"
    packed_schema = ddl_to_arrow_schema(packed_ddl)
    schema = ddl_to_arrow_schema(SEGMENT_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = np.ones(n_buckets, np.int64)
        slice_counts[list(skewed_buckets)] = list(skewed_buckets.values())
        part_offsets = counts_to_offsets(slice_counts)
        for records in _iter_segment_records(batches, windows):
            bucket = records["anchor"] % n_buckets
            salt = mix64((records["row_hash"] ^ records["start"]).view(np.uint64)).view(
                np.int64
            )
            part_ids = part_offsets[bucket] + salt % slice_counts[bucket]
            order = np.argsort(
                part_ids.astype(np.min_scalar_type(part_offsets[-1])), kind="stable"
            )
            starts = np.flatnonzero(changes(part_ids[order]))
            blobs = TextBatch(
                records.take(order).view(np.uint8),
                np.append(starts, len(order)) * RECORD_DTYPE.itemsize,
            )
            first_rows = order[starts]
            yield build_arrow_batch(
                [
                    part_ids[first_rows],
                    slice_counts[bucket[first_rows]] > 1,
                    blobs.to_arrow(),
                ],
                packed_schema,
            )

    def classify(partition: pa.Table) -> pa.Table:
        unpacked = TextBatch.of(partition["records"]).data.view(RECORD_DTYPE)
        by_role = _assign_roles(
            unpacked, partition["sliced"][0].as_py(), n_shards, windows.witnesses
        )
        batches = [
            build_arrow_batch(
                [
                    pa.repeat(role, len(records)),
                    shard_lists,
                    *(records[name] for name in schema.names[2:]),
                ],
                schema,
            )
            for role, records, shard_lists in by_role
            if role in roles
        ]
        return pa.Table.from_batches(batches, schema)

    n_parts = n_buckets + sum(skewed_buckets.values()) - len(skewed_buckets)
    return group_evenly(
        pieces_df.mapInArrow(pack, packed_ddl), "part", n_parts
    ).applyInArrow(classify, SEGMENT_SCHEMA)


def _find_skewed_buckets(
    pieces_df: DataFrame, windows: AnchoredWindows, n_buckets: int
) -> dict[int, int]:
    """Return the slice count for each bucket estimated to exceed three times `BUCKET_RECORDS`."""
    schema = ddl_to_arrow_schema("bucket bigint, records bigint")

    def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_segment_records(batches, windows):
            yield build_arrow_batch(
                np.unique(records["anchor"] % n_buckets, return_counts=True), schema
            )

    sample_df = pieces_df.filter(
        xxhash64("row_hash", "piece") % SKEW_SAMPLE_INTERVAL == 0
    )
    load_factor = (F.sum("records") * SKEW_SAMPLE_INTERVAL / BUCKET_RECORDS).alias(
        "fill"
    )
    load_df = (
        sample_df.mapInArrow(count_records, "bucket bigint, records bigint")
        .groupBy("bucket")
        .agg(load_factor)
    )
    return {
        bucket: ceil(load_factor)
        for bucket, load_factor in load_df.filter("fill > 3").collect()
    }


def _iter_segment_records(
    batches: Iterator[pa.RecordBatch], windows: AnchoredWindows
) -> Iterator[np.ndarray]:
    """Yield a task's segment records in arrays of about `RECORDS_PER_BATCH`."""
    buffer, count = [], 0
    for block in iter_text_blocks(batches):
        buffer.append(_segment_block(block, windows))
        count += len(buffer[-1])
        if count >= RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _segment_block(block: pa.RecordBatch, windows: AnchoredWindows) -> np.ndarray:
    """Split a block into segments. Each text is segmented independently, so task retries give the same result."""
    texts = TextBatch.of(block["text"])
    if windows.of_words:
        words = texts.words()
        symbols, offsets = words.hashes(), words.offsets
    else:
        symbols, offsets = texts.data, texts.offsets
    if len(symbols) < windows.length:
        return np.empty(0, RECORD_DTYPE)

    run_starts, anchors, periodic = _find_anchor_runs(
        symbols if windows.of_words else texts.loads, len(symbols), windows
    )
    past_last_window = np.maximum(offsets[1:] - windows.length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate((run_starts, offsets, past_last_window)))
    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    windows_per_run = np.diff(boundaries) * (boundaries[:-1] < past_last_window[rows])

    # Periodic text can keep the same anchor indefinitely, so split long runs into multiple segments.
    segments_per_run = -(-windows_per_run // windows.per_segment)
    run_ids = parent_indices(segments_per_run)
    starts = (
        boundaries[run_ids]
        + spread(np.zeros_like(segments_per_run), segments_per_run)
        * windows.per_segment
    )
    ends = (
        np.minimum(starts + windows.per_segment, boundaries[run_ids + 1])
        + windows.length
        - 1
    )

    records = np.empty(len(starts), RECORD_DTYPE)
    rows = rows[run_ids]
    for name in (*ROW_KEY, "piece"):
        records[name] = block[name].to_numpy()[rows]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    records["anchor"], records["periodic"] = (
        mix64(anchors[run_ids]).view(np.int64),
        periodic[run_ids],
    )
    records["start"], records["length"] = (
        starts - offsets[rows] + records["piece"],
        ends - starts,
    )
    raw = symbols.tobytes()
    spans = zip(
        (starts * symbols.itemsize).tolist(), (ends * symbols.itemsize).tolist()
    )
    records["digest"] = np.array(
        [xxh3_64_intdigest(raw[start:end]) for start, end in spans], np.uint64
    )
    return records


def _find_anchor_runs(
    values: np.ndarray, size: int, windows: AnchoredWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows sharing an anchor, return its start, the anchor and whether it may recur in the run.

    ``values`` are word hashes or 8-byte loads.
    """
    value_width = 1 if windows.of_words else min(8, windows.anchor)
    mask = BYTE_MASKS[8 if windows.of_words else value_width]
    starts, anchors = [], []
    for offset in range(0, size - windows.length + 1, CHUNK_SIZE):
        chunk = (
            values[
                offset : min(offset + CHUNK_SIZE + windows.length, size + 1)
                - value_width
            ]
            & mask
        )
        hashes = window_hashes(chunk, windows.anchor, value_width)
        min_hashes = sliding_reduce(np.minimum, hashes, windows.per_segment)
        anchor_starts = np.flatnonzero(
            changes(min_hashes) | (min_hashes == hashes[windows.per_segment - 1 :])
        )
        starts.append(offset + anchor_starts)
        anchors.append(min_hashes[anchor_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    is_run_start = changes(anchors)
    return (
        starts[is_run_start],
        anchors[is_run_start],
        ~alone(is_run_start)[is_run_start],
    )


def _assign_roles(
    records: np.ndarray, is_salted: bool, n_shards: int, witnesses: int
) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Classify the records of one bucket or slice, yielding (role, records, shard lists) for each role."""
    if not is_salted:
        order = np.argsort(records["anchor"])
        records = records.take(
            order[
                ~alone(changes(records["anchor"][order]))
                | (records["periodic"] > 0)[order]
            ]
        )
    dedup_keys = ["anchor", "digest", *ROW_KEY, "start"]
    records = records.take(np.lexsort([records[name] for name in reversed(dedup_keys)]))
    records = records[changes(*(records[name] for name in dedup_keys))]

    is_first = changes(records["anchor"], records["digest"])
    has_copies = ~alone(is_first)
    shard_keys = np.sort(
        (np.cumsum(is_first[has_copies]) - 1) * n_shards
        + records["row_hash"][has_copies] % n_shards
    )
    original_ids, shard_ids = np.divmod(shard_keys[changes(shard_keys)], n_shards)
    yield ORIGINAL, records[is_first & has_copies], build_list_array(
        np.bincount(original_ids), shard_ids
    )

    indices = np.arange(len(records))
    is_representative = indices - np.maximum.accumulate(indices * is_first) < witnesses
    anchor_ids = np.cumsum(changes(records["anchor"]))
    candidate_counts = np.bincount(anchor_ids[is_representative])[anchor_ids]
    is_overflow = (candidate_counts > MAX_CANDIDATES) | is_salted
    is_candidate = (
        is_representative
        & ~is_overflow
        & ((candidate_counts > 1) | (records["periodic"] > 0))
    )
    for role, mask in {
        COPY: ~is_first & ~is_candidate,
        CANDIDATE: is_candidate,
        OVERFLOW: is_first & is_overflow,
    }.items():
        yield role, records[mask], pa.nulls(np.count_nonzero(mask))


def _attach_segment_texts(
    pieces_df: DataFrame, segments_df: DataFrame, windows: AnchoredWindows
) -> DataFrame:
    """Extract each segment's text from its source piece. A piece is shuffled once, regardless of its segment count."""
    schema_ddl = f"{SEGMENT_SCHEMA}, text binary"
    schema = ddl_to_arrow_schema(schema_ddl)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts, segments = TextBatch.of(block["text"]), block["wanted"].flatten()
            rows = parent_indices(block["wanted"].value_lengths().to_numpy())
            piece_offset, start, length = (
                segments.field(name).to_numpy() for name in ("piece", "start", "length")
            )
            if windows.of_words:
                words = texts.words()
                segment_texts = words.passages(
                    words.offsets[rows] + start - piece_offset, length
                )
            else:
                segment_texts = texts.take(
                    texts.offsets[rows] + start - piece_offset, length
                )
            yield build_arrow_batch(
                [*segments.flatten(), segment_texts.to_arrow()], schema
            )

    grouped_df = segments_df.groupBy(*ROW_KEY, "piece").agg(
        collect_list(struct(*segments_df.columns)).alias("wanted")
    )
    return pieces_df.join(grouped_df, [*ROW_KEY, "piece"]).mapInArrow(
        extract_texts, schema_ddl
    )


def sort_and_dedupe_candidates(candidates: pa.Table) -> pa.Table:
    """Sort by anchor and then corpus position, deduplicating segments that come from duplicate rows."""
    sort_keys = ["anchor", *ROW_KEY, "start"]
    candidates = candidates.sort_by([(name, "ascending") for name in sort_keys])
    return candidates.filter(
        changes(*(candidates[name].to_numpy() for name in sort_keys))
    )
