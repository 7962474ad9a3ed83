"""Shared NumPy helpers for ragged arrays, runs of equal values and sliding windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = counts_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def alone(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking single-row runs, given a mask of run starts."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return is_singleton


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``; an oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_reduce(
    combine: Callable, values: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` by doubling. Each value already covers ``current_width`` positions."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 32
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` positions."""
    return mix64(
        sliding_reduce(
            lambda left, right: mix64(left) + right, hashes, width, current_width
        )
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each row's spans and merge overlapping or adjacent ones. Ends are exclusive and must be below 2**31."""
    row_offsets = rows.astype(np.int64) << 32
    order = np.argsort(row_offsets + starts)
    row_offsets = row_offsets[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(row_offsets + ends[order])
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (row_offsets + starts)[1:] > max_ends[:-1]
    return (
        row_offsets[is_span_start] >> 32,
        starts[is_span_start],
        (max_ends - row_offsets)[np.roll(is_span_start, -1)],
    )


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_span_lists(
    row_count: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build one list of (start, end) structs per row. The spans must already be sorted by row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_list_array(np.bincount(rows, minlength=row_count), spans)
