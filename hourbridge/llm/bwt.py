"""Merge Burrows-Wheeler transforms (BWTs) by iteratively refining their interleave.

Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with longest common
prefixes (LCPs) from Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). As in
Beller et al., "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013),
each pass processes only the blocks affected by the previous pass's splits. The merge reads only the
BWTs, never compares suffixes directly, and preserves the row order within each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hourbridge.llm.arrays import changes, counts_to_offsets, spread
from hourbridge.llm.suffix_arrays import build_suffix_array

# Up to this prefix length, nearly every block splits on each pass, so a full pass over all rows is cheaper.
PARTITION_SYMBOLS = 12


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT (the symbol preceding each sorted suffix) and its suffix array."""
    suffix_array = build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of the BWTs by the first ``depth`` symbols of their suffixes.

    Rows are numbered consecutively across all BWTs. Returns the row indices in merged order and the
    LCP array: the length of the prefix each row shares with the previous one, capped at ``depth``.

    Rows that share their first h symbols form a block. Each pass sorts a block's rows by the blocks of their
    suffixes with the first symbol removed. Adjacent rows separated by that pass have an LCP of exactly h.
    """
    interleave = _Interleave(bwts, depth)
    full_pass_depth = min(depth, PARTITION_SYMBOLS)
    for prefix_length in range(1, full_pass_depth):
        interleave.deal(prefix_length)
    interleave.follow_splits(range(full_pass_depth, depth))
    return interleave.rows, interleave.common


class _Interleave:
    """The current merged order (``rows``) and LCP array (``common``) of all shards, initially by first symbol."""

    def __init__(self, bwts: Sequence[np.ndarray], depth: int) -> None:
        offsets = counts_to_offsets([len(bwt) for bwt in bwts])
        self._last = np.concatenate(bwts)
        self._shorter = np.concatenate(
            [
                offset + np.argsort(bwt, kind="stable")
                for offset, bwt in zip(offsets, bwts)
            ]
        )
        self._longer = np.empty_like(self._shorter)
        self._longer[self._shorter] = np.arange(offsets[-1])

        first_symbols = self._last[self._shorter]
        self.rows = np.argsort(first_symbols, kind="stable")
        self.common = np.where(
            changes(first_symbols[self.rows]), np.int32(0), np.int32(depth)
        )
        self._terminators = np.count_nonzero(first_symbols == 0)
        self.common[: self._terminators] = 0

    def deal(self, prefix_length: int) -> None:
        """Run one full refinement pass: stable-sort all rows by their preceding symbol, then apply the LF mapping."""
        rows = self.rows[self._terminators :]
        lcp = self.common[self._terminators :]
        order = np.argsort(self._last.take(self.rows), kind="stable")[
            self._terminators :
        ]
        source_blocks = np.cumsum(self.common < prefix_length, dtype=np.int32).take(
            order
        )
        splits = np.flatnonzero(changes(source_blocks) & (lcp > prefix_length))
        rows[:], lcp[splits] = self._longer.take(self.rows.take(order)), prefix_length

    def follow_splits(self, passes: range) -> None:
        """Run the remaining passes only on blocks that left-extend a newly split row, since no others can split."""
        positions = np.arange(len(self.rows))
        is_block_start = self.common < passes.start
        starts = np.flatnonzero(is_block_start)
        block_by_row = np.empty_like(positions)
        block_sizes = np.empty_like(positions)
        sizes = block_sizes[starts] = np.diff(starts, append=len(positions))
        block_by_row[self.rows] = np.repeat(starts, sizes)
        split_rows = self.rows[
            np.repeat(self.common[starts] == passes.start - 1, sizes)
        ]

        for prefix_length in passes:
            blocks = np.sort(block_by_row.take(self._longer.take(split_rows)))
            blocks = blocks[changes(blocks) & (block_sizes.take(blocks) > 1)]
            if not len(blocks):
                return
            sizes = block_sizes.take(blocks)
            positions = spread(blocks, sizes)
            rows = self.rows.take(positions)
            sort_keys = np.repeat(blocks << 32, sizes) | block_by_row.take(
                self._shorter.take(rows)
            )
            order = np.argsort(sort_keys, kind="stable")
            rows = self.rows[positions] = rows.take(order)

            run_starts = np.flatnonzero(changes(sort_keys.take(order)))
            starts = positions.take(run_starts)
            sizes = block_sizes[starts] = np.diff(run_starts, append=len(rows))
            is_new_block = self.common.take(starts) > prefix_length
            self.common[starts[is_new_block]], block_by_row[rows] = (
                prefix_length,
                np.repeat(starts, sizes),
            )
            split_rows = rows[np.repeat(is_new_block, sizes)]
