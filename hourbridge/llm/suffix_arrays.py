"""Suffix array construction and search for a single shard.

A shard is an array of strings of positive symbols, each terminated by a 0. Each terminator is treated as
a distinct symbol that sorts before later ones, so a common prefix never extends past the end of a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hourbridge.llm.arrays import alone, changes, counts_to_offsets


def add_terminators(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert concatenated strings of non-negative values to a shard, and return it with the string offsets."""
    symbols = values.astype(np.min_scalar_type(int(values.max(initial=0)) + 1)) + 1
    return np.insert(symbols, np.cumsum(lengths), 0), counts_to_offsets(lengths + 1)


def build_suffix_array(symbols: np.ndarray, depth: float = np.inf) -> np.ndarray:
    """Return the start positions of the suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    keys, sorted_depth = _pack_leading_symbols(symbols)
    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    while True:
        permutation = np.argsort(keys)
        tied = order[slots[permutation]]
        is_group_start = changes(keys[permutation])
        order[slots] = tied
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        unresolved = np.flatnonzero(~alone(is_group_start))
        if not len(unresolved) or sorted_depth >= depth:
            return order
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[tied] * size + ranks[tied + sorted_depth]
        sorted_depth = 2 * sorted_depth


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into an int64. Returns the keys and symbols per key."""
    terminators = np.flatnonzero(symbols == 0)
    remapped = symbols.astype(np.int64) + len(terminators)
    remapped[terminators] = np.arange(len(terminators))
    bits = int(remapped.max(initial=1)).bit_length()
    keys = remapped.copy()
    for offset in range(1, 63 // bits):
        keys <<= bits
        keys[:-offset] |= remapped[offset:]
    return keys, 63 // bits


def search_suffixes(
    symbols: np.ndarray, order: np.ndarray, pattern: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search all suffixes of ``pattern`` at once, extending the matches by one symbol per step.

    Yields the match length, the suffixes that still match, and the range of ``order`` that each one matches.
    Negative values in the pattern match nothing, and the pattern must end with one.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            mid = (low + high) // 2
            is_less = (low < high) & (
                symbols.take(order.take(mid, mode="clip") + length, mode="clip")
                < targets
            )
            low = np.where(is_less, mid + 1, low)
            high = np.where(is_less, high, mid)
        return low

    suffixes, length = np.flatnonzero(pattern > 0), 0
    low, high = np.zeros_like(suffixes), np.full_like(suffixes, len(order))
    while len(suffixes):
        # Deduplicate by prefix so that each distinct prefix is searched only once.
        prefix_keys = (low << 32) + pattern[suffixes + length]
        _, first_indices, inverse = np.unique(
            prefix_keys, return_index=True, return_inverse=True
        )
        targets = pattern[suffixes[first_indices] + length]
        low = lower_bound(targets, low[first_indices], high[first_indices])
        low, high = (
            low[inverse],
            lower_bound(targets + 1, low, high[first_indices])[inverse],
        )
        found = low < high
        suffixes, low, high, length = (
            suffixes[found],
            low[found],
            high[found],
            length + 1,
        )
        yield length, suffixes, low, high
