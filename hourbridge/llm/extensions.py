"""Constant-time longest common extension (LCE) queries using the sorted suffixes of a difference cover sample.

Based on Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking" (CPM 2003). Only
suffixes whose position modulo `MODULUS` is in `DIFFERENCE_COVER` are sorted. For any two positions, some shift
smaller than `MODULUS` puts both on sampled positions. Symbols up to that shift are compared directly, and the
rest is a range minimum query on the samples' longest common prefix (LCP) array, using a sparse table.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hourbridge.llm.arrays import changes

# A perfect difference set: every residue modulo 31 is the difference of two of its elements.
MODULUS = 31
DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, DIFFERENCE_COVER
)
# Smallest shift that puts both positions in the sample, indexed by their residues.
STEPS_TO_SAMPLES = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)


class LCEIndex:
    """Index for longest common extension queries over a sequence of non-negative symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with unique sentinels so that comparisons need no bounds checks.
        self._symbols = np.concatenate(
            (symbols, -1 - np.arange(3 * MODULUS)), dtype=np.int32
        )
        sample_positions = np.add.outer(
            np.arange(0, len(symbols) + MODULUS, MODULUS), DIFFERENCE_COVER
        ).ravel()
        prefixes = sliding_window_view(self._symbols, MODULUS)[sample_positions]
        order, ranks_by_level = _sort_samples(prefixes)
        self._ranks = ranks_by_level[-1]
        self._minima = _build_sparse_table(
            _common_prefix_lengths(order[:-1], order[1:], prefixes, ranks_by_level)
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of the suffixes at each pair of positions, which must differ."""
        steps = STEPS_TO_SAMPLES[left % MODULUS, right % MODULUS]
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(steps)
        for offset in range(MODULUS):
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            lengths[active] += 1
            active = active[steps[active] > offset + 1]
        at_sample = np.flatnonzero(lengths == steps)
        lengths[at_sample] += self._between_samples(
            left[at_sample] + steps[at_sample], right[at_sample] + steps[at_sample]
        )
        return lengths

    def _between_samples(self, *positions: np.ndarray) -> np.ndarray:
        ranks = [
            self._ranks[
                pos // MODULUS * len(DIFFERENCE_COVER)
                + np.searchsorted(DIFFERENCE_COVER, pos % MODULUS)
            ]
            for pos in positions
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _sort_samples(prefixes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the samples in suffix order and, for each level k, their ranks by the first ``MODULUS * 2**k`` symbols.

    A sampled position plus a multiple of `MODULUS` is also sampled, so prefix doubling stays within the sample.
    """
    keys = prefixes.view(f"S{prefixes.strides[0]}").ravel()
    ranks_by_level = []
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.cumsum(changes(keys[order])) - 1
        offset = len(DIFFERENCE_COVER) << len(ranks_by_level)
        ranks_by_level.append(ranks)
        if ranks[order[-1]] == len(order) - 1:
            return order, ranks_by_level
        keys = ranks.astype(np.int64) << 32
        keys[:-offset] |= ranks[offset:]


def _common_prefix_lengths(
    left: np.ndarray,
    right: np.ndarray,
    prefixes: np.ndarray,
    ranks_by_level: list[np.ndarray],
) -> np.ndarray:
    matched_blocks = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        matched_blocks += (
            ranks[left + matched_blocks * len(DIFFERENCE_COVER)]
            == ranks[right + matched_blocks * len(DIFFERENCE_COVER)]
        ) * (1 << level)
    return matched_blocks * MODULUS + (
        prefixes[left + matched_blocks * len(DIFFERENCE_COVER)]
        != prefixes[right + matched_blocks * len(DIFFERENCE_COVER)]
    ).argmax(axis=1)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table whose row k holds the minimum of the ``2**k`` values starting at each index, where in bounds."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
