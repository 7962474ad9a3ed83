"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word select how many equal-width values are packed into the other 60.
One large id would widen every value in its word, so ids >= `ESCAPE` are encoded as that marker, with the
excess stored in a separate array. Words never cross blocks of `IDS_PER_BLOCK` ids and block offsets are
stored, so encoding is vectorized across blocks and any range of ids can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Number of values per word and their bit width, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
SELECTOR_SHIFT = 60

IDS_PER_BLOCK = 512
ESCAPE = 2**15 - 1
# First selector that does not overrun the block, indexed by the number of values remaining in it.
FIRST_SELECTOR_WITHIN = np.searchsorted(
    -VALUES_PER_WORD, -np.arange(IDS_PER_BLOCK + 1)
).astype(np.uint8)


class PackedBlocks(NamedTuple):
    """Encoded ids. Block b is ``words[word_offsets[b]:word_offsets[b + 1]]``; escapes are indexed the same way."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedBlocks:
    """Encode non-negative integers, greedily packing as many as fit into each word."""
    if len(ids) and ids.min() < 0:
        raise ValueError("ids must not be negative")
    values = np.minimum(ids, ESCAPE).astype(np.uint16)
    escaped = np.flatnonzero(ids >= ESCAPE)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    starts, selectors = _find_word_starts(values, block_offsets)

    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for selector, indices in _group_by_selector(selectors):
        group_starts = starts[indices]
        group_words = words[indices]
        for slot in range(VALUES_PER_WORD[selector]):
            group_words |= (
                values[group_starts + slot].astype(np.uint64)
                << slot * BIT_WIDTHS[selector]
            )
        words[indices] = group_words
    return PackedBlocks(
        words,
        starts.searchsorted(block_offsets),
        ids[escaped] - ESCAPE,
        escaped.searchsorted(block_offsets),
    )


def unpack(packed: PackedBlocks, start: int = 0, end: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, end)``, decoding only the blocks that contain them."""
    n_blocks = len(packed.word_offsets) - 1
    first = min(start // IDS_PER_BLOCK, n_blocks)
    last = n_blocks if end is None else min(-(-end // IDS_PER_BLOCK), n_blocks)
    words = packed.words[packed.word_offsets[first] : packed.word_offsets[last]].astype(
        np.uint64
    )
    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    counts = VALUES_PER_WORD[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.int64)
    for selector, indices in _group_by_selector(selectors):
        group_starts = starts[indices]
        group_words = words[indices].view(np.int64)
        for slot in range(VALUES_PER_WORD[selector]):
            ids[group_starts + slot] = (
                group_words >> slot * BIT_WIDTHS[selector]
                & (1 << BIT_WIDTHS[selector]) - 1
            )
    ids[ids == ESCAPE] += packed.escapes[
        packed.escape_offsets[first] : packed.escape_offsets[last]
    ].astype(np.int64)
    return ids[
        start
        - first * IDS_PER_BLOCK : None if end is None else end - first * IDS_PER_BLOCK
    ]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return each selector in use with its word indices. Runs of zeros have no payload bits and are skipped."""
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector, width in enumerate(BIT_WIDTHS)
        if width
    )
    return [(selector, indices) for selector, indices in groups if len(indices)]


def _find_word_starts(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and selector of each word.

    Finds the best selector at every position, then advances word by word through all blocks at once.
    """
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    window_max = values
    for selector in reversed(range(len(VALUES_PER_WORD) - 1)):
        step = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        selectors[: len(window_max)] -= window_max <= min(
            (1 << BIT_WIDTHS[selector]) - 1, ESCAPE
        )

    is_start = np.zeros(len(values), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        word_selectors = np.maximum(
            selectors[positions], FIRST_SELECTOR_WITHIN[ends - positions]
        )
        selectors[positions], is_start[positions] = word_selectors, True
        positions = positions + VALUES_PER_WORD[word_selectors]
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]
