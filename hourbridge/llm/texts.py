"""Task-local text batches backed by a single byte array, with word splitting and shingling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hourbridge.llm.arrays import (
    HASH_MULTIPLIERS,
    changes,
    mix64,
    counts_to_offsets,
    spread,
    window_hashes,
)

# Spans up to this length are read with 8-byte loads, so the buffer is padded by this much after the last text.
PADDING_BYTES = 32
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBatch:
    """Concatenated byte strings, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        padded = np.concatenate((data, np.zeros(PADDING_BYTES, np.uint8)))
        self.data = padded[: len(data)]
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        # Overlapping view of the 8 bytes at each offset as a little-endian uint64.
        self.loads = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.LargeStringArray:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        try:
            return self.to_arrow().cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self.to_arrow().to_pylist()],
                pa.large_string(),
            )

    def take(self, starts: np.ndarray, lengths: np.ndarray) -> TextBatch:
        """Return a new batch with one text for each given span of ``data``."""
        return TextBatch(
            self.data.take(spread(starts, lengths)), counts_to_offsets(lengths)
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            self.data + (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )

    def words(self, in_word: np.ndarray | None = None) -> WordSpans:
        """Split the texts into maximal runs of bytes where ``in_word`` is true; by default, on ASCII whitespace."""
        if in_word is None:
            in_word = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return WordSpans(self, starts, lengths, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Word spans in ``texts.data``. The words of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        boundaries = np.append(
            np.column_stack((self.starts, self.starts + self.lengths)),
            len(self.texts.data),
        )
        words_and_gaps = TextBatch(self.texts.data, boundaries).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        loads = self.texts.loads
        starts = self.starts
        lengths = self.lengths
        hashes = mix64(
            lengths.view(np.uint64) * HASH_MULTIPLIERS[1]
            ^ loads[starts] & BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, PADDING_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ loads[starts[pending] + offset]
                & BYTE_MASKS.take(remaining, mode="clip")
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self.texts.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes

    def passages(self, first_words: np.ndarray, counts: np.ndarray) -> TextBatch:
        """Return the verbatim text of ``counts`` words starting at each index in ``first_words``."""
        last_words = first_words + counts - 1
        return self.texts.take(
            self.starts[first_words],
            self.starts[last_words]
            + self.lengths[last_words]
            - self.starts[first_words],
        )


def compute_shingle_hashes(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count per text.

    A non-empty text with fewer than ``width`` words is padded to a single shingle.
    """
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if padding.any():
        word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(counts), padding), 0)
        counts = counts + padding
    shingle_counts = np.maximum(counts - width + 1, 0)
    return (
        window_hashes(word_hashes, width)[
            spread(counts_to_offsets(counts)[:-1], shingle_counts)
        ],
        shingle_counts,
    )


def count_values_per_list(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the values in each list of a flattened list array.

    Returns each list's distinct values in ascending order, the distinct count per list, and each value's frequency.
    """
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = changes(values)
    is_run_start[offsets[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts],
        np.diff(np.searchsorted(run_starts, offsets)),
        np.diff(run_starts, append=len(values)),
    )


def build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their count. ASCII case is ignored."""
    words = texts.lowered().words()
    return count_values_per_list(
        *compute_shingle_hashes(words.hashes(), words.counts, width)
    )[:2]
