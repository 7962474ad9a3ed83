"""Detect and collapse periodic runs in text, such as those left by looping generators and broken templates.

A run is a maximal span of words with a minimal period: no adjacent word extends it. A run of period q has at
least q consecutive words that repeat q words later, so probing every q-th position finds it. Over all periods
that grid has n / 1 + n / 2 + ..., about n ln n, points. A forward and a backward longest common extension (LCE)
query from a point give the run's boundaries. Runs never cross texts, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourbridge.llm.arrays import (
    changes,
    build_list_array,
    merge_spans,
    counts_to_offsets,
    slices_by_size,
    spread,
)
from hourbridge.llm.corpus import map_texts, repartition_if_small
from hourbridge.llm.extensions import LCEIndex
from hourbridge.llm.texts import TextBatch, WordSpans

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
GRID_POINTS_AT_ONCE = 2**18


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = 12,
    min_repeats: int = 2,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find all runs, of any period, with at least ``min_words`` words and ``min_repeats`` full periods.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row, regardless of
    id: the ``keep`` columns, n_words, ``runs`` (start, length and period in words, sorted by start and then
    period) and ``collapsed``. The collapsed text omits every word after a run's first period, along with
    the whitespace before it. Output columns replace ``keep`` columns of the same name.

    Null texts are treated as empty, and empty input gives empty output. Texts are never truncated; the search
    takes O(n log n) time and about 200 bytes of memory per word.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")
    columns = f"n_words bigint, runs {RUNS_TYPE}, collapsed string"
    return map_texts(
        repartition_if_small(docs),
        partial(_search_block, min_words, min_repeats),
        columns,
        keep,
    )


def _search_block(min_words: int, min_repeats: int, texts: TextBatch) -> list:
    words = texts.words()
    rows, starts, lengths, periods = _find_runs(words, min_words, min_repeats)
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    collapsed = _remove_word_spans(
        words, *merge_spans(rows, starts + periods, starts + lengths)
    )
    return [
        words.counts,
        build_list_array(np.bincount(rows, minlength=len(texts)), runs),
        collapsed.to_strings(),
    ]


def _find_runs(
    words: WordSpans, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, length and period of every run in a block, sorted by row, start and period."""
    encoded = words.to_arrow().dictionary_encode()
    # A unique sentinel before each text stops extensions from crossing text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
    symbols = np.insert(encoded.indices.to_numpy(), words.offsets[:-1], sentinels)
    text_starts = counts_to_offsets(words.counts + 1)[:-1] + 1
    last_pos = len(symbols) - 1
    forward = LCEIndex(symbols)
    backward = LCEIndex(symbols[::-1])

    run_batches = [np.empty((3, 0), np.int64)]
    for probes in _iter_probe_batches(
        text_starts, words.counts, min_words, min_repeats
    ):
        pos, period, min_match = _filter_columns(
            symbols[probes[0]] == symbols[probes[0] + probes[1]], *probes
        )
        left_len = backward.lengths(last_pos - pos, last_pos - pos - period) - 1
        # Keep only the first probe in each run to avoid reporting duplicates.
        pos, period, min_match, left_len = _filter_columns(
            left_len < min_match, pos, period, min_match, left_len
        )
        match_len = left_len + forward.lengths(pos, pos + period)
        run_batches.append(
            np.array(
                _filter_columns(
                    match_len >= min_match, pos - left_len, match_len + period, period
                )
            )
        )

    # Multiples of a run's period find the same span, so deduplicate and keep the smallest period.
    starts, lengths, periods = np.concatenate(run_batches, axis=1)
    order = np.lexsort((periods, lengths, starts))
    order = order[changes(starts[order], lengths[order])]
    order = order[np.lexsort((periods[order], starts[order]))]
    rows = np.searchsorted(text_starts, starts[order], "right") - 1
    return rows, starts[order] - text_starts[rows], lengths[order], periods[order]


def _iter_probe_batches(
    text_starts: np.ndarray, counts: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of probes: position, period and minimum match length in words, which is also the probe spacing."""
    max_periods = counts // min_repeats
    periods = spread(np.ones_like(counts), max_periods)
    text_starts, counts = np.repeat([text_starts, counts], max_periods, axis=1)
    min_match = np.maximum((min_repeats - 1) * periods, min_words - periods)
    num_probes = (counts - periods) // min_match
    for batch in slices_by_size(num_probes, GRID_POINTS_AT_ONCE):
        start, period, spacing = (
            np.repeat(values[batch], num_probes[batch])
            for values in (text_starts, periods, min_match)
        )
        yield start - 1 + spacing * spread(
            np.ones_like(num_probes[batch]), num_probes[batch]
        ), period, spacing


def _filter_columns(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column[indices] for column in columns]


def _remove_word_spans(
    words: WordSpans, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> TextBatch:
    """Remove word spans from the texts. Spans must be sorted and disjoint, and must not include a text's first word."""
    texts = words.texts
    word_ends = words.starts + words.lengths
    byte_starts, byte_ends = (
        word_ends[words.offsets[rows] + bound - 1] for bound in (starts, ends)
    )
    offset_shifts = counts_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(rows, np.arange(len(texts) + 1))
    ]
    return TextBatch(
        np.delete(texts.data, spread(byte_starts, byte_ends - byte_starts)),
        texts.offsets - offset_shifts,
    )
