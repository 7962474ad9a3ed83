"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Every merge produces a vocabulary token. If a pair of adjacent bytes occurs in no token, no merge
can join them, so the text can be split there without changing its token IDs. The fragments between
these boundaries and the pre-tokenizer's are encoded independently, in vectorized batches of thousands,
and their IDs are concatenated. The output matches that of the tokenizers library.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hourbridge.functions import ColumnOrName
from hourbridge.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    parent_indices,
    slices_by_size,
)
from hourbridge.llm.corpus import (
    BLOCK_BYTES,
    map_texts,
    broadcast_with_worker_cache,
    repartition_if_small,
)
from hourbridge.llm.fragments import (
    CHAR_TO_BYTE,
    BYTE_TO_CHAR,
    FragmentEncoder,
    load_tokenizer,
    get_special_tokens,
)
from hourbridge.llm.texts import TextBatch

NO_MERGE = 2**31 - 1
# Vectorized merging takes one pass per merge, so longer fragments are merged individually using a heap.
LONG_FRAGMENT_BYTES = 128


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each input row, regardless of its document ID, returning the ``keep`` columns and the token ``ids``.

    Special tokens are not added, but any that appear literally in a text get their ID. With ``decode``,
    the IDs are also decoded into a ``decoded`` column. New columns replace ``keep`` columns of the
    same name. Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Texts are never
    truncated, and empty input produces empty output.
    """

    def build_codec(tables: dict) -> tuple[Vocabulary, FragmentEncoder]:
        vocabulary = Vocabulary(**tables)
        return vocabulary, FragmentEncoder(
            vocabulary.merge, vocabulary.specials, vocabulary.forced_cuts()
        )

    get_codec = broadcast_with_worker_cache(
        docs.sparkSession,
        build_codec,
        build_vocabulary_tables(load_tokenizer(tokenizer_path)),
    )

    def encode(texts: TextBatch) -> list:
        vocabulary, encoder = get_codec()
        ids, counts = encoder(TextBatch.of(texts.to_strings()))
        return [
            build_list_array(counts, ids),
            *([vocabulary.decode(ids, counts)] if decode else []),
        ]

    return map_texts(
        repartition_if_small(docs),
        encode,
        "ids array<int>" + ", decoded string" * decode,
        keep,
    )


def decode_token_ids(
    spark: SparkSession, ids: ColumnOrName, tokenizer_path: str | None = None
) -> Column:
    """Decode arrays of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
    tables = build_vocabulary_tables(load_tokenizer(tokenizer_path))
    get_vocabulary = broadcast_with_worker_cache(
        spark, lambda source: Vocabulary(**source), tables
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = [
            get_vocabulary().decode(
                id_lists[row_slice].flatten().fill_null(-1).to_numpy(),
                counts[row_slice],
            )
            for row_slice in slices_by_size(counts, BLOCK_BYTES)
        ]
        return pa.concat_arrays(texts).cast(pa.string())

    return decode(ids)


def build_vocabulary_tables(spec: dict) -> dict:
    """Build the `Vocabulary` constructor arguments from a parsed tokenizer file."""
    vocab = spec["model"]["vocab"]
    specials = get_special_tokens(spec)
    tokens = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
    for token, token_id in vocab.items():
        tokens[token_id] = token.translate(CHAR_TO_BYTE).encode("latin-1", "replace")
    for content, token_id in specials.items():
        tokens[token_id] = content
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)

    rank_by_token = np.full(len(tokens), -1)
    rank_by_token[merges[:, 2]] = np.arange(len(merges))
    if (rank_by_token[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
        raise ValueError("the merges must be in the order in which they were learned")
    byte_ids = np.array(
        [vocab[chr(BYTE_TO_CHAR.get(byte, byte))] for byte in range(256)], np.int32
    )
    return {
        "tokens": pa.array(tokens),
        "byte_ids": byte_ids,
        "merges": merges,
        "specials": specials,
    }


class Vocabulary:
    """BPE lookup tables: token ID to bytes, byte to token ID, and (left, right, merged) ID triples in rank order."""

    def __init__(
        self,
        tokens: pa.Array,
        byte_ids: np.ndarray,
        merges: np.ndarray,
        specials: dict[bytes, int],
    ) -> None:
        self.tokens = TextBatch.of(tokens)
        self.byte_ids = byte_ids
        self.specials = specials
        self._merged = merges[:, 2].astype(np.int32)
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._rank_of_pair = dict(zip(pairs.tolist(), range(len(pairs))))
        self._pairs = np.append(np.sort(pairs), 2**63 - 1)
        self._ranks = np.append(np.argsort(pairs), NO_MERGE)
        self._byte_pair_ranks = self._ranks_of(
            np.repeat(byte_ids, 256), np.tile(byte_ids, 256)
        )

    def forced_cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that occur in no token, indexed by ``256 * first + second``."""
        data = self.tokens.data
        token_ids = parent_indices(self.tokens.lengths)
        is_boundary = np.ones(2**16, bool)
        is_boundary[
            (data[:-1].astype(np.uint16) << 8 | data[1:])[
                token_ids[:-1] == token_ids[1:]
            ]
        ] = False
        return is_boundary

    def merge(self, fragments: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to non-empty fragments and return the flattened token IDs and the count per fragment."""
        # Each token ID is stored at the position of its first byte; all other positions hold -1.
        token_ids = np.full(len(fragments.data), -1, np.int32)
        is_long = fragments.lengths > LONG_FRAGMENT_BYTES
        for start, end in zip(
            fragments.offsets[:-1][is_long], fragments.offsets[1:][is_long]
        ):
            token_ids[start:end] = self._merge_alone(
                self.byte_ids[fragments.data[start:end]]
            )

        positions = np.flatnonzero(np.repeat(~is_long, fragments.lengths))
        data = fragments.data[positions]
        lengths = fragments.lengths[~is_long]
        symbols = self.byte_ids[data]
        ranks = self._byte_pair_ranks[data.astype(np.uint16) << 8 | np.roll(data, -1)]
        while len(lengths):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(min_ranks, lengths)
            active = target_ranks != NO_MERGE
            finished = np.flatnonzero(~active)
            token_ids[positions[finished]] = symbols[finished]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == target_ranks))
            )
            symbols[merge_indices], active[merge_indices + 1] = (
                self._merged[ranks[merge_indices]],
                False,
            )
            lengths = (
                lengths - np.diff(np.searchsorted(merge_indices, ends), prepend=0)
            )[min_ranks != NO_MERGE]
            active = np.flatnonzero(active)
            symbols = symbols.take(active)
            ranks = ranks.take(active)
            positions = positions.take(active)
            merge_indices = np.searchsorted(active, merge_indices)
            stale = np.concatenate((merge_indices - 1, merge_indices))
            ranks[stale] = self._ranks_of(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
        positions = np.flatnonzero(token_ids >= 0)
        return token_ids[positions], np.diff(
            np.searchsorted(positions, fragments.offsets)
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        lengths = self.tokens.lengths.take(ids, mode="clip") * (
            (ids >= 0) & (ids < len(self.tokens))
        )
        tokens = self.tokens.take(self.tokens.offsets.take(ids, mode="clip"), lengths)
        return TextBatch(
            tokens.data, tokens.offsets[counts_to_offsets(counts)]
        ).to_strings()

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE
        ).astype(np.int32)

    def _merge_alone(self, byte_ids: np.ndarray) -> list[int]:
        """Repeatedly merge the lowest-ranked, leftmost pair in one fragment, marking removed symbols with -1."""
        ranks = self._ranks_of(byte_ids[:-1], byte_ids[1:]).astype(np.int64)
        heap = np.sort(
            (ranks << 32 | np.arange(len(ranks)))[ranks != NO_MERGE]
        ).tolist()
        symbols = [*byte_ids.tolist(), -1]
        prev_index = list(range(-1, len(byte_ids)))
        next_index = list(range(1, len(symbols)))
        while heap:
            rank, left = divmod(heapq.heappop(heap), 2**32)
            right = next_index[left]
            if self._rank_of_pair.get(symbols[left] << 32 | symbols[right]) != rank:
                continue
            symbols[left], symbols[right] = int(self._merged[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for first, second in ((prev_index[left], left), (left, next_index[left])):
                if (
                    rank := self._rank_of_pair.get(
                        symbols[first] << 32 | symbols[second]
                    )
                ) is not None:
                    heapq.heappush(heap, rank << 32 | first)
        return symbols[:-1]


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs such as "aaaa" where the best-ranked pairs overlap."""
    run_starts = np.maximum.accumulate(
        pair_indices * (np.diff(pair_indices, prepend=-2) > 1)
    )
    return pair_indices[(pair_indices - run_starts) % 2 == 0]
