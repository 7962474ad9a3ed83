"""Split texts into fragments that no byte-level BPE token can cross, and encode each fragment only once.

Texts are split at special tokens and at the byte-level pre-tokenizer's boundaries, which are computed for a
whole block with vectorized operations. Fragments repeat heavily, so each worker caches their token ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from hourbridge.llm.arrays import HASH_MULTIPLIERS, mix64, counts_to_offsets, spread
from hourbridge.llm.texts import BYTE_MASKS, TextBatch

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizer files map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
BYTE_TO_CHAR = {byte: 256 + index for index, byte in enumerate(NON_PRINTABLE_BYTES)}
CHAR_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHAR.items()}

# Contraction suffixes that the pre-tokenizer groups with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)

MEMO_SLOT_BITS = 20
CACHE_KEY_BYTES = 23
MEMO_POOL_IDS = 2**22
FRAGMENTS_AT_A_TIME = 2**18

# Takes fragments; returns their concatenated token ids and the token count per fragment.
EncodeFn = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]


def load_tokenizer(path: str | None = None) -> dict:
    """Load and validate a plain byte-level BPE ``tokenizer.json``, defaulting to the one in TOKENIZER_DIR."""
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only a plain byte-level BPE tokenizer is supported")
    return spec


def get_special_tokens(spec: dict) -> dict[bytes, int]:
    return {token["content"].encode(): token["id"] for token in spec["added_tokens"]}


class FragmentEncoder:
    """Text encoder that calls ``encode`` only for uncached fragments.

    ``forced_cuts`` marks additional split points between byte pairs, indexed by ``256 * byte + next_byte``.
    """

    def __init__(
        self,
        encode: EncodeFn,
        specials: Mapping[bytes, int],
        forced_cuts: np.ndarray | None = None,
    ) -> None:
        self._specials = specials
        self._forced_cuts = forced_cuts
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
            or b"(?!)"
        )
        self._memo = _FragmentCache(encode)
        self._classes = np.zeros(2**21, np.uint8)
        self._class_of_byte = self._classes_of(np.arange(256)).tobytes()

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Texts must be valid UTF-8."""
        raw = texts.data.tobytes()
        text_offsets = texts.offsets.tolist()
        special_matches = [
            match
            for start, end in zip(text_offsets, text_offsets[1:])
            for match in self._special.finditer(raw, start, end)
        ]
        hard_boundaries = np.zeros(len(raw) + 1, bool)
        hard_boundaries[
            [
                *text_offsets,
                *(offset for match in special_matches for offset in match.span()),
            ]
        ] = True

        cuts = self._pre_token_cuts(texts, raw, hard_boundaries)
        if self._forced_cuts is not None:
            cuts[1:-1] |= self._forced_cuts[
                texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
            ]
        for match in special_matches:
            cuts[match.start() + 1 : match.end()] = False
        cuts = np.flatnonzero(cuts)
        starts, lengths = cuts[:-1], np.diff(cuts)

        # Encode only the first byte of each special token, producing one placeholder id to overwrite below.
        special_fragments = np.searchsorted(
            starts, [match.start() for match in special_matches]
        )
        lengths[special_fragments] = 1
        batch_boundaries = np.arange(
            FRAGMENTS_AT_A_TIME, len(starts), FRAGMENTS_AT_A_TIME
        )
        encoded_batches = [
            self._memo.ids(texts, *batch)
            for batch in zip(
                np.split(starts, batch_boundaries), np.split(lengths, batch_boundaries)
            )
        ]
        ids, counts = map(np.concatenate, zip(*encoded_batches))
        token_offsets = counts_to_offsets(counts)
        ids[token_offsets[special_fragments]] = [
            self._specials[match[0]] for match in special_matches
        ]
        return ids, np.diff(token_offsets[np.searchsorted(cuts, texts.offsets)])

    def _pre_token_cuts(
        self, texts: TextBatch, raw: bytes, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets where pre-tokens start. No rule applies across ``hard_boundaries``."""
        data = texts.data
        classes = np.frombuffer(bytearray(raw.translate(self._class_of_byte)), np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        multibyte_positions = spread(lead_positions, widths)
        code_points = np.frombuffer(
            data[multibyte_positions].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[multibyte_positions] = np.repeat(self._classes_of(code_points), widths)

        # A pre-token is a run of one character class, with an optional leading ASCII space.
        cuts = hard_boundaries.copy()
        cuts[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
        # Split off the last character of a whitespace run when non-whitespace follows.
        is_space = classes == SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
        cuts[: len(is_last_space)] |= is_last_space & (data[:-1] < 0x80)
        cuts[
            lead_positions[
                np.searchsorted(
                    lead_positions, np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
                )
                - 1
            ]
        ] = True

        apostrophes = np.flatnonzero(
            (data == ord("'")) & cuts[:-1] & ~hard_boundaries[1:]
        )
        for suffix in CONTRACTIONS:
            starts = apostrophes[
                texts.loads[apostrophes + 1] & BYTE_MASKS[len(suffix)]
                == int.from_bytes(suffix, "little")
            ]
            starts = starts[~hard_boundaries[starts + len(suffix)]]
            cuts[starts + 1], cuts[starts + 1 + len(suffix)] = False, True
        return cuts

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the pre-tokenizer once each, since Unicode versions differ on new characters."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in set(
            code_points[self._classes[code_points] == UNKNOWN].tolist()
        ):
            class_matches = [
                len(pre_tokenize(probe + chr(code_point))) == 1 for probe in "a1!"
            ]
            self._classes[code_point] = LETTER + [*class_matches, True].index(True)
        return self._classes[code_points]


class _FragmentCache:
    """A fixed-size, direct-mapped cache from the exact bytes of a short fragment to its token ids in a pool."""

    def __init__(self, encode: EncodeFn) -> None:
        self._encode = encode
        # Each entry is three 64-bit key words followed by (pool offset << 32 | token count).
        self._table = np.zeros((2**MEMO_SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(MEMO_POOL_IDS, np.int32)
        self._used = 0

    def ids(
        self, texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._used + lengths.sum() > len(self._pool):
            self._table[:], self._used = 0, 0
            self._pool = np.empty(max(MEMO_POOL_IDS, lengths.sum()), np.int32)

        keys = np.zeros((3, len(starts)), np.uint64)
        keys[0] = texts.loads[starts] & BYTE_MASKS.take(lengths, mode="clip")
        for word in (1, 2):
            longer_fragments = np.flatnonzero(lengths > 8 * word)
            masks = BYTE_MASKS.take(lengths[longer_fragments] - 8 * word, mode="clip")
            keys[word, longer_fragments] = (
                texts.loads[starts[longer_fragments] + 8 * word] & masks
            )
        keys[2] |= lengths.view(np.uint64) << 56
        slots = (
            mix64(
                keys[0] + keys[1] * HASH_MULTIPLIERS[0] + keys[2] * HASH_MULTIPLIERS[1]
            )
            >> 64 - MEMO_SLOT_BITS
        ).view(np.int64)
        entries = self._table.take(slots, axis=0).T
        pool_refs = entries[3].copy()
        cacheable = lengths <= CACHE_KEY_BYTES
        misses = np.flatnonzero(
            ~(
                cacheable
                & (entries[0] == keys[0])
                & (entries[1] == keys[1])
                & (entries[2] == keys[2])
            )
        )

        if len(misses):
            distinct = (
                texts.take(starts[misses], lengths[misses])
                .to_arrow()
                .dictionary_encode()
            )
            ids, counts = self._encode(TextBatch.of(distinct.dictionary))
            pool_refs[misses] = (
                (self._used + counts_to_offsets(counts)[:-1]) << 32 | counts
            )[distinct.indices.to_numpy()]
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            to_insert = misses[cacheable[misses]]
            self._table[slots[to_insert]] = np.column_stack(
                (*keys[:, to_insert], pool_refs[to_insert])
            )
        pool_refs = pool_refs.view(np.int64)
        counts = pool_refs & 0xFFFFFFFF
        return self._pool.take(spread(pool_refs >> 32, counts)), counts
