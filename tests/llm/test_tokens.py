"""Tests for BPE parity with the tokenizers library, Simple-8b encoding, and token file I/O."""

import json
import os
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourbridge.llm import fragments, queries, simple8b
from hourbridge.llm.arrays import build_list_array
from hourbridge.llm.bpe import (
    Vocabulary,
    decode_token_ids,
    encode_documents,
    build_vocabulary_tables,
)
from hourbridge.llm.fragments import FragmentEncoder, load_tokenizer
from hourbridge.llm.texts import TextBatch
from hourbridge.llm.token_files import (
    library_encoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, sha256, stored
from tests.support import index_by_key, records

EDGE_CASE_CHARACTERS = "'stmdlrve a1.\n\t\r\x85\xa0\u2028\u3000é漢😀²\x1c\0\u0558"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_CHARACTERS, "  ", "'ll", "'re", "<|endoftext|>", "<|", "the", "aaa"]
)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(json.dumps(load_tokenizer()))


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(**build_vocabulary_tables(load_tokenizer()))


def build_fragment_encoder() -> FragmentEncoder:
    return FragmentEncoder(
        vocabulary().merge, vocabulary().specials, vocabulary().forced_cuts()
    )


@cache
def encoders() -> list[FragmentEncoder]:
    return [build_fragment_encoder(), library_encoder(json.dumps(load_tokenizer()))]


def get_reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def encoded(encoder: FragmentEncoder, texts: list[str]) -> list[list[int]]:
    ids, counts = encoder(TextBatch.of(pa.array(texts, pa.string())))
    return build_list_array(counts, ids).to_pylist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join)),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(texts):
    for encoder in encoders():
        assert encoded(encoder, texts) == [
            get_reference_token_ids(text) for text in texts
        ]


def test_encoder_handles_long_fragments_and_cache_overflow(monkeypatch):
    for name, value in {
        "MEMO_SLOT_BITS": 4,
        "MEMO_POOL_IDS": 300,
        "FRAGMENTS_AT_A_TIME": 25,
    }.items():
        monkeypatch.setattr(fragments, name, value)
    texts = [
        generate_prose(1, 500),
        "a" * 5_001,
        "=" * 127,
        " " * 300 + "x",
        generate_prose(2, 900).replace(" ", "").replace("é", ""),
    ]

    assert encoded(build_fragment_encoder(), texts) == [
        get_reference_token_ids(text) for text in texts
    ]


def test_forced_cuts_are_byte_pairs_absent_from_all_tokens():
    tokens = vocabulary().tokens.to_arrow().to_pylist()

    token_byte_pairs = {
        256 * left + right for token in tokens for left, right in zip(token, token[1:])
    }

    assert set(np.flatnonzero(~vocabulary().forced_cuts())) == token_byte_pairs


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_edge_case_rows_round_trip_and_decoding_matches_reference(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS), clashing=True
    )
    token_id_lists = [[], [50256, 0], [127], [8582, 246], [64, 999_999, 65]]

    rows = records(encode_documents(docs_df, keep=docs_df.columns, decode=True))
    token_ids_df = spark.createDataFrame(
        [(ids,) for ids in [*token_id_lists, None]], "ids array<int>"
    )
    texts = [
        row[0] for row in token_ids_df.select(decode_token_ids(spark, "ids")).collect()
    ]

    assert [(row["ids"], row["decoded"]) for row in rows] == [
        (get_reference_token_ids(text), text or "") for text in EDGE_CASE_TEXTS * 2
    ]
    assert texts == [
        *(library().decode(ids, skip_special_tokens=False) for ids in token_id_lists),
        "",
    ]


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 16, 62])
def test_simple8b_round_trips_any_range(bits):
    rng = np.random.default_rng(bits)
    for size in (0, 1, 511, 512, 513, 3_000):
        ids = rng.integers(0, 2**bits, size) >> rng.integers(0, bits + 1, size) * (
            size % 2
        )
        packed = simple8b.pack(ids)
        for start, end in (
            (0, None),
            (size // 3, size // 2),
            (size, size),
            (512, 1_024),
        ):
            assert (
                simple8b.unpack(packed, start, end).tolist() == ids[start:end].tolist()
            )


def test_simple8b_packs_expected_words():
    packed = simple8b.pack(np.array([0] * 240 + [1, 2, 50_000, 4] + [4_095] * 5 + [7]))

    assert [word >> 60 for word in packed.words.tolist()] == [0, 12, 11, 15]
    assert packed.words[1] == 12 << 60 | 4 << 45 | 32_767 << 30 | 2 << 15 | 1
    assert packed.escapes.tolist() == [50_000 - 32_767]


def test_token_files_store_all_rows_in_id_order_and_detect_corruption(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 60) for seed in range(40)),
        "twice",
        "twice",
        "last",
    ]
    ids = [*(i * 2**57 for i in range(24, -24, -1)), 5, 5, None]

    manifest = records(
        write_token_files(
            documents(spark, texts, ids, clashing=True),
            str(tmp_path),
            shard_bytes=3_000,
        )
    )
    rows = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )

    expected = sorted(zip(ids, texts), key=lambda row: (row[0] is None, row[0]))
    assert len(manifest) > 3
    assert [(row["doc_id"], row["ids"]) for row in rows] == [
        (doc_id, [*get_reference_token_ids(text), 0]) for doc_id, text in expected
    ]
    assert [row["start"] for row in rows] == list(
        accumulate((len(row["ids"]) for row in rows[:-1]), initial=0)
    )

    # Simulate corruption by flipping one bit in the first array.
    shard_path = tmp_path / manifest[0]["file"]
    shard_path.write_bytes(
        bytes(
            byte ^ (offset == 24) for offset, byte in enumerate(shard_path.read_bytes())
        )
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_round_trip_queries_match_reference_on_sample_corpus(spark, samples):
    data_dir, start = f"{samples}/sf0.001", 0

    digests = index_by_key(
        queries.bpe_round_trip(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    token_spans = index_by_key(
        queries.token_file_round_trip(spark, data_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )

    for doc_id, text in stored(data_dir, "documents", "doc_id", "text").items():
        ids = get_reference_token_ids(text)
        assert digests[doc_id] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        assert token_spans[doc_id] == (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4").tobytes()),
        )
        start += len(ids) + 1
