"""Binary token files for training: a single Simple-8b encoded stream of token ids in doc_id order.

Each file covers one range of documents and consists of `MAGIC` followed by frames of whole documents.
A frame has seven arrays: doc ids, their null mask, token counts per document, and the four arrays of
`simple8b.PackedBlocks`. Each array is an `ARRAY_HEADER` (value count, bytes per value, CRC-32) followed
by little-endian unsigned values, padded to a multiple of 8 bytes.
The ``manifest`` table lists the files and their offsets in the stream.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from hourbridge.llm import simple8b
from hourbridge.llm.arrays import build_list_array, counts_to_offsets
from hourbridge.llm.corpus import (
    ddl_to_arrow_schema,
    select_keyed_texts,
    broadcast_with_worker_cache,
    materialize,
    iter_text_blocks,
)
from hourbridge.llm.fragments import (
    BYTE_TO_CHAR,
    FragmentEncoder,
    load_tokenizer,
    get_special_tokens,
)
from hourbridge.llm.ranges import ShardRanges
from hourbridge.llm.repeated_rows import SkewedDuplicates
from hourbridge.llm.shard_files import (
    FILE_COLUMNS,
    MANIFEST,
    StagingFile,
    read_manifest_files,
    get_staging_uri,
)
from hourbridge.llm.texts import TextBatch
from hourbridge.sources.storage import Folder

MAGIC = b"S8BTOK01"
ARRAY_HEADER = "<QII"
ARRAYS_PER_FRAME = 7
WRITTEN_COLUMNS = f"{FILE_COLUMNS}, documents bigint, tokens bigint"
MANIFEST_COLUMNS = f"{WRITTEN_COLUMNS}, first_token bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 512 * 2**20,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending doc_id order. Returns the manifest.

    Each task writes one file from at most roughly ``shard_bytes`` of text. Null text is treated as empty and
    produces only ``end_id``. Null doc ids sort last, ties on doc_id are broken by a hash, and duplicate rows
    are all written. Empty input produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    corpus = select_keyed_texts(docs)
    uri = get_staging_uri(folder)
    schema = ddl_to_arrow_schema(WRITTEN_COLUMNS)
    get_encoder = broadcast_with_worker_cache(
        spark, library_encoder, json.dumps(load_tokenizer(tokenizer_path))
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_file, n_docs, n_tokens = None, 0, 0
        for block in iter_text_blocks(batches):
            if staging_file is None:
                staging_file = StagingFile(uri)
                shard = block["shard"][0].as_py()
                staging_file.write(MAGIC)
            ids, counts = get_encoder()(
                TextBatch.of(TextBatch.of(block["text"]).to_strings())
            )
            packed = simple8b.pack(np.insert(ids, np.cumsum(counts), end_id))
            doc_ids = block["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            for values in (
                doc_ids,
                block["doc_id"].is_null().cast(pa.uint8()).to_numpy(),
                counts + 1,
                *packed,
            ):
                staging_file.write(_serialize_array(values))
            n_docs = n_docs + len(counts)
            n_tokens = n_tokens + len(ids) + len(counts)
        if staging_file is not None:
            entry = (
                *staging_file.commit(f"tokens-{shard:05d}", ".s8b"),
                n_docs,
                n_tokens,
            )
            yield pa.record_batch([[value] for value in entry], schema)

    sizes = materialize(
        corpus.withColumn("text", length("text")).withColumnRenamed("text", "size")
    )
    duplicates = SkewedDuplicates.of(sizes, col("size"))
    sorted_docs = ShardRanges.of(
        duplicates.tell_apart(sizes), col("size"), shard_bytes
    ).sort(duplicates.tell_apart(corpus))
    # Safe to collect: one row per shard, and the shard count is capped at the maximum number of tasks per stage.
    files = (
        materialize(sorted_docs.mapInArrow(write_shard, WRITTEN_COLUMNS))
        .toArrow()
        .sort_by("file")
    )
    files = files.append_column(
        "first_token",
        pa.array(counts_to_offsets(files["tokens"].to_numpy())[:-1], pa.int64()),
    )
    return folder.write(
        MANIFEST, spark.createDataFrame(files, MANIFEST_COLUMNS).coalesce(1)
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's doc_id, ``start`` (its token offset), n_tokens and ``ids``, including the end id.

    With ``as_bytes``, the ids are returned as little-endian uint32 bytes, ready for a data loader.
    The read fails if a file is corrupt.
    """

    def read_frames(stream: pa.NativeFile, entry: dict) -> Iterator[list]:
        if stream.read(len(MAGIC)) != MAGIC:
            raise OSError(f"{entry['file']} is no token file")
        start = entry["first_token"]
        while stream.tell() < entry["file_bytes"]:
            doc_ids, null_mask, counts, *packed = (
                _read_array(stream) for _ in range(ARRAYS_PER_FRAME)
            )
            ids = simple8b.unpack(simple8b.PackedBlocks(*packed)).astype("<u4")
            offsets = counts_to_offsets(counts)
            ids_per_doc = (
                TextBatch(ids.view(np.uint8), 4 * offsets).to_arrow()
                if as_bytes
                else build_list_array(counts, ids)
            )
            doc_ids = pa.array(
                doc_ids.astype(np.uint64).view(np.int64), mask=null_mask.astype(bool)
            )
            yield [doc_ids, start + offsets[:-1], np.diff(offsets), ids_per_doc]
            start += len(ids)

    folder = Folder(spark, path)
    id_type = "binary" if as_bytes else "array<int>"
    columns = f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type}"
    return read_manifest_files(
        folder, folder.read(MANIFEST, MANIFEST_COLUMNS), read_frames, columns
    )


def library_encoder(tokenizer_json: str) -> FragmentEncoder:
    """Build an encoder that uses the tokenizers library to encode each distinct pre-token."""
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize

    def encode(fragments: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        byte_level_text = (
            fragments.data.tobytes().decode("latin-1").translate(BYTE_TO_CHAR)
        )
        offsets = fragments.offsets.tolist()
        ids = []
        id_offsets = [0]
        for start, end in zip(offsets, offsets[1:]):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(id_offsets)

    return FragmentEncoder(encode, get_special_tokens(json.loads(tokenizer_json)))


def _serialize_array(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    data = values.astype(f"<u{width}").tobytes()
    return (
        struct.pack(ARRAY_HEADER, len(values), width, zlib.crc32(data))
        + data
        + bytes(-len(data) % 8)
    )


def _read_array(stream: pa.NativeFile) -> np.ndarray:
    count, width, checksum = struct.unpack(
        ARRAY_HEADER, stream.read(struct.calcsize(ARRAY_HEADER))
    )
    data = stream.read(min(count * width, stream.size()))
    stream.read(-len(data) % 8)
    if zlib.crc32(data) != checksum:
        raise OSError("an array of a token file does not match its checksum")
    return np.frombuffer(data, f"<u{width}")
