"""Deterministic WARC 1.1 archives of web pages: the same input always produces byte-identical files.

Pages are range-partitioned into shards and sorted by id. Each task writes a shard with one gzip member per
record, rolling over to a new file at a compressed size limit. All headers, record ids and digests are derived
from the page. Identical payloads are stored once, and deduplication shuffles digests rather than payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)

from hourbridge.llm.corpus import (
    BLOCK_BYTES,
    ROW_KEY,
    ddl_to_arrow_schema,
    row_key,
    materialize,
    iter_text_blocks,
    encode_utf8,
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
from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import Folder

MANIFEST_COLUMNS = (
    f"{FILE_COLUMNS}, records bigint, first_page_id bigint, last_page_id bigint"
)
RECORD_COLUMNS = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, payload binary, file string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# RFC 3986 reserved characters and the percent sign, which are left unescaped in URLs.
URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


@dataclass(frozen=True)
class WarcOptions:
    """Options for `write_warc`.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. Pages have no fetch time, so every
    record uses ``date``.
    """

    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 4 * 2**30
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_warc(
    pages: DataFrame, path: str, options: WarcOptions = WarcOptions()
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row, in id order. Returns the manifest.

    Among pages with identical payloads, the one with the largest id becomes a response record and the others
    become revisit records that refer to it. A file exceeds ``max_file_bytes`` only if its single page does not fit.

    Null html is treated as empty, a null url becomes about:blank, and characters not allowed in a URI are
    percent-encoded. Null ids sort last but count as the smallest id for revisits. Rows with the same id are
    all written, ordered by a hash. Empty input produces no archives. Other columns are ignored.
    """
    folder = Folder(pages.sparkSession, path)
    uri = get_staging_uri(folder)
    schema = ddl_to_arrow_schema(MANIFEST_COLUMNS)
    url = make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url")
    key = row_key("page_id", "url", "html")
    pages = pages.select(
        *key, col("page_id").cast("bigint"), url, encode_utf8("html").alias("text")
    )

    index = materialize(
        pages.selectExpr(
            *ROW_KEY,
            "page_id",
            "url",
            "length(text) AS size",
            "sha2(text, 256) AS digest",
        )
    )
    duplicates = SkewedDuplicates.of(index, col("size"))
    pages = duplicates.tell_apart(pages)
    index = duplicates.tell_apart(index)
    dedup_candidates = index.filter(col("size") >= options.min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    revisits = skew_join(
        dedup_candidates,
        materialize(originals.filter("pages > 1")),
        "digest",
        spread_by="row_hash",
    )
    revisit_markers = revisits.filter("NOT page_id <=> original.page_id").select(
        *ROW_KEY, "original"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
        for entry in _write_files(_attach_originals(rows), uri, options):
            yield pa.record_batch([[value] for value in entry], schema)

    # Sort each revisit marker directly before its page to avoid joining the payloads.
    ranges = ShardRanges.of(index, col("size"), options.shard_bytes)
    sorted_rows = ranges.sort(
        pages.unionByName(revisit_markers, allowMissingColumns=True), isnull("original")
    )
    return folder.write(MANIFEST, sorted_rows.mapInArrow(write_shard, MANIFEST_COLUMNS))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives written by `write_warc` into one `RECORD_COLUMNS` row per page. Fails on a digest mismatch.

    A revisit record has a null payload, but reports the size and unprefixed base32 SHA-1 of the referenced payload.
    """

    def read_file(stream: pa.NativeFile, entry: dict) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for headers, block in iter_warc_records(
            gzip.GzipFile(fileobj=stream, mode="rb")
        ):
            if headers["WARC-Type"] != "warcinfo":
                rows.append((*_parse_page_record(headers, block), entry["file"]))
                buffered_bytes += len(block)
            if buffered_bytes >= BLOCK_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    folder = Folder(spark, path)
    return read_manifest_files(
        folder, folder.read(MANIFEST, MANIFEST_COLUMNS), read_file, RECORD_COLUMNS
    )


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and verified content block of each record in a decompressed archive."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        has_valid_framing = version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
        if not has_valid_framing or headers["WARC-Block-Digest"] != _digest(block):
            raise OSError(f"record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block


def _attach_originals(rows: Iterable[dict]) -> Iterator[dict]:
    marker_key = original = None
    for row in rows:
        key = [row[name] for name in ROW_KEY]
        if row["original"] is not None:
            marker_key, original = key, row["original"]
        else:
            yield row | {"original": original if key == marker_key else None}


def _write_files(
    pages: Iterator[dict], uri: str, options: WarcOptions
) -> Iterator[tuple]:
    """Write one shard's pages and yield a manifest entry for each file."""

    def compress_record(record: bytes) -> bytes:
        return gzip.compress(record, options.compression_level, mtime=0)

    gzip_members = (
        (page, compress_record(_build_page_record(page, options.date)))
        for page in pages
    )
    page, data = next(gzip_members, (None, b""))
    file_index = 0
    while page is not None:
        stem = f"pages-{page['shard']:05d}-{file_index:05d}"
        first_id = page["page_id"]
        n_records = 0
        staging_file = StagingFile(uri)
        staging_file.write(
            compress_record(
                _build_warcinfo_record(f"{stem} {_digest(data)}", options.date)
            )
        )
        while page is not None and (
            not n_records or staging_file.size + len(data) <= options.max_file_bytes
        ):
            staging_file.write(data)
            last_id = page["page_id"]
            n_records = n_records + 1
            page, data = next(gzip_members, (None, b""))
        yield *staging_file.commit(stem, ".warc.gz"), n_records, first_id, last_id
        file_index += 1


def _build_warcinfo_record(record_key: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(record_key),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: hourbridge\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    original = page["original"]
    digest = _digest(page["text"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URL_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": quote(original["url"], URL_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _serialize_record(
        headers, http_headers.encode() + (b"" if original else payload)
    )


def _parse_page_record(headers: dict[str, str], block: bytes) -> tuple:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest != _digest(payload):
        raise OSError(f"the payload of record {headers['WARC-Record-ID']} is damaged")
    ids = map(headers.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    page_id, refers_to = (None if text is None else int(text) for text in ids)
    size = (
        len(payload)
        if is_response
        else int(http_headers.rpartition(b"Content-Length:")[2])
    )
    url = headers["WARC-Target-URI"]
    digest_value = digest.removeprefix("sha1:")
    return (
        page_id,
        url,
        headers["WARC-Type"],
        size,
        digest_value,
        refers_to,
        payload if is_response else None,
    )


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))


def _make_record_id(*key_parts: Any) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )
