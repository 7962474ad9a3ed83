"""Secret detection and redaction.

Matches of three plain regexes are always reported. Long base64 or hex strings and dotted tokens are
only candidates: they are decoded, and reported if the bytes parse as a private key or a signed token,
or contain another secret. Arrow's regex engine prefilters the input to the few texts with a candidate.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourbridge.llm.corpus import map_texts, named, repartition_if_small
from hourbridge.llm.key_formats import (
    is_possible_key_start,
    detect_private_key_format,
    detect_token_algorithm,
)
from hourbridge.llm.texts import TextBatch

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")
MIN_ASSIGNED_LENGTH = 12

SECRET_NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT = re.compile(
    rf"""({SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
LOWER_HEX = re.compile(r"[0-9a-f]{16,}")

ANY_HEX = re.compile(r"[0-9a-fA-F]{32,}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
# Possible boundary between a name or path prefix and a candidate, as in MY_KEY_... or keys/...
SEPARATOR = re.compile(r"[/_-](?=[^=]{24})")
# Source code syntax between a key's lines: newlines (literal or escaped as \n), quotes, comment markers and plus signs.
FILLER = re.compile(
    r"""(?:\\[rn]|[\s\\"'`#*>,;)]|\(["']|(?<![\w+/])[+/]{1,3}(?![\w+/=]))++""", re.ASCII
)
FULL_LINE = r"[A-Za-z0-9+/]{60,}+(?!=)"
WRAPPED_BASE64 = re.compile(
    rf"(?<![A-Za-z0-9+/])({FULL_LINE}(?:{FILLER.pattern}{FULL_LINE})*+)(?:{FILLER.pattern}[A-Za-z0-9+/]+={{0,2}})?"
)
PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----[BE]))++)-----END \1-----"
)
SIGNED_TOKEN = re.compile(r"(?<![\w-])([\w-]{16,}+)\.[\w-]*+\.([\w-]{24,})", re.ASCII)
CANDIDATE_PATTERN = (
    rf"(?i:{SECRET_NAMES})|AKIA|-----BEGIN|[0-9a-f]{{16}}|[A-Za-z0-9+/_-]{{24}}"
)

# Maps decoded bytes to (kind, detail), or to None if they contain no secret.
ScanCache = dict[bytes, tuple[str, str] | None]


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    detail: str | None = None


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and ``secrets`` (replaced if present) for every input row, regardless of id.

    Each secret has a kind from `SECRET_KINDS`, a start and exclusive end in code points, and, if its structure
    was validated, its format as ``detail``. Secrets are sorted by start and then kind, and different kinds
    may overlap. A null text has no secrets, texts are never truncated, and empty input returns no rows.
    """

    def scan(texts: TextBatch) -> list:
        secrets_by_row = [[]] * len(texts)
        for row, text in _iter_candidate_texts(texts):
            secrets_by_row[row] = scan_text(text)
        return [secrets_by_row]

    schema_ddl = "secrets array<struct<kind: string, start: bigint, end: bigint, detail: string>>"
    return map_texts(repartition_if_small(docs), scan, schema_ddl, keep)


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans. All rows, columns and null texts are preserved."""

    def redact(texts: TextBatch, original: pa.Array) -> list:
        changed, masked = np.zeros(len(texts), bool), []
        for row, text in _iter_candidate_texts(texts):
            if secrets := scan_text(text):
                changed[row] = True
                masked.append(_mask_secrets(text, secrets, mask))
        return [
            pc.replace_with_mask(original, changed, pa.array(masked, original.type))
        ]

    redacted_df = map_texts(
        repartition_if_small(docs),
        redact,
        "text string",
        docs.columns,
        arguments=["text"],
    )
    return redacted_df.select(*map(named, docs.columns))


def scan_text(text: str, cache: ScanCache | None = None) -> list[Secret]:
    """Find the secrets in a text, recursively decoding base64 and hex.

    Recursion terminates because each layer is shorter than the last. ``cache`` avoids rescanning identical payloads.
    """
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, ACCESS_KEY.finditer(text), LOWER_HEX.finditer(text)),
    )
    secrets = [
        Secret(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]
    max_end = 0
    for secret in sorted(
        _iter_confirmed_secrets(text, {} if cache is None else cache),
        key=lambda s: (s.start, -s.end),
    ):
        if secret.end > max_end:
            secrets.append(secret)
            max_end = secret.end
    return sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    )


def _iter_confirmed_secrets(text: str, cache: ScanCache) -> Iterator[Secret]:
    for match in SIGNED_TOKEN.finditer(text):
        # The header may be prefixed with a name, so also try from eyJ, the start of base64-encoded JSON.
        for start in {0, max(match[1].find("eyJ"), 0)}:
            if algorithm := detect_token_algorithm(
                _decode_base64(match[1][start:]), _decode_base64(match[2])
            ):
                yield Secret(
                    "signed_token", match.start() + start, match.end(), algorithm
                )
    for span, data in _iter_decoded_candidates(text):
        if data not in cache:
            cache[data] = _classify_payload(data, cache)
        if classification := cache[data]:
            yield Secret(classification[0], *span, classification[1])


def _classify_payload(data: bytes, cache: ScanCache) -> tuple[str, str] | None:
    if key_format := detect_private_key_format(data):
        return "private_key", key_format
    nested = [
        secret
        for secret in scan_text(_decode_utf8(data), cache)
        if secret.kind != "hex"
    ]
    return ("encoded", nested[0].detail or nested[0].kind) if nested else None


def _iter_decoded_candidates(text: str) -> Iterator[tuple[tuple[int, int], bytes]]:
    for match in PEM_BLOCK.finditer(text):
        # A prefix on the END line, such as a comment marker, usually appears on every line.
        prefix = "\n" + match[2].rpartition("\n")[2]
        yield match.span(), _decode_base64(
            match[2].replace(prefix, "\n") if match[2].count(prefix) > 1 else match[2]
        )
    for match in WRAPPED_BASE64.finditer(text):
        # The full lines may be followed by a final base64 line or by an unrelated word, so try both.
        yield match.span(), _decode_base64(match[0])
        yield match.span(1), _decode_base64(match[1])
    for match in BASE64.finditer(text):
        yield match.span(), _decode_base64(match[0])
        yield from _decode_after_separators(match)
    for match in ANY_HEX.finditer(text):
        if len(match[0]) % 2 == 0:
            yield match.span(), bytes.fromhex(match[0])


def _decode_after_separators(
    match: re.Match,
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield suffixes after a `SEPARATOR` that decode to text or a possible key, decoding once per base64 alignment."""
    starts = sorted(
        (separator.end() for separator in SEPARATOR.finditer(match[0])),
        key=lambda start: start % 4,
    )
    for alignment, aligned_starts in groupby(starts, lambda start: start % 4):
        data = _decode_base64(match[0][alignment:])
        text_start = len(data) - len(
            data.decode(errors="replace").rpartition("\ufffd")[2].encode()
        )
        for start in aligned_starts:
            offset = start // 4 * 3
            if offset >= text_start or is_possible_key_start(data, offset):
                yield (match.start() + start, match.end()), data[offset:]
            if offset >= text_start:
                break


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes on failure."""
    try:
        return base64.urlsafe_b64decode(FILLER.sub("", encoded) + "==")
    except ValueError:
        return b""


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ""


def _iter_candidate_texts(texts: TextBatch) -> Iterator[tuple[int, str]]:
    column = texts.to_arrow()
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, CANDIDATE_PATTERN)
    ).to_pylist():
        yield row, column[row].as_py().decode(errors="replace")


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    unmasked_parts = [text[: secrets[0].start]]
    max_end = secrets[0].end
    for secret in secrets[1:]:
        if secret.start > max_end:
            unmasked_parts.append(text[max_end : secret.start])
        max_end = max(max_end, secret.end)
    return mask.join([*unmasked_parts, text[max_end:]])
