"""Test secret detection and redaction. All keys, tokens and passwords here are fake and grant no access."""

import base64
import random
import re
import textwrap

import pytest

from hourbridge.llm import queries
from hourbridge.llm.secret_scan import find_secrets, redact_secrets, scan_text
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sha256, stored
from tests.support import index_by_key, records


def der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem_encode(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(
        [
            "-----BEGIN MADE UP KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END MADE UP KEY-----",
        ]
    )


def make_jwt(header: bytes, signature: bytes) -> str:
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=")
        for part in (header, b'{"sub":"x"}', signature)
    )


def ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


RANDOM_BYTES = random.Random(0).randbytes(200)
ALGORITHM = der(0x30, der(6, bytes.fromhex("2b6570")))
SSH_HEADER = b"openssh-key-v1\0" + ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
KEYS = {
    "pkcs1": der(0x30, der(2, b"\0"), *[der(2, RANDOM_BYTES[:64])] * 8),
    "dsa": der(0x30, der(2, b"\0"), *[der(2, RANDOM_BYTES[:40])] * 5),
    "sec1": der(
        0x30,
        der(2, b"\1"),
        der(4, RANDOM_BYTES[:32]),
        der(0xA0, der(6, RANDOM_BYTES[:8])),
    ),
    "pkcs8": der(0x30, der(2, b"\0"), ALGORITHM, der(4, der(4, RANDOM_BYTES[:32]))),
    "encrypted_pkcs8": der(
        0x30,
        der(0x30, der(6, bytes.fromhex("2a864886f70d01050d"))),
        der(4, RANDOM_BYTES),
    ),
    "openssh": SSH_HEADER + ssh_strings(RANDOM_BYTES[:51], RANDOM_BYTES),
}


def find_confirmed_secrets(candidate: str) -> list[tuple]:
    text = f"é😀 see: {candidate} (end)"
    return [
        (finding.kind, text[finding.start : finding.end], finding.detail)
        for finding in scan_text(text)
        if finding.detail
    ]


def expected_spans(text: str) -> list[str]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, span in sorted(matches, key=lambda pair: pair[0])]


@pytest.mark.parametrize("name", KEYS)
def test_detects_private_keys_in_every_encoding(name):
    key = KEYS[name]
    wrapped = "\n".join(textwrap.wrap(b64(key), 64))
    for candidate in (
        pem_encode(key),
        pem_encode(key, "\\n"),
        b64(key),
        key.hex().upper(),
        wrapped,
    ):
        [(kind, span, detail)] = find_confirmed_secrets(candidate)
        assert (kind, span.strip(), detail) == ("private_key", candidate, name)


@pytest.mark.parametrize("name", KEYS)
def test_detects_private_keys_embedded_in_source_code(name):
    key = KEYS[name]
    lines = textwrap.wrap(b64(KEYS[name]), 64)
    for prefix in ("MY_KEY_", "key-", "keys/", "a/b-c_d/"):
        assert find_confirmed_secrets(prefix + b64(key)) == [
            ("private_key", b64(key), name)
        ]
    separators = (
        "\n# ",
        "\n//",
        "\n * ",
        "\n+",
        "\n-",
        '\\n" +\n    "',
        '" + "',
        "',\n'",
        '");\npem.append("',
    )
    for candidate in (
        *(pem_encode(key, separator) for separator in separators),
        '" +\n  "'.join(lines),
        "\n// ".join(lines),
    ):
        assert find_confirmed_secrets(candidate) == [("private_key", candidate, name)]


def test_detects_deeply_encoded_and_nested_secrets():
    encoded = "password = 'made-up-for-the-test'"
    nested = der(6, RANDOM_BYTES[:8])
    for layer in range(12):
        encoded = (
            encoded.encode().hex()
            if layer == 3
            else "\n".join(textwrap.wrap(b64(encoded.encode()), 76))
        )
        assert find_confirmed_secrets(f"VALUE_{encoded}") == [
            ("encoded", encoded, "assign")
        ]
    for _ in range(3_000):
        nested = der(0xA0, nested)
    nested_key = b64(der(0x30, der(2, b"\1"), der(4, RANDOM_BYTES[:32]), nested))

    assert find_confirmed_secrets(nested_key) == [("private_key", nested_key, "sec1")]


def test_no_false_positives_on_non_secret_or_malformed_data():
    public_key = der(0x30, ALGORITHM, der(3, RANDOM_BYTES[:33]))
    # Deliberately malformed keys: an out-of-bounds inner length, a truncated key and an extra trailing byte.
    overrun = KEYS["pkcs8"][:13] + b"\x70" + KEYS["pkcs8"][14:]
    for data in (
        RANDOM_BYTES,
        public_key,
        overrun,
        KEYS["pkcs1"][:-1],
        KEYS["openssh"] + b"x",
        b"harmless words " * 5,
    ):
        assert (
            find_confirmed_secrets(pem_encode(data))
            == find_confirmed_secrets(b64(data))
            == []
        )
    for header, size in (
        (b'{"alg":"HS256"}', 31),
        (b'{"typ":"JWT","x":1}', 32),
        (b'["alg","HS256"]', 32),
        (RANDOM_BYTES, 32),
    ):
        assert find_confirmed_secrets(make_jwt(header, RANDOM_BYTES[:size])) == []


def test_detects_signed_tokens_and_encoded_secrets():
    jwt = make_jwt(b'{"alg":"HS256","typ":"JWT"}', RANDOM_BYTES[:32])
    double_encoded = b64(b64(b"password = 'made-up-for-the-test'").encode())

    assert (
        find_confirmed_secrets(jwt)
        == find_confirmed_secrets(f"session-{jwt}")
        == [("signed_token", jwt, "HS256")]
    )
    assert find_confirmed_secrets(double_encoded) == [
        ("encoded", double_encoded, "assign")
    ]


def test_query_spans_match_reference_regexes(spark, samples, tmp_path):
    edge_cases = [
        "token=token= abcdefghijklmn",
        '😀 API_KEY\' : "0123456789abcdef0" toKen=abcdefghijklmnop ſecret=abcdefghijklmnop',
        "AKIA0123456789ABC AKIA0123456789ABCD passwd=abcdefghijk secret=abcdefghijkl 0123456789abcde",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edge_cases,
        "f" * 300_000,
        *stored(samples / "sf0.01", "documents", "doc_id", "text").values(),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    result = queries.secret_spans(spark, str(tmp_path))

    actual = index_by_key(
        result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for key, text in enumerate(texts):
        spans = ",".join(expected_spans(text or ""))
        assert actual[key] == (
            spans.count("assign"),
            spans.count("access"),
            spans.count("hex"),
            sha256(spans),
            spans,
        )


def test_private_key_span_is_reported_alongside_regex_matches(spark, tmp_path):
    documents(spark, [f"AKIA0123456789ABCD {b64(KEYS['pkcs8'])}"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    row = queries.secret_spans(spark, str(tmp_path)).first()

    assert (row.base_sha256, row.spans) == (
        sha256("access:0:18"),
        "access:0:18,private_key:19:83",
    )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é token=0123456789abcdef0123 and {pem_encode(KEYS['sec1'])}!",
    ]
    docs = documents(spark, texts, ids=[None] * len(texts), clashing=True)

    redacted_df = redact_secrets(docs)

    assert redacted_df.columns == docs.columns
    assert [row["text"] for row in records(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        "é [SECRET] and [SECRET]!",
    ]
    assert all(
        row["secrets"] == []
        for row in records(find_secrets(redacted_df, keep=docs.columns))
    )
