"""Detect private keys and signed tokens in decoded bytes.

Random bytes almost never have consistent nested lengths, so a complete parse is strong evidence.
Public keys and certificates also parse, but have different structures and are not secrets.
"""

from __future__ import annotations

import json

# DER tags.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"
# The signature sizes, in bytes, of the JSON Web Signature algorithms.
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if all of ``data`` parses as a private key, otherwise None."""
    try:
        return (
            _detect_openssh_format(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_format(data)
        )
    except (ValueError, IndexError):
        return None


def detect_token_algorithm(header: bytes, signature: bytes) -> str | None:
    """Return the algorithm in a token's header if the signature length is valid for it, otherwise None."""
    try:
        algorithm = json.loads(header)["alg"]
        return algorithm if len(signature) in SIGNATURE_BYTES[algorithm] else None
    except (ValueError, LookupError, TypeError, RecursionError):
        return None


def is_possible_key_start(data: bytes, offset: int) -> bool:
    """Check in constant time, from the header alone, whether a key could span from ``offset`` to the end of ``data``."""
    if offset + 1 < len(data) and data[offset] == SEQUENCE:
        return _parse_der_header(data, offset)[2] == len(data)
    return data.startswith(OPENSSH_MAGIC, offset)


def _parse_der_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, content start and content end of the DER element at ``offset``."""
    tag = data[offset]
    size = data[offset + 1]
    offset = offset + 2
    if size >= 0x80:
        size, offset = (
            int.from_bytes(data[offset : offset + size - 0x80]),
            offset + size - 0x80,
        )
    return tag, offset, offset + size


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes | list]]:
    """Parse all of ``data`` into (tag, content) pairs, nested to any depth."""
    root_elements, offset = [], 0
    stack = [(root_elements, len(data))]
    while stack:
        elements, parent_end = stack[-1]
        if offset == parent_end:
            stack.pop()
            continue
        tag, start, end = _parse_der_header(data, offset)
        if end > parent_end:
            raise ValueError("an element overruns the one that holds it")
        content, offset = ([], start) if tag & CONSTRUCTED else (data[start:end], end)
        elements.append((tag, content))
        if tag & CONSTRUCTED:
            stack.append((content, end))
    return root_elements


def _detect_der_format(data: bytes) -> str | None:
    if data[0] != SEQUENCE:
        return None
    [(_, fields)] = _parse_der_elements(data)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:9] == [INTEGER] * 9 and values[0] in (b"\0", b"\1"):
        return "pkcs1"
    if tags == [INTEGER] * 6 and values[0] == b"\0":
        return "dsa"
    if tags[:2] == [INTEGER, OCTETS] and values[0] == b"\1" and len(values[1]) >= 20:
        return "sec1"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTETS]
        and values[0] in (b"\0", b"\1")
        and values[1][0][0] == OBJECT_ID
    ):
        return "pkcs8"
    if (
        tags == [SEQUENCE, OCTETS]
        and values[0][0][0] == OBJECT_ID
        and values[0][0][1].startswith(PBE_OID_PREFIXES)
    ):
        return "encrypted_pkcs8"
    return None


def _detect_openssh_format(data: bytes) -> str | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a string overruns the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    key_count = int.from_bytes(data[offset : offset + 4])
    return (
        "openssh"
        if key_count and skip_strings(offset + 4, key_count + 1) == len(data)
        else None
    )
