"""Normalize addresses, names and comments for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
)

from hourbridge.functions import ColumnOrName


def normalize_match_key(text: ColumnOrName) -> Column:
    """Lowercase and right-trim an address or login. Blank values become null so they never match."""
    return nullif(lower(rtrim(text)), lit(""))


def normalize_person_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a manually entered name. Blank values become null."""
    return normalize_match_key(ltrim(name))


def normalize_comment(comment: ColumnOrName) -> Column:
    """Lowercase and trim a comment and collapse its whitespace. Null becomes an empty string."""
    lowered = lower(coalesce(comment, lit("")))
    return trim(regexp_replace(lowered, r"[ \t\r\n]+", " "))


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct lowercased words, where a word is a run of Unicode letters and digits."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{Nd}]+"), 0))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash the columns with SHA-256 so rows can be compared without shuffling long strings."""
    return unhex(sha2(to_json(struct(*columns), {"timeZone": "UTC"}), 256))
