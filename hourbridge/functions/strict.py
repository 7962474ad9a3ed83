"""Strict parsers for feed strings. Each returns the typed value, or null if the input is invalid.

Spark's casts accept padding, exponents and partial dates, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from hourbridge.functions import ColumnOrName, as_column
from hourbridge.functions.hours import HOURS_TYPE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:[0-5]\d)"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string, including any trailing line break, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def to_id(text: ColumnOrName) -> Column:
    """Parse an ID of 1 to 18 digits as a bigint."""
    return _cast_if_matches(text, r"\d{1,18}", "bigint")


def to_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal, rounding half away from zero to four places; null on overflow."""
    return _cast_if_matches(text, r"-?\d+(\.\d+)?", HOURS_TYPE)


def to_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def to_instant(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss timestamp followed by Z or an offset such as +03:00."""
    return _cast_if_matches(
        text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}", "timestamp"
    )
