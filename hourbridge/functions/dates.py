"""Date arithmetic. Timestamps are always interpreted in UTC and weeks start on Monday."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    least,
    lit,
    timestamp_add,
    translate,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
)

from hourbridge.functions import ColumnOrName

SECONDS_PER_DAY = 86_400
_REFERENCE_MONDAY = date(1970, 1, 5)


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month").alias("month_start")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week").alias("week_start")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of dates, typed as ``array<date>`` even when empty."""
    return array(*map(lit, dates)).cast("array<date>")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as yyyy-MM-ddTHH:mm:ssZ, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def days_after(timestamp: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the number of days from ``day`` to the timestamp's UTC date; negative if the timestamp is earlier."""
    return datediff(utc_date(timestamp), day)


def seconds_after(timestamp: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the number of seconds, rounded down, from 00:00 UTC on ``day`` to the timestamp."""
    return unix_seconds(timestamp) - unix_date(day).cast("bigint") * SECONDS_PER_DAY


def working_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""

    def count_weekdays_before(day: ColumnOrName) -> Column:
        whole_weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
        return whole_weeks * 5 + least(weekday(day), lit(5))

    return (
        count_weekdays_before(date_add(end_date, 1)) - count_weekdays_before(start_date)
    ).cast("int")
