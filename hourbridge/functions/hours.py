"""Exact decimal arithmetic on hours and story points."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, regexp_replace, when

from hourbridge.functions import ColumnOrName, as_column

HOURS_TYPE = "decimal(12,4)"
TOTAL_HOURS_TYPE = "decimal(22,4)"
HOURS_PER_POINT = Decimal(8)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the column's data type."""
    return coalesce(value, lit(0).cast("tinyint"))


def total(hours: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of hours over the rows matching ``where``, or 0 if there are no values to sum."""
    filtered_hours = hours if where is None else when(where, as_column(hours))
    return zero_if_null(F.sum(filtered_hours)).cast(TOTAL_HOURS_TYPE)


def story_points_to_hours(
    points: ColumnOrName, hours_per_point: Decimal = HOURS_PER_POINT
) -> Column:
    """Convert story points to hours without rounding."""
    return as_column(points) * lit(hours_per_point)


def round_hours(hours: ColumnOrName) -> Column:
    """Round to whole hours using half-even rounding, matching how planned hours are stored."""
    return bround(hours, 0).cast(TOTAL_HOURS_TYPE)


def format_hours(hours: ColumnOrName) -> Column:
    """Format hours as a string without trailing fractional zeros, e.g. 1040, 12.5 or 0."""
    return regexp_replace(
        as_column(hours).cast(TOTAL_HOURS_TYPE).cast("string"), r"\.?0{1,4}\z", ""
    )
