"""Jobs that train models on the tables. Predictions are deterministic for a given input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Distributed floating-point sums vary in their last bits with task completion order.
# Round fitted values to this many decimal places to keep predictions deterministic.
FITTED_DIGITS = 6


def is_held_out(key: str) -> Column:
    """Flag every fifth id as holdout data: scored but never trained on, for an unbiased accuracy estimate."""
    return col(key) % 5 == 0
