"""Exact quantiles per group, for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

# Values have four decimal places, so a band of this width holds at most a million distinct values.
BAND_WIDTH = 100


def compute_exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named weighted percentiles for each non-null key.

    Each result is the smallest value whose cumulative weight reaches that percentage of the total.
    Rows are first aggregated by distinct value. Cumulative weight is then computed at two levels,
    within value bands and across band totals, so no task sorts an entire group.
    """
    histogram = df.groupBy(key, value_col).agg(F.sum(weight_col).alias("_weight"))
    histogram = histogram.withColumn("_band", floor(col(value_col) / BAND_WIDTH))

    group_window = Window.partitionBy(key)
    band_weights = histogram.groupBy(key, "_band").agg(
        F.sum("_weight").alias("_weight")
    )
    band_offsets = band_weights.select(
        key,
        "_band",
        (F.sum("_weight").over(group_window.orderBy("_band")) - col("_weight")).alias(
            "_before"
        ),
        F.sum("_weight").over(group_window).alias("_total"),
    )

    band_running_weight = F.sum("_weight").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    )
    cumulative_weights = histogram.withColumn("_within", band_running_weight).join(
        band_offsets, [key, "_band"]
    )
    quantiles = (
        expr(
            f"min({value_col}) FILTER (WHERE 100 * (_before + _within) >= {percentile} * _total) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return cumulative_weights.groupBy(key).agg(*quantiles)
