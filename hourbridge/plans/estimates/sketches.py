"""Approximate analytics jobs that scan all rows into compact sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    posexplode,
)

from hourbridge.feeds.completeness import get_trusted_run_dates
from hourbridge.feeds.pages import filter_latest_run
from hourbridge.feeds.records import get_listed_ids, read_records
from hourbridge.feeds.specs import TIME_ENTRIES
from hourbridge.functions.dates import month_start, seconds_after
from hourbridge.operators.bloom import (
    build_filter,
    filter_definitely_absent,
    filter_size,
)
from hourbridge.operators.joins import find_frequent_values
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_PERCENTS = (50, 90, 99)


def approx_active_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active accounts and issues per month, per quarter and overall.

    Writes monthly HyperLogLog sketches, then merges the stored sketches to estimate each period.
    """
    entries = Tables(spark, data_dir).live_entries
    monthly_sketches = entries.groupBy(month_start("spent_on")).agg(
        count("*").alias("entries"),
        hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("users"),
        hll_sketch_agg(nullif("issue_id", lit(0)), HLL_REGISTER_BITS).alias("issues"),
    )
    periods_expr = """stack(3, 'month', month_start, 'quarter', trunc(month_start, 'quarter'), 'all', NULL)
                 AS (grain, period_start)"""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("users", "issues")
    )
    return (
        resolve_output_folder(spark, out_dir)
        .write("monthly_sketches", monthly_sketches)
        .selectExpr(periods_expr, "entries", "users", "issues")
        .groupBy("grain", "period_start")
        .agg(F.sum("entries").alias("entries"), *estimates)
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the lag, in seconds, from the start of an entry's work day to its last update."""
    quantiles = [percent / 100 for percent in LAG_PERCENTS]
    lags = percentile_approx(
        seconds_after("updated_on", "spent_on"), quantiles, QUANTILE_ACCURACY
    )
    return (
        Tables(spark, data_dir)
        .live_entries.groupBy(month_start("spent_on"))
        .agg(count("*").alias("entries"), lags.alias("lags"))
        .select("*", posexplode(lit(list(LAG_PERCENTS))).alias("index", "percent"))
        .selectExpr("month_start", "percent", "entries", "lags[index] AS lag_seconds")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find heavy hitters: issues, accounts and work orders with at least ``1 / one_in`` of all live entries.

    Account counts are estimated with a fixed-size sketch to avoid a shuffle. Work order counts
    require per-issue counts anyway, so both of those are exact.
    """
    tables = Tables(spark, data_dir)
    entries = tables.live_entries
    issue_counts = entries.groupBy("issue_id").count()
    order_counts = (
        issue_counts.join(tables.issue_orders, "issue_id")
        .groupBy("work_order_id")
        .sum("count")
    )

    def with_dimension(name: str, counts: DataFrame) -> DataFrame:
        return counts.toDF("key_id", "estimated_entries").select(
            lit(name).alias("dimension"), "*"
        )

    key_counts = with_dimension("issue", issue_counts).union(
        with_dimension("work_order", order_counts)
    )
    heavy_hitters = key_counts.filter(
        col("estimated_entries") * one_in >= entries.select(count("*")).scalar()
    )
    return heavy_hitters.union(
        with_dimension(
            "user", find_frequent_values(entries, col("user_id"), one_in).drop("share")
        )
    )


def approx_missing_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preview which entries a sync would tombstone, using a stored Bloom filter of the latest run's ids.

    False positives in the filter may hide a few missing entries, but an existing entry is never
    reported. The result is empty unless that run's feed is complete and has records.
    """
    tables = Tables(spark, data_dir)
    pages = filter_latest_run(tables.feed_pages, TIME_ENTRIES)
    records = stage(read_records(pages))
    num_words = filter_size(records.count())
    bloom_filter = build_filter(
        get_listed_ids(records, TIME_ENTRIES), "id", num_words
    ).selectExpr("*", f"{num_words}L AS words")
    stored_filter, trusted_run_dates = run_concurrently(
        spark,
        lambda: resolve_output_folder(spark, out_dir).write(
            "live_key_filter", bloom_filter
        ),
        lambda: get_trusted_run_dates(records, TIME_ENTRIES),
    )
    candidates = tables.live_entries.filter(lit(bool(trusted_run_dates))).select(
        "id", "hours", "posted"
    )
    return filter_definitely_absent(candidates, "id", stored_filter, num_words)
