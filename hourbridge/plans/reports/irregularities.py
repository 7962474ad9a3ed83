"""Detect duplicate time entries and outliers that may be data entry errors."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct, unix_date

from hourbridge.functions.text import distinct_words, fingerprint, normalize_comment
from hourbridge.operators.joins import skew_join
from hourbridge.operators.overlap import find_earliest_similar, find_similar_sets
from hourbridge.operators.quantiles import compute_exact_quantiles
from hourbridge.operators.sizing import repartition_if_small
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables

MIN_WORDS = 3
MIN_SIMILARITY = Fraction(3, 4)
MIN_SPREAD = Decimal("0.25")


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entries submitted under different ids, and flag those double-booked in the ledger.

    Each duplicate references the earliest created entry in its group, so the output grows
    linearly rather than quadratically with the number of duplicates.
    """
    content_hash = fingerprint(
        "user_id",
        "issue_id",
        "activity_id",
        "spent_on",
        "hours",
        normalize_comment("comments"),
    )
    entries = stage(
        Tables(spark, data_dir).live_entries.select(
            content_hash.alias("work"), "id", "created_on", "hours", "posted"
        )
    )
    duplicate_groups = (
        entries.groupBy("work")
        .agg(
            F.min(struct("created_on", "id", "posted")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        skew_join(entries, duplicate_groups, "work", spread_by="id")
        .filter("id != original.id")
        .selectExpr(
            "id",
            "original.id AS original_id",
            "copies",
            "hours",
            "posted AND original.posted AS booked_twice",
        )
    )


def near_duplicate_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: Fraction = MIN_SIMILARITY,
    max_days_apart: int = 3,
) -> DataFrame:
    """Find pairs of entries from the same account, within ``max_days_apart`` days, with similar comments.

    Uses the Jaccard similarity of the comments' distinct words. The search is exact, so no pair is missed.
    """
    entries = _tokenize_entry_comments(Tables(spark, data_dir)).drop("since")
    pairs = find_similar_sets(
        entries, min_similarity, within=max_days_apart, min_size=MIN_WORDS
    )
    return pairs.withColumnRenamed("apart", "days_apart")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: Fraction = MIN_SIMILARITY,
    max_days_apart: int = 3,
) -> DataFrame:
    """Map each live entry to its earliest near-duplicate, to trace repeatedly logged work to its first entry.

    Near-duplicates are defined as in `near_duplicate_entries`, and matches are not transitive. An entry
    older than all of its near-duplicates maps to itself, with a null similarity.
    """
    entries = _tokenize_entry_comments(Tables(spark, data_dir))
    return find_earliest_similar(
        entries, min_similarity, within=max_days_apart, min_size=MIN_WORDS
    )


def _tokenize_entry_comments(tables: Tables) -> DataFrame:
    return repartition_if_small(tables.live_entries).select(
        "id",
        col("user_id").alias("owner"),
        unix_date("spent_on").alias("at"),
        col("created_on").alias("since"),
        distinct_words("comments").alias("items"),
    )


def unusual_hours(
    spark: SparkSession, data_dir: str, *, spreads: int = 10
) -> DataFrame:
    """Flag entries whose hours are non-positive or far above their activity's median.

    The threshold is based on the median absolute deviation (MAD), which is robust to outliers.
    """
    entries = Tables(spark, data_dir).live_entries
    histogram = stage(entries.groupBy("activity_id", "hours").count())
    medians = stage(
        compute_exact_quantiles(
            histogram, "activity_id", "hours", "count", {"median_hours": 50}
        )
    )
    histogram_with_medians = skew_join(
        histogram, medians, "activity_id", spread_by="hours"
    )
    deviations = histogram_with_medians.withColumn(
        "deviation", expr("abs(hours - median_hours)")
    )
    activity_stats = (
        compute_exact_quantiles(
            deviations, "activity_id", "deviation", "count", {"spread": 50}
        )
        .withColumn("spread", greatest("spread", lit(MIN_SPREAD)))
        .join(medians, "activity_id")
    )
    reason = f"CASE WHEN hours - median_hours > {spreads} * spread THEN 'too_high' WHEN hours <= 0 THEN 'not_positive' END"
    return (
        skew_join(entries, activity_stats, "activity_id", spread_by="id")
        .selectExpr(
            "id",
            "activity_id",
            "hours",
            "median_hours",
            "spread",
            f"{reason} AS reason",
        )
        .filter("reason IS NOT NULL")
    )
