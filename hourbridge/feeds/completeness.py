"""Completeness checks for feed snapshots.

Offset pagination does not give a consistent snapshot: pages can fail and records can shift between requests.
Steps that act on a record's absence therefore wait until all pages have landed and the distinct id count
matches the reported total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, explode, expr, lit

from hourbridge.feeds.pages import LISTING_KEY, filter_by_feeds
from hourbridge.feeds.specs import PAGE_SIZE, FeedSpec
from hourbridge.operators.joins import skew_join
from hourbridge.session import get_target_parallelism

PAGES_PER_CHUNK = 10_000
CHUNK_LEVELS = 4


def page_count(total_count_col: str) -> Column:
    """Return the number of pages in a listing: at least one, or null if the record count is unknown."""
    return expr(
        f"IF({total_count_col} = 0, 1, ({total_count_col} + {PAGE_SIZE - 1}) DIV {PAGE_SIZE})"
    )


def explode_page_offsets(listings: DataFrame) -> DataFrame:
    """Return one row per ``page_offset`` implied by a listing's total_count, excluding the first page.

    Large listings are split into nested chunks, with enough levels for an 18-digit total. The last
    level is repartitioned so that it is exploded in parallel.
    """
    pages = listings.withColumns(
        {"page": lit(0), "last_page": page_count("total_count") - 1}
    )
    for step in (PAGES_PER_CHUNK**level for level in reversed(range(CHUNK_LEVELS))):
        if step == 1:
            pages = pages.repartition(get_target_parallelism(listings.sparkSession))
        chunk_starts_sql = f"sequence(page, least(page + {step * PAGES_PER_CHUNK - 1}L, last_page), {step})"
        pages = pages.filter("last_page IS NOT NULL").withColumn(
            "page", explode(expr(chunk_starts_sql))
        )
    return pages.filter("page > 0").selectExpr(
        *listings.columns, f"page * {PAGE_SIZE} AS page_offset"
    )


def with_expected_counts(pages: DataFrame) -> DataFrame:
    """Check each page against the total reported by its listing's first page.

    ``pages`` must have at most one parseable row (non-null total_count) per page. Adds
    ``announced``, the first page's total, and ``expected``, which is true for parseable pages
    at an offset implied by that total.
    """
    first_pages = pages.filter("page_offset = 0 AND total_count IS NOT NULL")
    totals = first_pages.selectExpr(*LISTING_KEY, "total_count AS announced")
    is_expected_sql = f"""
        total_count IS NOT NULL AND announced IS NOT NULL AND page_offset % {PAGE_SIZE} = 0
        AND page_offset BETWEEN 0 AND greatest(announced - 1, 0)"""
    pages_with_totals = skew_join(
        pages, totals, LISTING_KEY, "left", spread_by="page_offset"
    )
    return pages_with_totals.withColumn("expected", expr(is_expected_sql))


def audit_listings(records: DataFrame) -> DataFrame:
    """Reconcile each listing's landed pages and ids with its first page's total, and flag whether it is ``complete``."""
    pages = records.filter("position IS NULL OR position = 0").select(
        *LISTING_KEY, "page_offset", "total_count"
    )
    page_rows = with_expected_counts(pages).select(
        *LISTING_KEY, "announced", "expected"
    )
    record_rows = records.filter("position IS NOT NULL").select(
        *LISTING_KEY, "position", "id"
    )
    listings = (
        page_rows.unionByName(record_rows, allowMissingColumns=True)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("announced").alias("total_count"),
            count_if("expected").alias("arrived"),
            count("position").alias("records"),
            count_distinct("id").alias("distinct_ids"),
        )
        .withColumn("expected_pages", page_count("total_count"))
    )
    return listings.selectExpr(
        *LISTING_KEY,
        "total_count",
        "expected_pages",
        "expected_pages - arrived AS missing_pages",
        "records",
        "distinct_ids",
        "(arrived = expected_pages AND distinct_ids = total_count) IS TRUE AS complete",
    )


def add_missing_listings(
    listings: DataFrame, expected_listings: DataFrame
) -> DataFrame:
    """Extend the `audit_listings` output with an incomplete row for each expected listing that has no landed pages.

    A fully missing listing cannot be detected from pages alone, so its feed would otherwise appear complete.
    """
    all_listings = listings.join(
        expected_listings.select(*LISTING_KEY).distinct(), LISTING_KEY, "full"
    )
    return all_listings.fillna({"records": 0, "distinct_ids": 0, "complete": False})


def audit_feeds(listings: DataFrame) -> DataFrame:
    """Aggregate the `audit_listings` output into ``feed_complete`` and ``has_records`` per run and feed."""
    return listings.groupBy("run_date", "feed").agg(
        expr("bool_and(complete) AS feed_complete"),
        expr("max(records) > 0 AS has_records"),
    )


def get_trusted_run_dates(records: DataFrame, spec: FeedSpec) -> list[date]:
    """Return the run dates on which the feed is complete and non-empty, oldest first.

    An empty feed is far more likely to mean a tracker failure than that every record was deleted.
    """
    feed_audit = audit_feeds(audit_listings(filter_by_feeds(records, spec)))
    return sorted(
        row.run_date
        for row in feed_audit.filter("feed_complete AND has_records").collect()
    )
