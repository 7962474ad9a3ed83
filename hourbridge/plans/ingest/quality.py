"""Data quality checks for the raw tracker feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, expr, split, when

from hourbridge.feeds.completeness import (
    audit_feeds,
    audit_listings,
    page_count,
    add_missing_listings,
)
from hourbridge.feeds.pages import (
    LISTING_KEY,
    summarize_page_fetches,
    check_fetches,
    counted_fetches,
)
from hourbridge.feeds.records import quarantine, read_records
from hourbridge.feeds.specs import FEEDS, PAGE_SIZE
from hourbridge.feeds.xml_reader import (
    NAME_SEPARATOR,
    ColumnExtractor,
    make_batch_reader,
    field_outline,
)
from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def quarantine_feed_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every unreadable fetch and rejected record, with its origin and rejection reason."""
    return quarantine(
        read_records(Tables(spark, data_dir).feed_pages, *FEEDS),
        resolve_output_folder(spark, out_dir),
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's landed or registered listings for missing pages and id count mismatches."""
    tables = Tables(spark, data_dir)
    listings = stage(
        add_missing_listings(
            audit_listings(stage(read_records(tables.feed_pages))), tables.run_listings
        )
    )
    feeds = audit_feeds(listings).drop("has_records")
    return skew_join(listings, feeds, ["run_date", "feed"], spread_by="listing_id")


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's ranges of expected pages that have no readable body, with their failed fetch counts.

    A range spans first_offset to last_offset, so even an implausibly large total count produces only one row.
    """
    pages = stage(
        summarize_page_fetches(check_fetches(Tables(spark, data_dir).feed_pages))
    )
    total_count = "ifnull(max(total_count) FILTER (WHERE page_offset = 0), 0)"
    listings = pages.groupBy(*LISTING_KEY).agg(
        (page_count(total_count) * PAGE_SIZE).alias("end")
    )
    in_range_pages = skew_join(
        pages, listings, LISTING_KEY, spread_by="page_offset"
    ).filter(
        f"page_offset % {PAGE_SIZE} = 0 AND page_offset >= 0 AND page_offset < end"
    )

    def build_events(df: DataFrame, *event_exprs: str) -> DataFrame:
        return df.selectExpr(
            *LISTING_KEY,
            f"stack({len(event_exprs)}, {', '.join(event_exprs)}) AS (at, opens, failed)",
        )

    # A gap opens at a listing's start and after each readable page, and closes at the next readable page or
    # the listing's end. These events cancel out between adjacent readable pages, so the window processes only gaps.
    readable_pages = in_range_pages.filter("total_count IS NOT NULL")
    gap_events = (
        build_events(listings, "0L, 1, 0L", "end, -1, 0L")
        .union(
            build_events(
                readable_pages,
                "page_offset, -1, 0L",
                f"page_offset + {PAGE_SIZE}, 1, 0L",
            )
        )
        .union(
            build_events(
                in_range_pages.filter("total_count IS NULL"),
                "page_offset, 0, failed_fetches",
            )
        )
        .groupBy(*LISTING_KEY, "at")
        .agg(F.sum("opens").alias("opens"), F.sum("failed").alias("failed"))
        .filter("opens != 0 OR failed > 0")
    )
    gap_start = expr("max(IF(opens > 0, at, NULL))").over(
        Window.partitionBy(*LISTING_KEY).orderBy("at")
    )
    gaps = gap_events.withColumn("first_offset", gap_start).groupBy(
        *LISTING_KEY, "first_offset"
    )
    return gaps.agg(
        (F.max("at") - PAGE_SIZE).alias("last_offset"),
        F.sum("failed").alias("failed_fetches"),
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw record fields per run to detect schema drift: added, dropped and newly blank fields."""
    extractor = ColumnExtractor(
        "outline",
        make_batch_reader(field_outline),
        data_type="struct<fields: string, blanks: string>",
    )
    fetches = counted_fetches(Tables(spark, data_dir).feed_pages, [extractor])
    # There are few distinct record layouts, so aggregate by layout before exploding into fields.
    layouts = fetches.selectExpr("run_date", "feed", "inline(records.outline)")
    layouts = stage(layouts.groupBy(*layouts.columns).count())

    record_counts = layouts.groupBy("run_date", "feed").agg(
        F.sum("count").alias("records")
    )
    run_stats = record_counts.withColumn(
        "feed_since", F.min("run_date").over(Window.partitionBy("feed"))
    )
    blank_count = when(
        array_contains(split("blanks", NAME_SEPARATOR), col("field")), col("count")
    ).otherwise(0)
    return (
        layouts.filter("fields != ''")
        .withColumn("field", explode(split("fields", NAME_SEPARATOR)))
        .groupBy("run_date", "feed", "field")
        .agg(F.sum("count").alias("present"), F.sum(blank_count).alias("blank"))
        .withColumn(
            "field_since", F.min("run_date").over(Window.partitionBy("feed", "field"))
        )
        .join(run_stats, ["run_date", "feed"])
        .selectExpr(
            "run_date",
            "feed",
            "field",
            "present",
            "records - present AS absent",
            "blank",
            "run_date = field_since AND run_date > feed_since AS is_new",
        )
    )
