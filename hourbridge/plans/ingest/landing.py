"""Fetching paginated feeds into the landing zone.

The landed pages serve as the checkpoint. Requests are sent in batches (waves), each committed before the next
begins, and a restarted fetch requests only the offsets that have no readable body yet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)

from hourbridge.feeds.completeness import explode_page_offsets
from hourbridge.feeds.pages import LISTING_KEY, PAGE_KEY, check_fetches, get_run_dates
from hourbridge.feeds.specs import FEEDS, PAGE_SIZE
from hourbridge.operators.keyed import delete_rows, latest_per_key
from hourbridge.operators.numbering import number_rows
from hourbridge.sources.storage import (
    Folder,
    create_literal_df,
    resolve_output_folder,
    stage,
)
from hourbridge.sources.tables import SCHEMAS, Tables
from hourbridge.sources.tracker import HttpSource, PageSource, RecordedSource

PAGES_PER_WAVE = 20_000


def read_landed_pages(folder: Folder) -> DataFrame:
    """Read the folder's ``feed_pages`` table, or return an empty DataFrame if it does not exist yet."""
    if folder.has_table("feed_pages"):
        return folder.read("feed_pages", SCHEMAS["feed_pages"])
    return create_literal_df(folder.spark, [], SCHEMAS["feed_pages"])


def land_pages(
    source: PageSource,
    listings: DataFrame,
    folder: Folder,
    *,
    refetch: bool = False,
    pages_per_wave: int = PAGES_PER_WAVE,
) -> DataFrame:
    """Fetch the listings' missing pages (all pages with ``refetch``), append them to ``feed_pages`` and return them.

    ``listings`` has run_date, feed, listing_id and ``listing_filter``, the query string that
    selects the listing, or null for an entire feed. All first pages are fetched together, and their
    total counts determine the remaining offsets. Those are requested in page order to limit pagination
    drift, and an interruption loses at most ``pages_per_wave`` pages. A recorded source is free to
    replay, so it uses a single batch. A failed request is stored with a null body.
    """

    def get_max_fetch_id() -> int:
        return (
            folder.has_table("feed_pages")
            and read_landed_pages(folder).agg(F.max("fetch_id")).first()[0]
            or 0
        )

    def filter_readable(pages: DataFrame) -> DataFrame:
        return (
            check_fetches(pages)
            .filter("problem IS NULL")
            .select(*PAGE_KEY, "fetch_id", "total_count")
        )

    def fetch_and_append(requests: DataFrame) -> None:
        responses = source.answer(
            requests.select(*PAGE_KEY, _build_resource_path().alias("resource"))
        )
        fetch_id = (monotonically_increasing_id() + get_max_fetch_id() + 1).alias(
            "fetch_id"
        )
        rows = responses.select(
            fetch_id, *PAGE_KEY, current_timestamp().alias("fetched_at"), "body"
        )
        rows.write.mode("append").partitionBy("run_date", "feed").parquet(
            f"{folder.path}/feed_pages.parquet"
        )

    is_new, existing_pages = col("fetch_id") > get_max_fetch_id(), None
    if folder.has_table("feed_pages") and not refetch:
        existing_pages = stage(
            filter_readable(
                read_landed_pages(folder).filter(
                    col("run_date").isin(get_run_dates(listings))
                )
            )
        )

    def filter_pending(requests: DataFrame) -> DataFrame:
        return (
            requests
            if existing_pages is None
            else delete_rows(requests, existing_pages, PAGE_KEY)
        )

    fetch_and_append(
        filter_pending(listings.withColumn("page_offset", lit(0).cast("bigint")))
    )
    first_pages = filter_readable(read_landed_pages(folder).filter(is_new))
    if existing_pages is not None:
        first_pages = first_pages.union(
            latest_per_key(
                existing_pages.filter("page_offset = 0"), LISTING_KEY, ["fetch_id"]
            )
        )
    remaining_requests = filter_pending(
        explode_page_offsets(
            first_pages.select(*LISTING_KEY, "total_count").join(listings, LISTING_KEY)
        )
    )
    if isinstance(source, RecordedSource):
        fetch_and_append(stage(remaining_requests.hint("rebalance")))
    else:
        numbered_requests, request_count = number_rows(
            stage(remaining_requests), *PAGE_KEY
        )
        for batch_start in range(0, request_count, pages_per_wave):
            fetch_and_append(
                numbered_requests.filter(
                    col("row_no").between(batch_start + 1, batch_start + pages_per_wave)
                )
            )
    return read_landed_pages(folder).filter(is_new)


def resolve_page_source(
    tables: Tables,
    source: PageSource | None,
    endpoint: str | None,
    access_key: str,
    max_requests: int | None,
) -> PageSource:
    """Return ``source`` if given, otherwise an HTTP source for ``endpoint``, falling back to the recorded pages.

    ``max_requests`` limits concurrent requests for an HTTP source.
    """
    source = source or (
        HttpSource(endpoint, access_key)
        if endpoint
        else RecordedSource(tables.feed_pages)
    )
    return (
        replace(source, max_requests=max_requests)
        if max_requests and isinstance(source, HttpSource)
        else source
    )


def scan_paged_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: PageSource | None = None,
    endpoint: str | None = None,
    access_key: str = "",
    max_requests: int | None = None,
    listing_filters: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Refetch the listings in ``feed_pages`` and report each requested page's checksum.

    Pages come from ``source`` if given, otherwise from the tracker at ``endpoint``. With neither,
    ``feed_pages`` itself is replayed, producing a copy of the landing zone with retries deduplicated.
    ``listing_filters`` defines each listing's query for a live tracker, as in `fetch_run`, and is required
    for a feed with multiple listings. ``max_requests`` limits concurrent requests to a live tracker.
    """
    tables = Tables(spark, data_dir)
    source = resolve_page_source(tables, source, endpoint, access_key, max_requests)
    listings = with_listing_filters(
        tables.feed_pages.select(*LISTING_KEY).distinct(), listing_filters, source
    )
    return _build_fetch_report(
        land_pages(
            source, stage(listings), resolve_output_folder(spark, out_dir), refetch=True
        )
    )


def fetch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoint: str,
    run_date: date,
    access_key: str = "",
    max_requests: int = 8,
    listing_filters: Mapping[str, Sequence[str]] | None = None,
    refetch: bool = False,
    pages_per_wave: int = PAGES_PER_WAVE,
) -> DataFrame:
    """Fetch a run of all three feeds from the tracker into ``feed_pages``, or resume a partially fetched run.

    ``listing_filters`` splits a feed into independently paginated listings, for example
    ``{"time_entries": ["project_id=1", "project_id=2"]}``. Together they must cover the feed.
    Listings are registered in ``run_listings`` first, so one with no landed pages is detected as missing.
    With ``refetch``, pages that have already landed are also requested again.
    """
    listings = build_listings(spark, listing_filters).withColumn(
        "run_date", lit(run_date)
    )
    expected_listings = listings.select("listing_id", "run_date", "feed").coalesce(1)
    expected_listings.write.mode("append").parquet(f"{data_dir}/run_listings.parquet")
    source = HttpSource(endpoint, access_key, max_requests)
    folder = Folder(spark, data_dir)
    return _build_fetch_report(
        land_pages(
            source, listings, folder, refetch=refetch, pages_per_wave=pages_per_wave
        )
    )


def build_listings(
    spark: SparkSession, listing_filters: Mapping[str, Sequence[str]] | None
) -> DataFrame:
    """Build each feed's listings, numbered from 1. A feed without filters has a single listing."""
    rows = [
        (spec.name, listing_id, listing_filter)
        for spec in FEEDS
        for listing_id, listing_filter in enumerate(
            (listing_filters or {}).get(spec.name, [None]), start=1
        )
    ]
    return create_literal_df(
        spark, rows, "feed string, listing_id bigint, listing_filter string"
    )


def with_listing_filters(
    listings: DataFrame,
    listing_filters: Mapping[str, Sequence[str]] | None,
    source: PageSource,
) -> DataFrame:
    """Add each listing's ``listing_filter``, which a live tracker needs wherever a feed has several listings."""
    listings_with_filters = listings.join(
        build_listings(listings.sparkSession, listing_filters),
        ["feed", "listing_id"],
        "left",
    )
    if isinstance(source, HttpSource):
        _require_filters(listings_with_filters)
    return listings_with_filters


def _require_filters(listings: DataFrame) -> None:
    """Raise if a feed has multiple listings and any lacks a filter, since that listing would fetch the entire feed."""
    feeds = listings.groupBy("run_date", "feed").agg(
        expr("count(*) > greatest(count(listing_filter), 1) AS vague")
    )
    if invalid_row := feeds.filter("vague").first():
        raise ValueError(
            f"{invalid_row.feed} has several listings, so listing_filters must say what each is"
        )


def _build_resource_path() -> Column:
    feed_filters = (
        when(col("feed") == spec.name, urlencode(spec.request_filter, safe="*"))
        for spec in FEEDS
        if spec.request_filter
    )
    pagination_params = format_string(f"limit={PAGE_SIZE}&offset=%d", "page_offset")
    return concat(
        "feed",
        lit(".xml?"),
        concat_ws("&", *feed_filters, "listing_filter", pagination_params),
    )


def _build_fetch_report(landed_pages: DataFrame) -> DataFrame:
    return landed_pages.selectExpr(
        *PAGE_KEY, "body IS NOT NULL AS ok", "sha2(body, 256) AS body_sha256"
    )
