"""End-to-end nightly job, from fetching pages to updating the ledger, run as incremental attempts.

The nightly output folder contains::

    night.json              the run date, pinned by the first attempt
    run_listings.parquet    the expected listings, recorded before the first request
    feed_pages.parquet      all responses so far, also used to skip pages that are already fetched
    attempts/<n>/           a run folder as in `hourbridge.plans.sync.run`, with ``fetch.json`` and the full report
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbridge.feeds.pages import LISTING_KEY, get_latest_run_date, filter_by_run
from hourbridge.plans.ingest.landing import (
    PAGES_PER_WAVE,
    land_pages,
    read_landed_pages,
    resolve_page_source,
    build_listings,
    with_listing_filters,
)
from hourbridge.plans.sync.in_warehouse import create_sync_run
from hourbridge.plans.sync.run import REPORT_SCHEMA, resolve_input_tables
from hourbridge.sources.storage import (
    Folder,
    create_literal_df,
    resolve_output_folder,
    staging_scope,
)
from hourbridge.sources.tables import RUN_LISTINGS_SCHEMA, Tables
from hourbridge.sources.tracker import PageSource, RecordedSource


def sync_from_tracker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: PageSource | None = None,
    endpoint: str | None = None,
    access_key: str = "",
    state_dir: str | None = None,
    run_date: date | None = None,
    listing_filters: Mapping[str, Sequence[str]] | None = None,
    max_requests: int | None = None,
    pages_per_wave: int = PAGES_PER_WAVE,
) -> DataFrame:
    """Fetch the nightly run's missing pages and sync it. Returns this attempt's report, with the fetch as stage 0.

    If the report shows a failure, retry with the same ``out_dir``. The next attempt requests only the pages
    that have not landed, and starts from this attempt's output tables. A listing with no pages makes its feed
    incomplete, which blocks tombstoning and posting for that feed. An interrupted attempt is resumed.

    Pages come from ``source`` or the tracker at ``endpoint``; ``run_date`` and ``listing_filters`` work as in
    `hourbridge.plans.ingest.landing.fetch_run`. Without a ``run_date``, the latest run recorded in ``data_dir``
    is fetched again, by default from the recorded pages. The first attempt starts from ``state_dir`` or
    ``data_dir``; range-partitioned input tables keep their layout.
    """
    recorded_tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    source = resolve_page_source(
        recorded_tables, source, endpoint, access_key, max_requests
    )
    run_date, listings = _get_or_create_run_listings(
        output_folder, recorded_tables, source, run_date, listing_filters
    )
    attempt = next(
        n for n in count(1) if not (output_folder / f"attempts/{n}").has_table("report")
    )
    attempt_folder = output_folder / f"attempts/{attempt}"
    previous_folder = output_folder / f"attempts/{attempt - 1}"

    if (fetch_summary := attempt_folder.load_note("fetch")) is None:
        with staging_scope():
            responses = land_pages(
                source, listings, output_folder, pages_per_wave=pages_per_wave
            )
        status = "ok" if responses.filter("body IS NULL").isEmpty() else "failed"
        page_count = read_landed_pages(output_folder).filter("body IS NOT NULL").count()
        fetch_summary = attempt_folder.save_note(
            "fetch", {"status": status, "pages_so_far": page_count}
        )
    new_page_count = fetch_summary["pages_so_far"] - (
        previous_folder.load_note("fetch") or {}
    ).get("pages_so_far", 0)

    tables = resolve_input_tables(
        recorded_tables,
        output_folder.path,
        f"{previous_folder.path}/state" if attempt > 1 else state_dir,
    )
    step_report = (
        create_sync_run(tables, attempt_folder, run_date=run_date, announced=True)
        .execute()
        .report
    )
    report = create_literal_df(
        spark, [(0, "fetch", fetch_summary["status"], new_page_count)], REPORT_SCHEMA
    ).union(step_report)
    return attempt_folder.write(
        "report", report.select(lit(attempt).alias("attempt"), "*").coalesce(1)
    )


def _get_or_create_run_listings(
    output_folder: Folder,
    recorded_tables: Tables,
    source: PageSource,
    run_date: date | None,
    listing_filters: Mapping[str, Sequence[str]] | None,
) -> tuple[date | None, DataFrame]:
    """Return the run date and listings, persisting them on the first attempt so that retries reuse them."""
    is_replay = run_date is None or isinstance(source, RecordedSource)
    run_metadata = output_folder.load_note("night") or output_folder.save_note(
        "night",
        {
            "run_date": str(
                run_date or get_latest_run_date(recorded_tables.feed_pages) or ""
            )
        },
    )
    if run_date and str(run_date) != run_metadata["run_date"]:
        raise ValueError(
            f"{output_folder.path} belongs to the run of {run_metadata['run_date']}"
        )
    run_date = (
        date.fromisoformat(run_metadata["run_date"])
        if run_metadata["run_date"]
        else None
    )
    if not output_folder.has_table("run_listings"):
        listings = build_listings(output_folder.spark, listing_filters).withColumn(
            "run_date", lit(run_date)
        )
        if is_replay:
            recorded_listings = recorded_tables.feed_pages.select(
                *LISTING_KEY
            ).unionByName(recorded_tables.run_listings)
            listings = with_listing_filters(
                filter_by_run(recorded_listings, run_date).distinct(),
                listing_filters,
                source,
            )
        output_folder.write("run_listings", listings.hint("rebalance"))
    return run_date, output_folder.read(
        "run_listings", f"{RUN_LISTINGS_SCHEMA}, listing_filter string"
    )
