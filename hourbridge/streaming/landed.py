"""Streaming state for the runs being ingested. Each fetch is parsed once, on arrival."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, xxhash64

from hourbridge.feeds.completeness import page_count, with_expected_counts
from hourbridge.feeds.pages import LISTING_KEY, PAGE_KEY, filter_by_run, get_run_dates
from hourbridge.feeds.records import read_records, get_rejected_records
from hourbridge.feeds.specs import FEEDS
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import delete_rows, latest_per_key
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import create_literal_df, stage
from hourbridge.sources.tables import SCHEMAS
from hourbridge.streaming.pages import REJECTS_SCHEMA
from hourbridge.streaming.runner import StreamJob
from hourbridge.streaming.sinks import AppendOnlyTable, UpsertTable

LISTING_SCHEMA = "run_date date, feed string, listing_id bigint"


class LandedRuns:
    """Stores the records, fetches and quarantined records of all runs, plus a content hash per listing."""

    def __init__(self, job: StreamJob) -> None:
        empty_pages_df = create_literal_df(job.out.spark, [], SCHEMAS["feed_pages"])
        record_schema = (
            read_records(empty_pages_df, *FEEDS, every_fetch=True)
            .schema.toNullable()
            .toDDL()
        )
        fetch_schema = f"{LISTING_SCHEMA}, page_offset bigint, fetch_id bigint, total_count bigint, content bigint"
        self.records = AppendOnlyTable(
            job.out / "records", record_schema, split_by=["run_date", "feed"]
        )
        self.fetches = AppendOnlyTable(
            job.out / "fetches", fetch_schema, split_by=["run_date"]
        )
        self._quarantine = AppendOnlyTable(job.out / "quarantine", REJECTS_SCHEMA)
        self._listings = UpsertTable.empty(
            job.out / "listings",
            LISTING_KEY,
            f"{LISTING_SCHEMA}, all_landed boolean, content bigint",
        )

    @property
    def batches(self) -> int:
        """Number of fully ingested batches."""
        return self._listings.batches

    def listings(self) -> DataFrame:
        """Return each listing's completeness flag (``all_landed``) and ``content`` hash, null if it has no readable page."""
        return self._listings.read()

    def add(self, pages_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of pages, skipping fetches that were already parsed."""
        run_filter = col("run_date").isin(get_run_dates(pages_df))
        if batch_id:
            existing_ids_df = (
                self.fetches.read(before=batch_id).filter(run_filter).select("fetch_id")
            )
            pages_df = delete_rows(
                pages_df,
                stage(existing_ids_df.intersect(pages_df.select("fetch_id"))),
                ["fetch_id"],
            )
        records_df = self.records.append(read_records(pages_df, *FEEDS), batch_id)
        hashes_df = pages_df.select(
            "fetch_id", xxhash64(*PAGE_KEY, "body").alias("content")
        ).distinct()
        fetches_df, _ = run_concurrently(
            pages_df.sparkSession,
            lambda: self.fetches.append(
                records_df.filter("ifnull(position, 0) = 0").join(
                    hashes_df, "fetch_id"
                ),
                batch_id,
            ),
            lambda: self._quarantine.append(get_rejected_records(records_df), batch_id),
        )

        run_fetches_df = self.fetches.read().filter(run_filter)
        affected_keys_df = fetches_df.select(*LISTING_KEY).distinct()
        latest_df = stage(
            _get_latest_readable_fetches(
                skew_join(
                    run_fetches_df,
                    affected_keys_df,
                    LISTING_KEY,
                    "left_semi",
                    spread_by="fetch_id",
                )
            )
        )
        listings_df = (
            with_expected_counts(latest_df)
            .groupBy(*LISTING_KEY)
            .agg(
                count_if("expected")
                .eqNullSafe(F.max(page_count("announced")))
                .alias("all_landed"),
                expr(
                    "bit_xor(content) FILTER (WHERE total_count IS NOT NULL) AS content"
                ),
            )
        )
        self._listings.upsert(listings_df, batch_id)


class LandedRun:
    """A snapshot of one run after a given number of batches."""

    def __init__(
        self, landed_runs: LandedRuns, run_date: date, num_batches: int
    ) -> None:
        self.run_date = run_date
        self.batches = num_batches
        self._landed = landed_runs

    @cached_property
    def records(self) -> DataFrame:
        """Records from the latest readable fetch of each page."""
        superseded_df = stage(
            delete_rows(
                self._fetches(self.batches), self._counted(self.batches), ["fetch_id"]
            )
        )
        return self._of_fetches(superseded_df, "left_anti")

    def changed_since(self, num_batches: int) -> DataFrame:
        """Return the old and new records of each page whose content changed after the first ``num_batches`` batches."""
        page_versions = (
            self._counted(num_batches)
            .union(self._counted(self.batches))
            .groupBy(*PAGE_KEY, "content")
        )
        changed_df = page_versions.agg(
            count("*").alias("times"), F.max("fetch_id").alias("fetch_id")
        ).filter("times = 1")
        return self._of_fetches(stage(changed_df), "left_semi")

    def _fetches(self, num_batches: int) -> DataFrame:
        return filter_by_run(
            self._landed.fetches.read(before=num_batches), self.run_date
        )

    def _counted(self, num_batches: int) -> DataFrame:
        return _get_latest_readable_fetches(
            self._fetches(num_batches).filter("total_count IS NOT NULL")
        )

    def _of_fetches(self, fetches_df: DataFrame, how: str) -> DataFrame:
        records_df = filter_by_run(
            self._landed.records.read(before=self.batches), self.run_date
        )
        return records_df.join(fetches_df.select("fetch_id"), "fetch_id", how)


def _get_latest_readable_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the latest readable fetch of each page, or its latest fetch if none is readable."""
    return latest_per_key(fetches_df, PAGE_KEY, ["total_count IS NOT NULL", "fetch_id"])
