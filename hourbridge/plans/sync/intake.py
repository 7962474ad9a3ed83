"""Ingestion phase of a sync, which needs only the landed pages: parsing, quarantine and the completeness audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame

from hourbridge.feeds.completeness import (
    audit_feeds,
    audit_listings,
    add_missing_listings,
)
from hourbridge.feeds.pages import filter_by_feeds, filter_by_run
from hourbridge.feeds.records import quarantine, read_records
from hourbridge.feeds.specs import FeedSpec
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import Folder


class RunIngestion:
    """Holds and validates one run's ``records``. Results are computed once and persisted in ``folder`` for restarts.

    A feed is incomplete if any of its expected listings, given in ``announced``, has no pages.
    """

    def __init__(
        self, records: DataFrame, folder: Folder, announced: DataFrame | None = None
    ) -> None:
        self.records = records
        self._folder = folder
        self._announced = announced
        self._audit_lock = Lock()

    @classmethod
    def parse(
        cls,
        pages: DataFrame,
        run_date: date,
        feeds: Sequence[FeedSpec],
        folder: Folder,
        announced: DataFrame | None = None,
    ) -> RunIngestion:
        """Parse the run's pages, unless the folder already contains their records."""
        return cls.keep(
            read_records(
                filter_by_feeds(filter_by_run(pages, run_date), *feeds), *feeds
            ),
            folder,
            announced,
        )

    @classmethod
    def keep(
        cls, records: DataFrame, folder: Folder, announced: DataFrame | None = None
    ) -> RunIngestion:
        """Persist the run's typed records, unless the folder already contains them."""
        if not folder.has_table("records"):
            folder.write("records", records)
        return cls(folder.read("records", records.schema), folder, announced)

    def check(self) -> None:
        """Write the quarantine table and audit feed completeness."""
        run_concurrently(self._folder.spark, self._audit, self._quarantine)

    def is_complete(self, spec: FeedSpec) -> bool:
        return self._audit().get(spec.name, {}).get("feed_complete", False)

    def has_records(self, spec: FeedSpec) -> bool:
        return self._audit().get(spec.name, {}).get("has_records", False)

    def _quarantine(self) -> None:
        if not self._folder.has_table("quarantine"):
            quarantine(self.records, self._folder)

    def _audited_listings(self) -> DataFrame:
        return audit_listings(self.records)

    def _audit(self) -> dict[str, dict]:
        with self._audit_lock:
            audit = self._folder.load_note("feeds")
            if audit is None:
                listings = self._audited_listings()
                if self._announced is not None:
                    listings = add_missing_listings(listings, self._announced)
                audit_rows = audit_feeds(listings).drop("run_date").collect()
                audit = self._folder.save_note(
                    "feeds", {row.feed: row.asDict() for row in audit_rows}
                )
            return audit
