"""Incrementally recompute a sync run after late data arrives.

Merges are independent per id, so a revision reuses the merged rows of the revision it replaces and recomputes
only the ids on changed pages and those affected by an earlier run's revision. Only changed listings are
re-audited, and only changed key ranges are written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourbridge.feeds.completeness import audit_listings
from hourbridge.feeds.pages import LISTING_KEY, filter_by_feeds, filter_by_run
from hourbridge.feeds.records import get_latest_snapshot
from hourbridge.feeds.specs import FEEDS, FeedSpec
from hourbridge.functions.text import fingerprint
from hourbridge.operators.joins import narrow_to, skew_join
from hourbridge.operators.keyed import delete_rows
from hourbridge.plans.ledger.posting import build_pending_ledger_rows, assign_ledger_ids
from hourbridge.plans.sync.in_warehouse import WarehouseRun
from hourbridge.plans.sync.intake import RunIngestion
from hourbridge.plans.sync.run import read_step_output
from hourbridge.plans.sync.steps import STEPS, Step, SyncContext, merged_rows
from hourbridge.sources.storage import Folder, create_literal_df, stage
from hourbridge.sources.tables import Tables
from hourbridge.streaming.landed import LandedRun
from hourbridge.streaming.sinks import AppendOnlyTable

FEED_BY_TABLE = {spec.table: spec.name for spec in FEEDS}


class LedgerKeyRegistry:
    """Registry of all assigned ledger ids. Each id is stable across revisions and never reused for another entry."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._given = AppendOnlyTable(
            folder, "source_entry_id bigint, ledger_id bigint"
        )

    def assign(self, postings: DataFrame, last_id: int) -> DataFrame:
        """Add ledger_id, reusing existing ids. New ids start above ``last_id`` and are persisted before use."""
        postings = stage(postings)

        def read_assigned_ids() -> DataFrame:
            return narrow_to(self._given.read(), postings.select("source_entry_id"))

        last_id = max(
            last_id, self._given.read().agg(F.max("ledger_id")).first()[0] or last_id
        )
        new_entries = delete_rows(
            postings.select("source_entry_id"), read_assigned_ids(), ["source_entry_id"]
        )
        self._given.append(
            assign_ledger_ids(new_entries, last_id), len(self._folder.names())
        )
        return postings.join(read_assigned_ids(), "source_entry_id").select(
            "ledger_id", *postings.columns
        )


class RunRevision(WarehouseRun):
    """One revision of ``landed_run``. A feed is complete only if it has all of its known ``listings``.

    ``previous_revision`` is the folder of the run's active revision, if any. ``upstream_revisions`` holds an
    (old folder or None, new folder) pair for each earlier run that is revised together with this one.
    """

    def __init__(
        self,
        tables: Tables,
        folder: Folder,
        landed_run: LandedRun,
        listings: DataFrame,
        keys: LedgerKeyRegistry,
        previous_revision: Folder | None,
        upstream_revisions: Sequence[tuple[Folder | None, Folder]],
        **layout: Any,
    ) -> None:
        super().__init__(tables, folder, run_date=landed_run.run_date, **layout)
        self._landed = landed_run
        self._listings = filter_by_run(listings, landed_run.run_date)
        self._keys = keys
        self._replaces = previous_revision
        self._revised_before = list(upstream_revisions)
        self._in_doubt: DataFrame | None = None

    def _intake(self, feeds: Sequence[FeedSpec]) -> RunIngestion:
        if self._folder.load_note("batches") is None:
            self._folder.save_note("batches", self._landed.batches)
        if self._replaces is None:
            return _StreamedIngestion(
                self._landed.records, self._folder, self._listings
            )
        changed = stage(
            self._landed.changed_since(self._replaces.load_note("batches")).select(
                *LISTING_KEY, "id"
            )
        )
        self._in_doubt = stage(
            changed.select("feed", "id")
            .union(self._left_different())
            .dropna()
            .distinct()
        )
        return _StreamedIngestion(
            self._landed.records,
            self._folder,
            self._listings,
            (self._replaces, changed),
        )

    def _compute(self, step: Step, context: SyncContext) -> DataFrame:
        if step.name == "postings":
            return self._keys.assign(
                build_pending_ledger_rows(context.tables), context.last_ledger_id
            )
        if not step.feed or self._in_doubt is None:
            return super()._compute(step, context)
        ids = filter_by_feeds(self._in_doubt, step.feed).select("id")
        mirror = self._before.ranged(step.table)
        stored = (mirror.around(ids).rows if mirror else self._before[step.table]).join(
            ids, "id", "left_semi"
        )
        records = skew_join(
            filter_by_feeds(context.intake.records, step.feed),
            ids,
            "id",
            "left_semi",
            spread_by="fetch_id",
        )
        recomputed = merged_rows(
            stored, get_latest_snapshot(records, step.feed), step.feed
        )
        return delete_rows(
            read_step_output(self._replaces, step.name), ids, ["id"]
        ).unionByName(recomputed)

    def _left_different(self) -> DataFrame:
        """Return feed and id of mirror rows whose changes differ between an earlier run's old and new revisions."""
        change_dfs = [
            df.filter(step.changed).select(
                lit(FEED_BY_TABLE[step.table]),
                "id",
                fingerprint(lit(f"{run_index} {step.name}"), *df.columns),
            )
            for run_index, revisions in enumerate(self._revised_before)
            for revision in filter(None, revisions)
            for step in STEPS
            if step.table in FEED_BY_TABLE
            and (df := read_step_output(revision, step.name)) is not None
        ]
        changes = reduce(
            DataFrame.union,
            change_dfs,
            create_literal_df(self._spark, [], "feed string, id bigint, deed binary"),
        )
        return (
            changes.groupBy(*changes.columns)
            .count()
            .filter("count = 1")
            .select("feed", "id")
        )


class _StreamedIngestion(RunIngestion):
    """Ingestion of records already validated by the stream. ``since`` is (previous revision, changes since it)."""

    def __init__(
        self,
        records: DataFrame,
        folder: Folder,
        announced: DataFrame,
        since: tuple[Folder, DataFrame] | None = None,
    ) -> None:
        super().__init__(records, folder, announced)
        self._since = since

    def check(self) -> None:
        self._audit()

    def _audited_listings(self) -> DataFrame:
        if self._since is None:
            audit = audit_listings(self.records)
        else:
            previous_revision = self._since[0]
            changed_listings = self._since[1].select(*LISTING_KEY).distinct()
            records = skew_join(
                self.records,
                changed_listings,
                LISTING_KEY,
                "left_semi",
                spread_by="fetch_id",
            )
            audit = audit_listings(records)
            audit = audit.union(
                delete_rows(
                    previous_revision.read("listings", audit.schema),
                    changed_listings,
                    LISTING_KEY,
                )
            )
        if not self._folder.has_table("listings"):
            self._folder.write("listings", audit)
        return self._folder.read("listings", audit.schema)
