"""The full sync pipeline, triggered by incoming pages.

Pages, listings and entire runs may arrive out of order, and tombstones are never cleared, so no result is
final. Each run is written to a folder named by a digest of its page content and that of all earlier runs.
When content changes, the digests change from that run onward, and those runs get new revisions; see
`hourbridge.streaming.revisions`. Failed or duplicate fetches leave the digests unchanged. Output layout::

    records/, fetches/, listings/, quarantine/    ingested data, see `hourbridge.streaming.landed`
    start/                   snapshot of the five tables before the first run
    ledger_keys/             the key of every entry posted by any revision
    runs/<date>/<digest>/    one revision of a run, see `hourbridge.plans.sync.in_warehouse`
    current/<n>.json         manifest of the active revisions after the n-th commit; the latest is authoritative
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from hashlib import sha256
from math import inf
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from hourbridge.feeds.pages import LISTING_KEY
from hourbridge.feeds.specs import FEEDS
from hourbridge.plans.sync.in_warehouse import FILE_ROWS, store_ranged
from hourbridge.plans.sync.run import REPORT_SCHEMA, STATE_TABLES
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import Folder, create_literal_df
from hourbridge.streaming.landed import LandedRun, LandedRuns
from hourbridge.streaming.revisions import LedgerKeyRegistry, RunRevision
from hourbridge.streaming.runner import AVAILABLE_NOW, TriggerOptions, StreamJob

POLL_SECONDS = 5


def stream_sync_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
    hold_unfinished: bool = False,
    buckets: int | None = None,
    file_rows: int = FILE_ROWS,
) -> DataFrame:
    """Sync each run as soon as its pages have landed, and return the step reports with their run_date.

    A complete run is applied immediately, and an incomplete one once no unread file can hold its missing pages.
    Late data triggers a revision of its run and all later runs, so the final tables are independent of
    arrival order, except for the keys of new ledger rows: once published, a key stays with its entry.
    Use `synced_state` to locate the tables. A feed is incomplete while any listing declared in ``run_listings``
    has no pages. When the stream ends, the latest run is applied even if it is incomplete,
    unless ``hold_unfinished`` defers it to the next start.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    sync = _ContinuousSync(job, buckets=buckets, file_rows=file_rows)
    with job.running(job.stream("feed_pages"), sync.take_in) as query:
        last_progress = None
        while not query.awaitTermination(POLL_SECONDS):
            batch_count, has_backlog = (
                sync.landed.batches,
                query.status["isDataAvailable"],
            )
            if batch_count and (batch_count, has_backlog) != last_progress:
                last_progress = batch_count, has_backlog
                sync.apply_due_runs(may_wait=inf if has_backlog else 1)
    reports = (
        (job.out / f"{revision}/state")
        .read("report", REPORT_SCHEMA)
        .select(lit(run_date), "*")
        for run_date, revision in sync.apply_due_runs(
            may_wait=int(hold_unfinished)
        ).items()
    )
    return reduce(
        DataFrame.union,
        reports,
        create_literal_df(spark, [], f"run_date date, {REPORT_SCHEMA}"),
    )


def synced_state(spark: SparkSession, out_dir: str) -> str | None:
    """Return the path of the latest tables written by `stream_sync_all`, or None before its first run."""
    out = Folder(spark, out_dir)
    revisions = _get_active_revisions(out)
    return f"{out.path}/{revisions[max(revisions)]}/state" if revisions else None


class _ContinuousSync:
    """Ingests batches on the streaming thread and applies runs on the caller's thread, under a shared lock."""

    def __init__(self, job: StreamJob, **layout: Any) -> None:
        self.landed = LandedRuns(job)
        self._job = job
        self._layout = layout
        self._keys = LedgerKeyRegistry(job.out / "ledger_keys")
        self._turn = Lock()

    def take_in(self, pages: DataFrame, batch_id: int) -> None:
        with self._turn:
            self.landed.add(pages, batch_id)

    def apply_due_runs(self, may_wait: float) -> dict[date, str]:
        """Bring each due run up to date, and return the revisions of all due runs by run date."""
        out, tables = self._job.out, self._job.tables
        with self._turn:
            listings = self.landed.listings().join(
                tables.run_listings.distinct(), LISTING_KEY, "full"
            )
            active = _get_active_revisions(out)
            due, revised, previous = (
                _get_pending_revisions(listings, active, may_wait),
                [],
                None,
            )
            for run_date, revision in due.items():
                if revision != active.get(run_date):
                    input_tables = tables.taking(
                        self._state_after(previous), STATE_TABLES
                    )
                    run = LandedRun(self.landed, run_date, self.landed.batches)
                    old, new = (
                        out / active[run_date] if run_date in active else None
                    ), out / revision
                    RunRevision(
                        input_tables,
                        new,
                        run,
                        listings,
                        self._keys,
                        old,
                        revised,
                        **self._layout,
                    ).execute()
                    revised.append((old, new))
                previous = revision
            if revised:
                (out / "current").save_note(
                    f"{len((out / 'current').names()):010}", [*due.values()]
                )
            return due

    def _state_after(self, revision: str | None) -> str:
        """Return the path of a revision's tables. For None, use the initial tables, range-partitioned on first use."""
        out, tables = self._job.out, self._job.tables
        if revision is None and not (out / "start").exists():
            with out.publishing("start") as temp_folder:
                copy_tasks = (
                    partial(
                        store_ranged, tables, name, None, temp_folder, **self._layout
                    )
                    for name in STATE_TABLES
                )
                run_concurrently(out.spark, *copy_tasks)
        return (out / (f"{revision}/state" if revision else "start")).path


def _get_pending_revisions(
    listings: DataFrame, active: dict[date, str], may_wait: float
) -> dict[date, str]:
    """Map each run to sync, oldest first, to its digest-named revision folder.

    The latest ``may_wait`` runs are deferred until every expected page of every known listing of all three feeds
    has arrived. Older runs are due even if incomplete, since a later fetch has superseded theirs; the sync's own
    checks then guard against incomplete feeds. A run is never deferred once it or a later run has been applied.
    """
    synced_feed = when(col("feed").isin([spec.name for spec in FEEDS]), col("feed"))
    run_summaries = (
        listings.withColumn("feed", synced_feed)
        .groupBy("run_date")
        .agg(
            expr(
                "bit_xor(xxhash64(feed, listing_id, content)) FILTER (WHERE feed IS NOT NULL) AS content"
            ),
            expr("count(all_landed) > 0 AS begun"),
            expr(
                f"bool_and(all_landed IS TRUE OR feed IS NULL) AND count(DISTINCT feed) = {len(FEEDS)} AS finished"
            ),
        )
    )
    runs = sorted(run_summaries.filter("begun").collect())
    digest, revisions = sha256(), {}
    for index, run in enumerate(runs):
        if (
            len(runs) - index <= may_wait
            and not run.finished
            and all(run.run_date > applied for applied in active)
        ):
            break
        digest.update(f"{run.run_date} {run.content} ".encode())
        revisions[run.run_date] = f"runs/{run.run_date}/{digest.hexdigest()[:16]}"
    return revisions


def _get_active_revisions(out: Folder) -> dict[date, str]:
    manifests = (out / "current").names()
    revisions = (
        (out / "current").load_note(manifests[-1].removesuffix(".json"))
        if manifests
        else []
    )
    return {
        date.fromisoformat(revision.split("/")[1]): revision for revision in revisions
    }
