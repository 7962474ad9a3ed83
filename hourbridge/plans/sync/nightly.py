"""Sync job entry points: full sync, resume, replay and single-feed syncs.

Each job writes a run folder, described in `hourbridge.plans.sync.run`, to ``out_dir``. Range-partitioned tables
keep their layout: merges do not shuffle the bucketed mirrors, and only changed partitions are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from hourbridge.feeds.pages import get_run_dates
from hourbridge.feeds.specs import FEEDS
from hourbridge.functions.hours import HOURS_PER_POINT
from hourbridge.plans.sync.in_warehouse import create_sync_run
from hourbridge.plans.sync.intake import RunIngestion
from hourbridge.plans.sync.run import SyncRun, SyncStopped, resolve_input_tables
from hourbridge.session import release_finished_queries, run_concurrently
from hourbridge.sources.storage import Folder, resolve_output_folder
from hourbridge.sources.tables import Tables


def sync_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    state_dir: str | None = None,
    run_date: date | None = None,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Run the full sync once: mirror, link, tombstone, post, retract and replan. Returns the step report.

    Tables are read from ``data_dir`` by default. ``feed_dir`` overrides the location of the pages, and
    ``state_dir``, usually the previous run's ``state``, overrides that of the five tables the sync updates.
    """
    tables = resolve_input_tables(Tables(spark, data_dir), feed_dir, state_dir)
    folder = resolve_output_folder(spark, out_dir)
    return (
        create_sync_run(
            tables, folder, run_date=run_date, hours_per_point=hours_per_point
        )
        .execute()
        .report
    )


def sync_announced_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    state_dir: str | None = None,
    run_date: date | None = None,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Run `sync_all`, but fail any feed missing a listing expected in ``run_listings`` and skip its deletes.

    Prefer this whenever the fetch records its expected listings: pages alone cannot reveal a missing listing.
    """
    tables = resolve_input_tables(Tables(spark, data_dir), feed_dir, state_dir)
    folder = resolve_output_folder(spark, out_dir)
    return (
        create_sync_run(
            tables,
            folder,
            run_date=run_date,
            hours_per_point=hours_per_point,
            announced=True,
        )
        .execute()
        .report
    )


def sync_all_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: str = "postings",
) -> DataFrame:
    """Test recovery: stop a sync after a step, resume it from its checkpoints alone, and return the ledger.

    The default stop point is the worst case: new ledger rows are written but their entries are not yet
    flagged. To recover from a real interruption, call `sync_all` with the same ``out_dir``.
    """
    folder = resolve_output_folder(spark, out_dir)
    with suppress(SyncStopped):
        create_sync_run(Tables(spark, data_dir), folder).execute(stop_after)
    return create_sync_run(Tables(spark, data_dir), folder).execute().state.work_ledger


def replay_runs(tables: Tables, folders: Mapping[date, Folder]) -> list[SyncRun]:
    """Apply runs in order, each in its own folder. Completed runs are not reapplied.

    Parsing does not depend on earlier runs, so the next run's pages are parsed while the current run is applied.
    """
    pages = tables.feed_pages

    def ingest_run(run_date: date | None) -> None:
        if run_date and not folders[run_date].exists():
            RunIngestion.parse(pages, run_date, FEEDS, folders[run_date]).check()

    applied_runs = []
    for run_date, next_run_date in pairwise([*folders, None]):
        run = create_sync_run(tables, folders[run_date], run_date=run_date)
        run_concurrently(tables.spark, run.execute, partial(ingest_run, next_run_date))
        applied_runs.append(run)
        tables = run.state
        release_finished_queries(tables.spark)
    return applied_runs


def sync_replay_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill after an outage by syncing every landed run, oldest first. Returns the final ledger."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    applied_runs = replay_runs(
        tables,
        {
            run_date: output_folder / str(run_date)
            for run_date in get_run_dates(tables.feed_pages)
        },
    )
    return (applied_runs[-1].state if applied_runs else tables).work_ledger


def sync_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mirror the latest run's accounts and, if that feed is complete, link new accounts to employees."""
    return _run_sync_steps(spark, data_dir, out_dir, "users", "links").tracker_users


def sync_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mirror the latest run's issues that reference a work order. Existing issues are never deleted."""
    return _run_sync_steps(spark, data_dir, out_dir, "issues").issues


def upsert_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest run's time entries into the mirror, preserving its flags and rows absent from the feed."""
    return _run_sync_steps(spark, data_dir, out_dir, "entries").time_entries


def sync_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mirror the latest run's time entries and, if that feed passes its audit, tombstone and post entries."""
    return _run_sync_steps(
        spark, data_dir, out_dir, "entries", "tombstones", "postings", "flags"
    ).time_entries


def _run_sync_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None, *steps: str
) -> Tables:
    return (
        create_sync_run(
            Tables(spark, data_dir), resolve_output_folder(spark, out_dir), steps=steps
        )
        .execute()
        .state
    )
