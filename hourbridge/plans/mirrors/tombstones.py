"""Detect rows that the tracker no longer lists.

A time entry missing from a trusted snapshot is permanently marked ``deleted``, which in turn
removes its hours from the ledger. Accounts and issues are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    collect_set,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
)

from hourbridge.feeds.completeness import (
    audit_feeds,
    audit_listings,
    get_trusted_run_dates,
)
from hourbridge.feeds.pages import (
    get_latest_run_date,
    filter_by_feeds,
    filter_latest_run,
)
from hourbridge.feeds.records import get_listed_ids, read_records
from hourbridge.feeds.specs import ISSUES, TIME_ENTRIES
from hourbridge.functions.dates import date_array
from hourbridge.functions.hours import story_points_to_hours, total
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import delete_rows
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def new_tombstones(entries: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the live entries whose id is not in ``listed``, with ``deleted`` set to true."""
    missing_entries = delete_rows(
        entries.filter("NOT deleted"), listed.select("id").distinct(), ["id"]
    )
    return missing_entries.withColumn("deleted", lit(True))


def collect_runs_per_entry(records: DataFrame) -> DataFrame:
    """Collect the dates of the runs containing each entry id as ``listed_in``. There is at most one run per day."""
    return (
        get_listed_ids(records, TIME_ENTRIES)
        .groupBy("id")
        .agg(collect_set("run_date").alias("listed_in"))
    )


def tombstone_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Soft-delete entries missing from any complete, non-empty run, and report when each was first missing.

    A record that fails validation still counts as present.
    """
    tables = Tables(spark, data_dir)
    records = stage(read_records(filter_by_feeds(tables.feed_pages, TIME_ENTRIES)))
    missing_dates = array_except(
        date_array(get_trusted_run_dates(records, TIME_ENTRIES)),
        coalesce("listed_in", date_array([])),
    )

    def mark_deleted(entries: DataFrame, entry_runs: DataFrame) -> DataFrame:
        return (
            entries.join(entry_runs, "id", "left")
            .select(*entries.columns, array_min(missing_dates).alias("missing_since"))
            .withColumn(
                "newly_deleted", expr("NOT deleted AND missing_since IS NOT NULL")
            )
            .withColumn("deleted", expr("deleted OR newly_deleted"))
        )

    marked = tables.join_in_place(
        "time_entries", collect_runs_per_entry(records), mark_deleted, always_stage=True
    )
    tables.store_marked(
        "time_entries", resolve_output_folder(spark, out_dir), marked, "newly_deleted"
    )
    return marked.select("id", "deleted", "newly_deleted", "missing_since")


def wrong_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries marked deleted that the tracker still lists, and report the effect on their ledger rows."""
    tables = Tables(spark, data_dir)
    entry_runs = collect_runs_per_entry(
        read_records(filter_by_feeds(tables.feed_pages, TIME_ENTRIES))
    )
    deleted = tables.time_entries.filter("deleted")
    ledger_ids = tables.work_ledger.selectExpr("ledger_id", "true AS booked")
    wrongly_deleted = skew_join(
        deleted.join(entry_runs, "id"),
        ledger_ids,
        "ledger_id",
        "left",
        spread_by="id",
        keys_from=deleted,
    )
    effect_expr = "CASE WHEN ledger_id <= 0 THEN 'never_posted' WHEN booked THEN 'still_booked' ELSE 'removed' END"
    return wrongly_deleted.select(
        "id",
        size("listed_in").cast("bigint").alias("runs_seen"),
        array_max("listed_in").alias("last_seen"),
        (array_max("listed_in") == lit(get_latest_run_date(tables.feed_pages))).alias(
            "in_latest_run"
        ),
        "hours",
        expr(effect_expr).alias("ledger_effect"),
    )


def stale_issue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each work order's computed planned hours come from stale issues.

    An issue is stale if it is missing from the latest run or appears in it without a work order.
    Returns no rows unless that run's issues feed is complete.
    """
    tables = Tables(spark, data_dir)
    records = stage(read_records(filter_latest_run(tables.feed_pages, ISSUES), ISSUES))
    is_complete = any(
        feed.feed_complete for feed in audit_feeds(audit_listings(records)).collect()
    )
    fresh_ids = (
        records.filter("verdict != 'skipped'")
        .selectExpr("id", "true AS fresh")
        .distinct()
    )
    hours = story_points_to_hours("story_points")
    is_stale = isnull("fresh")
    return (
        tables.issues.filter(lit(is_complete) & isnotnull("work_order_id"))
        .join(fresh_ids, "id", "left")
        .groupBy("work_order_id")
        .agg(
            count_if(is_stale).alias("stale_issues"),
            total(hours, where=is_stale).alias("stale_hours"),
            total(hours, where=~is_stale).alias("fresh_hours"),
        )
        .filter("stale_issues > 0")
    )
