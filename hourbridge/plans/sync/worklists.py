"""Read-only previews of the rows that the sync steps would process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbridge.feeds.completeness import get_trusted_run_dates
from hourbridge.feeds.pages import filter_latest_run
from hourbridge.feeds.records import get_listed_ids, read_records
from hourbridge.feeds.specs import TIME_ENTRIES
from hourbridge.functions.hours import TOTAL_HOURS_TYPE, zero_if_null, round_hours
from hourbridge.functions.text import normalize_match_key
from hourbridge.operators.digests import find_differing_ranges
from hourbridge.operators.joins import skew_join
from hourbridge.plans.ledger.posting import build_retractions
from hourbridge.plans.mirrors.tombstones import new_tombstones
from hourbridge.plans.planning.replanning import (
    sum_story_hours_per_order,
    with_estimates,
)
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables


def scan_live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct time entry ids in the latest run, including those of rejected records."""
    records = read_records(
        filter_latest_run(Tables(spark, data_dir).feed_pages, TIME_ENTRIES)
    )
    return get_listed_ids(records, TIME_ENTRIES).select("id").distinct()


def anti_join_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live entries missing from the latest run; the sync tombstones them if the run is ``trusted``.

    The result is exact, although only ids in ranges with differing digests are joined.
    """
    tables = Tables(spark, data_dir)
    records = stage(read_records(filter_latest_run(tables.feed_pages, TIME_ENTRIES)))
    trusted = lit(bool(get_trusted_run_dates(records, TIME_ENTRIES))).alias("trusted")
    listed_ids = get_listed_ids(records, TIME_ENTRIES).select("id")
    ranges = find_differing_ranges(tables.live_entries.select("id"), listed_ids, "id")
    missing = new_tombstones(ranges.keep(tables.time_entries), ranges.keep(listed_ids))
    return missing.select("id", "hours", "posted", trusted)


def semi_join_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates for linking: active employees whose email address matches an unlinked account."""
    tables = Tables(spark, data_dir)
    unlinked_emails = (
        tables.tracker_users.filter("employee_id = 0")
        .select(normalize_match_key("mail").alias("address"))
        .distinct()
    )
    active_employees = tables.employees.filter("NOT dismissed").withColumn(
        "address", normalize_match_key("email")
    )
    candidates = skew_join(
        active_employees,
        unlinked_emails,
        "address",
        "left_semi",
        spread_by="employee_id",
    )
    return candidates.select("employee_id", "email", "user_name")


def join_pending_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted entries pending retraction, joined to their ledger rows (null if already removed)."""
    tables = Tables(spark, data_dir)
    pending = build_retractions(tables).select("id", "ledger_id")
    postings = skew_join(
        pending, tables.work_ledger, "ledger_id", "left", spread_by="id"
    )
    return postings.select("id", "ledger_id", "work_order_id", "work_date", "hours")


def sum_story_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum issue story points into unrounded hours per work order, including work order 0 and unknown work orders."""
    hours = sum_story_hours_per_order(
        Tables(spark, data_dir).issues.filter("work_order_id IS NOT NULL")
    )
    return hours.withColumn(
        "estimated_hours", zero_if_null("estimated_hours").cast(TOTAL_HOURS_TYPE)
    )


def filter_plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work orders that would be replanned, with their current and new planned hours."""
    tables = Tables(spark, data_dir)
    stale = with_estimates(tables.work_orders, tables.issues).filter("plan_stale")
    return stale.select(
        "work_order_id",
        "planned_hours",
        round_hours("estimated_hours").alias("new_planned_hours"),
    )
