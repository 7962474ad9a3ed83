"""Rebuild the time entry mirror from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_max

from hourbridge.feeds.completeness import get_trusted_run_dates
from hourbridge.feeds.pages import filter_by_feeds
from hourbridge.feeds.records import FEED_ORDER, accepted, quarantine, read_records
from hourbridge.feeds.specs import TIME_ENTRIES
from hourbridge.functions.dates import date_array
from hourbridge.functions.hours import zero_if_null
from hourbridge.operators.keyed import latest_per_key
from hourbridge.plans.ledger.posting import count_ledger_rows_per_entry
from hourbridge.plans.mirrors.tombstones import collect_runs_per_entry
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def rebuild_entry_mirror(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the time entry mirror from landed runs alone, recovering posting flags from the ledger.

    Each entry takes its latest accepted values. It is marked deleted if missing from a later trusted
    run, and posted if exactly one ledger row references it; ``ledger_rows`` identifies ambiguous matches.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    records = stage(
        read_records(filter_by_feeds(tables.feed_pages, TIME_ENTRIES), TIME_ENTRIES)
    )
    trusted_dates, _ = run_concurrently(
        spark,
        lambda: get_trusted_run_dates(records, TIME_ENTRIES),
        lambda: quarantine(records, output_folder),
    )

    order_columns = ["run_date", *FEED_ORDER]
    latest_records = latest_per_key(
        accepted(records, TIME_ENTRIES).select(
            "id", *TIME_ENTRIES.values, *order_columns
        ),
        ["id"],
        order_columns,
    )
    last_missing_date = array_max(array_except(date_array(trusted_dates), "listed_in"))
    ledger_counts = count_ledger_rows_per_entry(tables.work_ledger)
    mirror = (
        latest_records.join(collect_runs_per_entry(records), "id")
        .join(ledger_counts, "id", "left")
        .withColumn("last_lacking", last_missing_date)
        .selectExpr(
            "id",
            *TIME_ENTRIES.values,
            "(last_lacking > run_date) IS TRUE AS deleted",
            "ledger_rows <=> 1 AS posted",
            "IF(ledger_rows = 1, booked_as, 0) AS ledger_id",
            "false AS retracted",
        )
    )
    written_mirror = output_folder.write("time_entries", mirror)
    return written_mirror.join(ledger_counts, "id", "left").select(
        *mirror.columns, zero_if_null("ledger_rows").alias("ledger_rows")
    )
