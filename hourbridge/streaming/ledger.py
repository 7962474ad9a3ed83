"""Streaming jobs that write to or monitor the ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourbridge.functions.hours import HOURS_TYPE, total
from hourbridge.operators.joins import narrow_to, build_key_range_filter, skew_join
from hourbridge.operators.keyed import delete_rows, latest_per_key
from hourbridge.plans.ledger.posting import get_max_ledger_id, build_new_postings
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import SCHEMAS
from hourbridge.streaming.runner import AVAILABLE_NOW, TriggerOptions, StreamJob
from hourbridge.streaming.sinks import AppendOnlyTable, UpsertTable

ALERT_PERCENTS = (80, 100, 150)
RESERVED_KEYS_ABOVE = 2**62
INITIAL_BATCH_ID = -1


def stream_post_to_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Post eligible entries as they arrive, exactly once even across restarts, and return the postings.

    The output work_ledger is seeded with a copy of the stored one. A late-arriving entry may reference any
    old key, so new keys are allocated from a much higher reserved range, fixed on the first start. The stream
    fails if an entry arrives with a reserved key that does not belong to its own posting.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    ledger_table = AppendOnlyTable(job.out / "work_ledger", SCHEMAS["work_ledger"])
    last_keys_dir = job.out / "last_keys"
    ledger_table.append(job.tables.work_ledger, INITIAL_BATCH_ID)

    def get_or_save_last_key(batch_id: int, compute_key: Callable[[], int]) -> int:
        return last_keys_dir.load_note(str(batch_id)) or last_keys_dir.save_note(
            str(batch_id), compute_key()
        )

    tables = job.tables
    base_id = get_or_save_last_key(
        INITIAL_BATCH_ID,
        lambda: max(
            RESERVED_KEYS_ABOVE,
            get_max_ledger_id(tables.work_ledger, tables.time_entries),
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = ledger_table.read(before=batch_id)
        last_id = last_keys_dir.load_note(str(batch_id - 1))
        reserved_refs_df = batch_df.filter(col("ledger_id") > base_id).selectExpr(
            "ledger_id", "id AS source_entry_id"
        )
        if not reserved_refs_df.isEmpty() and (
            conflict := delete_rows(
                reserved_refs_df, ledger_df, reserved_refs_df.columns
            ).first()
        ):
            raise ValueError(
                f"entry {conflict.source_entry_id} holds the reserved ledger key {conflict.ledger_id}"
            )

        unposted_df = batch_df.filter("NOT deleted AND NOT posted")
        # Ids increase over time, so a range filter lets the scan skip most of the ledger's files.
        id_range_filter = col("source_entry_id").between(
            *unposted_df.agg(F.min("id"), F.max("id")).first()
        )
        existing_df = narrow_to(
            ledger_df.filter(id_range_filter),
            unposted_df.selectExpr("id AS source_entry_id"),
        )
        batch_tables = job.tables.replace(
            time_entries=latest_per_key(unposted_df, ["id"], ["updated_on"]),
            work_ledger=existing_df,
        )
        postings_df = ledger_table.append(
            build_new_postings(batch_tables, last_id), batch_id
        )
        get_or_save_last_key(batch_id, lambda: last_id + postings_df.count())

    job.run(job.stream("time_entries"), process_batch)
    return ledger_table.read().filter(col("ledger_id") > base_id)


def stream_match_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile entries with their ledger rows as both arrive, and report mismatched hours or dates.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep both tables in
    executor state indefinitely and send all of an entry's rows to one task, so state is stored in
    narrow Parquet tables instead. A ledger row is buffered only until its entry arrives.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    entries_table = AppendOnlyTable(
        job.out / "seen_entries",
        f"entry_id bigint, hours {HOURS_TYPE}, spent_on date, claims bigint",
        sort_by="entry_id",
    )
    unmatched_table = UpsertTable.empty(
        job.out / "unmatched_rows",
        ["ledger_id"],
        f"entry_id bigint, ledger_id bigint, booked {HOURS_TYPE}, work_date date",
    )
    matches_table = AppendOnlyTable(
        job.out / "posting_matches",
        "ledger_id bigint, entry_id bigint, hours_difference decimal(13,4), same_date boolean, acknowledged boolean",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries_df = entries_table.append(
            batch_df.filter("ledger_id IS NULL"), batch_id
        )
        buffered_df = narrow_to(
            unmatched_table.read(before=batch_id), new_entries_df.select("entry_id")
        )
        new_postings_df = batch_df.filter("ledger_id IS NOT NULL").selectExpr(
            *buffered_df.columns, "false AS waited"
        )
        postings_df = stage(new_postings_df.union(buffered_df.selectExpr("*", "true")))
        in_range_df = entries_table.read(before=batch_id + 1).filter(
            build_key_range_filter(postings_df, "entry_id")
        )
        entries_df = narrow_to(in_range_df, postings_df.select("entry_id")).selectExpr(
            "*", "true AS matched"
        )
        joined_df = stage(
            skew_join(
                postings_df, entries_df, "entry_id", "left", spread_by="ledger_id"
            )
        )
        matches_df = joined_df.filter("matched").selectExpr(
            "ledger_id",
            "entry_id",
            "CAST(hours - ifnull(booked, 0) AS decimal(13,4)) AS hours_difference",
            "work_date <=> spent_on AS same_date",
            "claims <=> ledger_id AS acknowledged",
        )
        unmatched_changes_df = joined_df.filter("waited = (matched IS TRUE)")
        run_concurrently(
            spark,
            lambda: matches_table.append(matches_df, batch_id),
            lambda: unmatched_table.upsert(
                unmatched_changes_df, batch_id, remove_if="waited"
            ),
        )

    entry_stream = job.stream("time_entries").selectExpr(
        "id AS entry_id", "hours", "spent_on", "IF(posted, ledger_id, NULL) AS claims"
    )
    ledger_stream = job.stream("work_ledger").selectExpr(
        "source_entry_id AS entry_id", "ledger_id", "hours AS booked", "work_date"
    )
    job.run(
        entry_stream.unionByName(
            ledger_stream.filter("entry_id IS NOT NULL"), allowMissingColumns=True
        ),
        process_batch,
    )
    return matches_table.read()


def stream_overrun_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain open alerts for work orders whose booked hours reach 80, 100 or 150 percent of planned hours.

    An alert is cleared when negative bookings bring the total back below its threshold.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    booked_hours_df = (
        job.stream("work_ledger")
        .groupBy("work_order_id")
        .agg(total("hours").alias("booked_hours"))
    )

    def explode_thresholds(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(
            job.tables.work_orders.filter("planned_hours > 0"), "work_order_id"
        ).selectExpr(
            "work_order_id",
            f"explode(array{ALERT_PERCENTS}) AS threshold",
            f"CAST(planned_hours AS {HOURS_TYPE}) AS planned_hours",
            "booked_hours",
        )

    alerts_table = UpsertTable.empty(
        job.out / "overrun_alerts",
        ["work_order_id", "threshold"],
        explode_thresholds(booked_hours_df).schema,
    )

    def process_batch(changed_totals_df: DataFrame, batch_id: int) -> None:
        alerts_table.upsert(
            explode_thresholds(changed_totals_df),
            batch_id,
            remove_if="100 * booked_hours < threshold * planned_hours",
        )

    job.run_updates(booked_hours_df, process_batch)
    return alerts_table.read()
