"""Streaming jobs that process incoming time entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, unix_micros

from hourbridge.functions.dates import days_after
from hourbridge.functions.hours import total
from hourbridge.operators.keyed import delete_rows
from hourbridge.sources.storage import stage
from hourbridge.streaming.runner import AVAILABLE_NOW, TriggerOptions, StreamJob
from hourbridge.streaming.sinks import UpsertTable

LATE_AFTER_DAYS = 7
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
SESSION_KEY = ["user_id", "session_start"]


def stream_daily_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain non-deleted hours per work order and day. Late entries count toward the day the work was done.

    Each batch is pre-aggregated by issue and day before the join with issues, so no issue becomes a hot key.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    daily_key = ["work_order_id", "spent_on"]
    schema = "work_order_id bigint, spent_on date, entries bigint, hours decimal(22,4), late_entries bigint"
    table = UpsertTable.empty(job.out / "daily_hours", daily_key, schema)

    def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("entries").alias("entries"),
            total("hours").alias("hours"),
            F.sum("late_entries").alias("late_entries"),
        )

    def process_batch(entries_df: DataFrame, batch_id: int) -> None:
        deltas_df = stage(
            aggregate_totals(
                aggregate_totals(entries_df, "issue_id", "spent_on").join(
                    job.tables.issue_orders, "issue_id"
                ),
                *daily_key,
            )
        )
        affected_df = table.read(before=batch_id).join(
            deltas_df, daily_key, "left_semi"
        )
        table.upsert(
            aggregate_totals(affected_df.union(deltas_df), *daily_key), batch_id
        )

    is_late = (days_after("created_on", "spent_on") > LATE_AFTER_DAYS).cast("int")
    live_entries_df = job.stream("time_entries").filter("NOT deleted")
    job.run(
        live_entries_df.withColumns({"entries": lit(1), "late_entries": is_late}),
        process_batch,
    )
    return table.read()


def stream_logging_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's entries with a maximum gap of 30 minutes, to detect timesheets filled in bulk.

    A late entry may bridge two sessions, so each batch is merged with its users' existing sessions.
    Entries are pre-aggregated into 30-minute tumbling windows, which cannot contain a session gap. The
    window function's input is therefore bounded by elapsed time, however many entries a user logs.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    events_df = job.stream("time_entries").selectExpr(
        "user_id",
        "created_on AS session_start",
        "created_on AS session_end",
        "1 AS entries",
        "hours",
        "spent_on AS earliest_spent_on",
    )
    time_bucket = expr(
        f"unix_micros(session_start) - pmod(unix_micros(session_start), {SESSION_GAP_MICROS})"
    )
    schema = _merge_session_spans(events_df.withColumn("sitting", time_bucket)).schema
    sessions_table = UpsertTable.empty(
        job.out / "logging_sessions", SESSION_KEY, schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = stage(
            _merge_session_spans(batch_df.withColumn("sitting", time_bucket))
        )
        existing_df = sessions_table.read(before=batch_id).join(
            spans_df, "user_id", "left_semi"
        )
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            unix_micros("session_start") - unix_micros(max_previous_end)
            > SESSION_GAP_MICROS
        )
        flagged_df = existing_df.union(spans_df).withColumn("after_gap", is_new_session)
        merged_df = _merge_session_spans(
            flagged_df.withColumn("sitting", count_if("after_gap").over(user_window))
        )
        superseded_df = delete_rows(existing_df, merged_df, SESSION_KEY).withColumn(
            "entries", lit(0)
        )
        sessions_table.upsert(
            merged_df.subtract(existing_df).union(superseded_df),
            batch_id,
            remove_if="entries = 0",
        )

    job.run(events_df, process_batch)
    return sessions_table.read()


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    """Merge spans into one row per user_id and session group (the ``sitting`` column)."""
    merged_df = spans_df.groupBy("user_id", "sitting").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("entries").alias("entries"),
        total("hours").alias("hours"),
        F.min("earliest_spent_on").alias("earliest_spent_on"),
    )
    return merged_df.drop("sitting")
