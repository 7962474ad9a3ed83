"""Parse plan changes from free-text progress logs.

Each log is a single column value, so it is parsed within its row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    regexp_count,
    regexp_replace,
    struct,
)

from hourbridge.functions.hours import HOURS_TYPE, zero_if_null
from hourbridge.functions.notes import REPEATED_NOTE_PATTERN, parse_plan_changes
from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import resolve_output_folder
from hourbridge.sources.tables import Tables


def plan_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the plan change history from progress log notes.

    ``chain_broken`` flags a note whose old hours differ from the previous note's new hours,
    which indicates a manual change.
    """
    history_expr = """inline(transform(changes, (change, i) -> struct(
        change.note_no AS note_no, change.changed_on AS changed_on,
        change.old_hours AS old_hours, change.new_hours AS new_hours,
        (get(changes, i - 1).new_hours != change.old_hours) IS TRUE AS chain_broken)))"""
    work_orders = Tables(spark, data_dir).work_orders
    return work_orders.withColumn(
        "changes", parse_plan_changes("progress_log")
    ).selectExpr("work_order_id", history_expr)


def compact_progress_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate notes repeated by consecutive runs, keeping the oldest note in each sequence."""
    tables = Tables(spark, data_dir)
    duplicate_pattern = lit(REPEATED_NOTE_PATTERN)
    compacted = tables.work_orders.withColumns(
        {
            "progress_log": regexp_replace("progress_log", duplicate_pattern, lit("")),
            "notes_removed": zero_if_null(
                regexp_count("progress_log", duplicate_pattern)
            ),
        }
    )
    tables.store_marked(
        "work_orders",
        resolve_output_folder(spark, out_dir),
        compacted,
        "notes_removed > 0",
    )
    return compacted.drop("planned_hours")


def plan_as_of_work_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger row to its work order's plan as of the work date.

    The as-of lookup runs on one row per work order and day, so window partitions are bounded by the
    number of days rather than bookings. The results are then equi-joined back to the ledger.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["work_order_id", "work_date"]
    bookings = tables.work_ledger.select("ledger_id", *join_keys)

    # A work order without notes produces one row with a null date and its stored plan.
    notes = tables.work_orders.select(
        "work_order_id",
        struct(col("planned_hours").cast(HOURS_TYPE).alias("hours")).alias("stored"),
        explode_outer(parse_plan_changes("progress_log")).alias("note"),
    ).withColumn("work_date", col("note.changed_on"))
    daily_timeline = (
        notes.unionByName(
            bookings.select(*join_keys).dropna().distinct(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.min("note").alias("first_of_day"),
            F.max("note").alias("last_of_day"),
            F.max("stored").alias("stored"),
        )
    )

    work_order_window = Window.partitionBy("work_order_id")
    window_cols = {
        "in_force": F.max("last_of_day").over(work_order_window.orderBy("work_date")),
        "earliest": F.min("first_of_day").over(work_order_window),
        "stored": F.max("stored").over(work_order_window),
    }
    plans = (
        daily_timeline.withColumns(window_cols)
        .filter("stored IS NOT NULL")
        .selectExpr(
            *join_keys,
            """CASE WHEN in_force IS NOT NULL THEN 'note' WHEN earliest IS NOT NULL THEN 'before_first_note'
                    ELSE 'current' END AS basis""",
            "in_force.changed_on AS plan_since",
            "IF(in_force IS NOT NULL, in_force.new_hours, ifnull(earliest.old_hours, stored.hours)) AS plan_hours",
        )
    )
    bookings_with_plans = skew_join(
        bookings, plans, join_keys, "left", spread_by="ledger_id"
    )
    return bookings_with_plans.selectExpr(
        "ledger_id", "ifnull(basis, 'unknown') AS basis", "plan_since", "plan_hours"
    )
