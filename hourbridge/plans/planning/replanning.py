"""Reconcile each work order's planned hours with the story points of its issues."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, floor, lit, when

from hourbridge.functions.hours import (
    HOURS_TYPE,
    HOURS_PER_POINT,
    zero_if_null,
    format_hours,
    story_points_to_hours,
    round_hours,
)
from hourbridge.functions.notes import format_plan_note
from hourbridge.sources.storage import resolve_output_folder
from hourbridge.sources.tables import Tables

# Note dates come from an argument rather than the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 2, 1)

# The legacy rules store planned hours in 16 bits and limit them to three characters in notes.
LEGACY_MAX_PLAN = 32_767
LEGACY_MAX_NOTED = 999


def sum_story_hours_per_order(
    issues: DataFrame, hours_per_point: Decimal = HOURS_PER_POINT
) -> DataFrame:
    """Sum story points per work_order_id and convert them to unrounded ``estimated_hours``."""
    hours = story_points_to_hours(F.sum("story_points"), hours_per_point)
    return issues.groupBy("work_order_id").agg(hours.alias("estimated_hours"))


def with_estimates(
    work_orders: DataFrame,
    issues: DataFrame,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Add unrounded ``estimated_hours`` (0 for work orders without issues) and the ``plan_stale`` flag.

    A plan is stale when the estimate is positive and its rounded value differs from the planned
    hours. Plans are not reset when story points drop to zero.
    """
    estimate = zero_if_null("estimated_hours")
    is_stale = (estimate > 0) & (round_hours(estimate) != zero_if_null("planned_hours"))
    estimated_orders = work_orders.join(
        sum_story_hours_per_order(issues, hours_per_point), "work_order_id", "left"
    )
    return estimated_orders.withColumns(
        {"estimated_hours": estimate, "plan_stale": is_stale}
    )


def update_stale_plans(
    tables: Tables, run_date: date, hours_per_point: Decimal = HOURS_PER_POINT
) -> DataFrame:
    """Update stale plans and prepend a note to their logs. Return all work orders with a ``changed`` flag."""
    is_stale = col("plan_stale")
    new_plan = round_hours("estimated_hours")
    note = format_plan_note(
        run_date, format_hours(zero_if_null("planned_hours")), format_hours(new_plan)
    )
    return with_estimates(tables.work_orders, tables.issues, hours_per_point).select(
        "work_order_id",
        when(is_stale, new_plan).otherwise(col("planned_hours")).alias("planned_hours"),
        when(is_stale, concat_ws("", note, "progress_log"))
        .otherwise(col("progress_log"))
        .alias("progress_log"),
        is_stale.alias("changed"),
    )


def reconcile_planned_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Aggregate story points into planned hours, overwrite stale plans and record each change in the log."""
    tables = Tables(spark, data_dir)
    work_orders = update_stale_plans(tables, run_date, hours_per_point)
    tables.store_marked(
        "work_orders", resolve_output_folder(spark, out_dir), work_orders, "changed"
    )
    return work_orders


def reconcile_planned_hours_legacy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply the legacy planning rules for comparison during a migration, and return the affected work orders.

    These rules compare unrounded hours, so a fractional estimate adds a note on every run.
    The note truncates the fraction and shows ``*`` above 999, and is dropped if the log is null.
    A plan above 32,767 cannot be stored and is reported as an overflow.
    """
    tables = Tables(spark, data_dir)
    estimate = col("estimated_hours")
    old_plan = zero_if_null("planned_hours")
    outcome = when(round_hours(estimate) > LEGACY_MAX_PLAN, "overflow").otherwise(
        "updated"
    )
    formatted_estimate = when(floor(estimate) > LEGACY_MAX_NOTED, "*").otherwise(
        format_hours(floor(estimate))
    )
    new_log = coalesce(
        concat(
            format_plan_note(run_date, format_hours(old_plan), formatted_estimate),
            "progress_log",
        ),
        lit(""),
    )
    is_updated = col("outcome") == "updated"
    work_orders = (
        with_estimates(tables.work_orders, tables.issues)
        .withColumn("outcome", when((estimate > 0) & (estimate != old_plan), outcome))
        .select(
            "work_order_id",
            when(is_updated, round_hours(estimate))
            .otherwise(col("planned_hours"))
            .cast(HOURS_TYPE)
            .alias("planned_hours"),
            when(is_updated, new_log)
            .otherwise(col("progress_log"))
            .alias("progress_log"),
            "outcome",
        )
    )
    tables.store_marked(
        "work_orders",
        resolve_output_folder(spark, out_dir),
        work_orders,
        "outcome = 'updated'",
    )
    return work_orders.filter("outcome IS NOT NULL")
