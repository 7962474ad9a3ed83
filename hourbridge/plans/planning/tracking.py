"""Compare booked and logged hours with plans and estimates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lead,
    lit,
    when,
)

from hourbridge.functions.dates import week_start
from hourbridge.functions.hours import (
    HOURS_TYPE,
    TOTAL_HOURS_TYPE,
    zero_if_null,
    story_points_to_hours,
    total,
)
from hourbridge.operators.quantiles import compute_exact_quantiles
from hourbridge.plans.ledger.posting import get_postable_entries
from hourbridge.plans.planning.replanning import with_estimates
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables

# An issue's estimate is considered accurate if its actual hours are within this relative tolerance.
ESTIMATE_TOLERANCE = Decimal("0.25")


def with_actual_hours(issues: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``actual_hours``, the total hours logged per issue, or null for issues without entries."""
    actuals = entries.groupBy(col("issue_id").alias("id")).agg(
        total("hours").alias("actual_hours")
    )
    return issues.join(actuals, "id", "left")


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned, estimated, booked and pending hours for each work order."""
    tables = Tables(spark, data_dir)
    booked = tables.work_ledger.selectExpr("work_order_id", "hours AS booked_hours")
    pending = get_postable_entries(tables).selectExpr(
        "work_order_id", "hours AS pending_hours"
    )
    actuals = (
        booked.unionByName(pending, allowMissingColumns=True)
        .groupBy("work_order_id")
        .agg(
            total("booked_hours").alias("booked_hours"),
            total("pending_hours").alias("pending_hours"),
        )
    )
    return (
        with_estimates(tables.work_orders, tables.issues)
        .join(actuals, "work_order_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("planned_hours", "booked_hours", "pending_hours")
            }
        )
        .withColumn(
            "remaining_hours",
            expr("planned_hours - booked_hours - pending_hours").cast(TOTAL_HOURS_TYPE),
        )
        .selectExpr(
            "work_order_id",
            f"CAST(planned_hours AS {HOURS_TYPE}) AS planned_hours",
            f"CAST(estimated_hours AS {TOTAL_HOURS_TYPE}) AS estimated_hours",
            "booked_hours",
            "pending_hours",
            "remaining_hours",
            """CASE WHEN planned_hours <= 0 THEN 'unplanned' WHEN remaining_hours < 0 THEN 'over'
                    ELSE 'within' END AS status""",
            "plan_stale",
        )
    )


def work_order_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly burndown of booked against planned hours per work order, including idle weeks.

    The window runs over weekly aggregates, so its partitions are bounded by the number of weeks.
    """
    tables = Tables(spark, data_dir)
    weekly_totals = (
        tables.work_ledger.filter("work_date IS NOT NULL")
        .groupBy("work_order_id", week_start("work_date"))
        .agg(total("hours").alias("hours"))
        .join(
            tables.work_orders.select("work_order_id", "planned_hours"), "work_order_id"
        )
    )
    work_order_window = Window.partitionBy("work_order_id").orderBy("week_start")
    weeks_to_next = (
        datediff(lead("week_start").over(work_order_window), "week_start") / 7
    )
    running_totals = (
        weekly_totals.withColumn(
            "cumulative_hours",
            F.sum("hours").over(work_order_window).cast(TOTAL_HOURS_TYPE),
        )
        .withColumn("idle_weeks", coalesce(weeks_to_next.cast("int") - 1, lit(0)))
        .withColumn(
            "remaining_hours",
            expr("planned_hours - cumulative_hours").cast(TOTAL_HOURS_TYPE),
        )
        .withColumn(
            "overruns", count_if(col("remaining_hours") < 0).over(work_order_window)
        )
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, idle_weeks)) AS idle"
    ).selectExpr(
        "work_order_id",
        "date_add(week_start, 7 * idle) AS week_start",
        "IF(idle = 0, hours, 0) AS hours",
        "cumulative_hours",
        "remaining_hours",
        "(idle = 0 AND remaining_hours < 0 AND overruns = 1) IS TRUE AS first_overrun",
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimates at the fixed hours-per-point rate with actual hours, grouped by story points."""
    tables = Tables(spark, data_dir)
    issues_with_actuals = with_actual_hours(
        tables.issues.filter("story_points > 0"), tables.live_entries
    )
    histogram = stage(
        issues_with_actuals.filter("actual_hours IS NOT NULL")
        .groupBy("story_points", "actual_hours")
        .count()
    )

    actual = col("actual_hours")
    issue_count = col("count")
    estimate = story_points_to_hours("story_points")
    summary = histogram.groupBy("story_points").agg(
        F.sum(issue_count).alias("issues"),
        total(actual * issue_count).alias("total_hours"),
        F.sum(
            when(actual < estimate * (1 - ESTIMATE_TOLERANCE), issue_count).otherwise(0)
        ).alias("under_estimate"),
        F.sum(
            when(actual > estimate * (1 + ESTIMATE_TOLERANCE), issue_count).otherwise(0)
        ).alias("over_estimate"),
    )
    quantiles = compute_exact_quantiles(
        histogram,
        "story_points",
        "actual_hours",
        "count",
        {"median_hours": 50, "p90_hours": 90},
    )
    return summary.join(quantiles, "story_points").select(
        "story_points",
        "issues",
        "total_hours",
        "median_hours",
        "p90_hours",
        "under_estimate",
        "over_estimate",
    )
