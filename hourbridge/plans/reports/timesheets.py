"""Reports on timesheet completeness and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    weekday,
)

from hourbridge.functions.dates import (
    days_after,
    month_start,
    utc_date,
    week_start,
    working_days,
)
from hourbridge.functions.hours import TOTAL_HOURS_TYPE, total
from hourbridge.operators.joins import skew_join
from hourbridge.sources.tables import Tables

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekly_timesheets(
    spark: SparkSession, data_dir: str, *, weekly_hours: int = 40
) -> DataFrame:
    """Build each employee's weekly timesheet across all their accounts, with overtime and days over 24 hours."""
    tables = Tables(spark, data_dir)
    accounts = skew_join(
        tables.tracker_users,
        tables.employees,
        "employee_id",
        "left_semi",
        spread_by="id",
    )
    daily_totals = tables.live_entries.groupBy("user_id", "spent_on").agg(
        F.sum("hours").alias("hours")
    )
    weekday_aggs = (
        total("hours", weekday("spent_on") == index).alias(day)
        for index, day in enumerate(WEEKDAYS)
    )
    return (
        daily_totals.join(
            accounts.selectExpr("id AS user_id", "employee_id"), "user_id"
        )
        .groupBy("employee_id", week_start("spent_on"))
        .agg(*weekday_aggs, total("hours").alias("total_hours"))
        .withColumn(
            "overtime_hours",
            greatest(col("total_hours") - weekly_hours, lit(0)).cast(TOTAL_HOURS_TYPE),
        )
        .withColumn(
            "impossible_days", expr(" + ".join(f"int({day} > 24)" for day in WEEKDAYS))
        )
    )


def timesheet_gaps(
    spark: SparkSession, data_dir: str, *, min_working_days: int = 5
) -> DataFrame:
    """Find gaps of at least ``min_working_days`` working days between an account's logged days.

    The window runs over distinct dates, so its partitions are bounded by the number of days rather than entries.
    """
    logged_days = (
        Tables(spark, data_dir)
        .live_entries.filter("hours > 0")
        .select("user_id", "spent_on")
        .distinct()
    )
    next_logged_day = lead("spent_on").over(
        Window.partitionBy("user_id").orderBy("spent_on")
    )
    return (
        logged_days.select(
            "user_id",
            date_add("spent_on", 1).alias("gap_start"),
            date_sub(next_logged_day, 1).alias("gap_end"),
        )
        .withColumn("working_days", working_days("gap_start", "gap_end"))
        .filter(col("working_days") >= min_working_days)
    )


def late_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hours logged or edited after month end, per account and month."""
    is_logged_late = utc_date("created_on") > last_day("spent_on")
    is_edited_late = utc_date("updated_on") > last_day("spent_on")
    entries = Tables(spark, data_dir).live_entries
    return entries.groupBy("user_id", month_start("spent_on")).agg(
        count("*").alias("entries"),
        total("hours").alias("hours"),
        total("hours", is_logged_late).alias("late_hours"),
        total("hours", is_edited_late & ~is_logged_late).alias("edited_hours"),
        F.max(days_after("created_on", "spent_on")).alias("max_lag_days"),
    )
