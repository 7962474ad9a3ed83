"""Predict hours per issue from story points and forecast weekly hours from history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from hourbridge.functions.hours import zero_if_null, total
from hourbridge.operators.joins import skew_join
from hourbridge.plans.models import FITTED_DIGITS, is_held_out
from hourbridge.plans.planning.tracking import with_actual_hours
from hourbridge.sources.storage import stage, stage_with_metrics
from hourbridge.sources.tables import Tables

# Shrink each group's effect towards zero, as if it had this many extra issues with zero residual.
SHRINKAGE = 5
# Decimal places beyond this precision vary with task completion order.
REPORTED_DIGITS = 11

DEFAULT_ORIGIN = date(2023, 11, 6)
BASELINE_WEEKS = 8
# Each week's weight relative to the following week, and the fraction of the fitted trend to extrapolate.
WEEKLY_DISCOUNT = 0.94
TREND_DAMPING = 0.5


def fit_hours_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``hours = hours_at_one_point * points ^ exponent`` by log-log least squares.

    The fixed planning rule corresponds to ``hours_at_one_point = 8`` and ``exponent = 1``.
    """
    tables = Tables(spark, data_dir)
    issues_with_hours = with_actual_hours(
        tables.issues.filter("story_points > 0"), tables.live_entries
    ).filter("actual_hours > 0")
    fit_exprs = {
        "hours_at_one_point": "exp(regr_intercept(y, x))",
        "exponent": "regr_slope(y, x)",
        "rms_log_error": "sqrt(greatest(0, var_pop(y) - regr_slope(y, x) * covar_pop(y, x)))",
    }
    select_exprs = (
        f"IF(min(x) < max(x), round({expr}, {REPORTED_DIGITS}), NULL) AS {name}"
        for name, expr in fit_exprs.items()
    )
    return issues_with_hours.selectExpr(
        "ln(story_points) AS x", "ln(actual_hours) AS y"
    ).selectExpr("count(*) AS issues", *select_exprs)


def predict_issue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each estimated issue's hours from its story points and its work order.

    Log hours are modelled as linear in log points, plus a regularized effect per story point value and
    per work order. Effects are joined back as DataFrames, so there is no limit on their cardinality.
    Predictions are clipped to the range of hours in the training data.
    """
    tables = Tables(spark, data_dir)
    issues, metrics = stage_with_metrics(
        with_actual_hours(tables.issues.filter("story_points > 0"), tables.live_entries)
        .withColumns(
            {
                "held_out": is_held_out("id"),
                "actual_hours": zero_if_null("actual_hours"),
            }
        )
        .selectExpr(
            "*",
            "ln(story_points) AS x",
            "IF(NOT held_out AND actual_hours > 0, ln(actual_hours), NULL) AS y",
        ),
        slope=F.expr(
            f"round(IF(regr_sxx(y, x) > 1e-12, regr_slope(y, x), 0), {FITTED_DIGITS})"
        ),
        mean_x=F.expr(f"round(regr_avgx(y, x), {FITTED_DIGITS})"),
        mean_y=F.expr(f"round(avg(y), {FITTED_DIGITS})"),
        least=F.min("y"),
        most=F.max("y"),
    )
    slope, mean_x, mean_y, min_y, max_y = (
        lit(metrics[name]).cast("double")
        for name in ("slope", "mean_x", "mean_y", "least", "most")
    )

    scored = issues.withColumn("fitted", mean_y + slope * (col("x") - mean_x))
    for group_column in ("story_points", "work_order_id"):
        effect_expr = F.expr(
            f"round(sum(y - fitted) / (count(y) + {SHRINKAGE}), {FITTED_DIGITS}) AS effect"
        )
        effects = stage(scored.groupBy(group_column).agg(effect_expr))
        joined = skew_join(
            scored, effects, group_column, "left", spread_by="id", keys_from=issues
        )
        scored = joined.withColumn("fitted", F.expr("fitted + ifnull(effect, 0)")).drop(
            "effect"
        )
    predicted = exp(greatest(min_y, least(max_y, "fitted")))
    return scored.select(
        "id", "held_out", "actual_hours", predicted.alias("predicted_hours")
    )


def forecast_weekly_hours(
    spark: SparkSession, data_dir: str, *, origin: date = DEFAULT_ORIGIN, weeks: int = 4
) -> DataFrame:
    """Forecast weekly hours per activity starting at ``origin``, alongside actual hours and a baseline.

    The model is a damped linear trend, fitted by weighted least squares with higher weights on recent weeks.
    Weeks without entries are filled with 0. The baseline is the mean of the last eight weeks.
    """
    week = floor(datediff("spent_on", lit(origin)) / 7).cast("int").alias("week")
    weekly_hours = (
        Tables(spark, data_dir)
        .live_entries.groupBy("activity_id", week)
        .agg(total("hours").alias("hours"))
    )
    activity_window = Window.partitionBy("activity_id")
    covered_weeks = sequence(
        "week", lead("week", default=weeks).over(activity_window.orderBy("week")) - 1
    )
    series = (
        weekly_hours.filter(col("week") < weeks)
        .withColumn("covers", covered_weeks)
        .selectExpr("activity_id", "hours", "posexplode(covers) AS (idle, week)")
        .withColumn("hours", F.expr("IF(idle = 0, hours, 0)"))
    )

    x, y = col("week"), col("hours")
    weight = when(x < 0, F.pow(lit(WEEKLY_DISCOUNT), -x))

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(weight * value).over(activity_window),
            F.sum(weight).over(activity_window),
        )

    centred = series.withColumns(
        {
            "dx": x - weighted_mean(x),
            "level": weighted_mean(y),
            "history": count(weight).over(activity_window),
        }
    )
    dx, level = col("dx"), col("level")
    slope = when(
        col("history") > 1,
        try_divide(weighted_mean(dx * (y - level)), weighted_mean(dx * dx)),
    ).otherwise(0)
    recent_hours = F.sum(when(x.between(-BASELINE_WEEKS, -1), y)).over(activity_window)
    return (
        centred.filter("history > 0")
        .select(
            "activity_id",
            date_add(lit(origin), x * 7).alias("week_start"),
            y.alias("actual_hours"),
            (recent_hours.cast("double") / BASELINE_WEEKS).alias("baseline_hours"),
            greatest(lit(0.0), level + TREND_DAMPING * slope * dx).alias(
                "forecast_hours"
            ),
        )
        .filter(col("week_start") >= origin)
    )
