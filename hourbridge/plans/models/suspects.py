"""Anomaly scoring of time entries against their account's history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    map_from_arrays,
    pmod,
    signum,
    stddev_pop,
    unix_seconds,
    weekday,
)

from hourbridge.functions.dates import SECONDS_PER_DAY, days_after
from hourbridge.functions.text import distinct_words
from hourbridge.operators.joins import skew_join
from hourbridge.operators.numbering import number_rows
from hourbridge.operators.sizing import repartition_if_small
from hourbridge.plans.models import FITTED_DIGITS
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables

# Pseudo-count for smoothing an account's feature frequencies towards the global distribution.
PRIOR_ENTRIES = 10


def score_suspect_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unposted entries by how far they deviate from their account's history.

    A feature value's likelihood is its smoothed frequency in the account's other live entries. The
    features are binned hours, weekend flag, logging delay and time of day, work order, activity and
    comment words. Each feature's negative log-likelihood is converted to a z-score across unposted
    entries and clipped at zero. ``score`` is the L2 norm of these z-scores, and ``reason`` is the
    feature with the largest one. Returns review_rank, id, user_id, hours, score and reason.
    """
    tables = Tables(spark, data_dir)
    entries = skew_join(
        repartition_if_small(tables.live_entries),
        tables.issue_orders,
        "issue_id",
        "left",
        spread_by="id",
    )
    features = entries.select(
        "id",
        "user_id",
        "hours",
        "posted",
        explode(_build_feature_map()).alias("aspect", "traits"),
    )
    features = features.withColumn("trait", explode("traits")).drop("traits")
    feature_counts, entry_counts, unposted_features, total_entries = run_concurrently(
        spark,
        partial(
            stage,
            features.groupBy("user_id", "aspect", "trait").agg(count("*").alias("own")),
        ),
        partial(
            stage,
            tables.live_entries.groupBy("user_id").agg(count("*").alias("logged")),
        ),
        partial(stage, features.filter("NOT posted")),
        tables.live_entries.count,
    )

    enriched = unposted_features
    for counts in (
        feature_counts,
        entry_counts,
        feature_counts.groupBy("aspect", "trait").agg(F.sum("own").alias("anyone")),
    ):
        enriched = skew_join(
            enriched,
            counts,
            counts.columns[:-1],
            spread_by="id",
            keys_from=unposted_features,
        )
    likelihood = f"(own - 1 + {PRIOR_ENTRIES} * anyone / {total_entries}) / (logged - 1 + {PRIOR_ENTRIES})"
    feature_scores = stage(
        enriched.groupBy("id", "user_id", "hours", "aspect").agg(
            expr(f"avg(-ln({likelihood})) AS surprise")
        )
    )

    feature_stats = feature_scores.groupBy("aspect").agg(
        avg("surprise").alias("usual"), stddev_pop("surprise").alias("spread")
    )
    clipped_z_score = f"round(greatest(0, surprise - usual) / greatest(spread, 1e-3), {FITTED_DIGITS})"
    scored = (
        feature_scores.join(broadcast(feature_stats), "aspect")
        .withColumn("excess", expr(clipped_z_score))
        .groupBy("id", "user_id", "hours")
        .agg(
            expr(f"round(sqrt(sum(excess * excess)), {FITTED_DIGITS}) AS score"),
            expr(
                "max_by(aspect, struct(excess, aspect)) FILTER (WHERE excess > 0) AS reason"
            ),
        )
    )
    ranked, _ = number_rows(scored, desc("score"), "id")
    return ranked.withColumnRenamed("row_no", "review_rank")


def _build_feature_map() -> Column:
    """Build a map column from each feature name to an array of its values. Numeric amounts use log2 bins."""

    def signed_log2_bin(amount: Column) -> Column:
        return signum(amount) * ceil(log2(F.abs(amount) + 1))

    scalar_features = {
        "hours": signed_log2_bin(col("hours")),
        "weekend": weekday("spent_on") >= 5,
        "delay": signed_log2_bin(days_after("created_on", "spent_on")),
        "time_of_day": floor(
            pmod(unix_seconds("created_on"), SECONDS_PER_DAY) * 6 / SECONDS_PER_DAY
        ),
        "work_order": coalesce("work_order_id", lit(0)),
        "activity": col("activity_id"),
    }
    features = {
        name: array(value.cast("string")) for name, value in scalar_features.items()
    }
    features["wording"] = distinct_words("comments")
    return map_from_arrays(lit(list(features)), array(*features.values()))
