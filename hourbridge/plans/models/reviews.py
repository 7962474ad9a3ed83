"""Predict which entries auditors would flag as incorrect, based on past review verdicts."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    ceil,
    col,
    count,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    transform,
    try_divide,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from hourbridge.functions.dates import SECONDS_PER_DAY, days_after
from hourbridge.functions.text import fingerprint, normalize_comment
from hourbridge.operators.joins import skew_join
from hourbridge.operators.numbering import number_rows
from hourbridge.plans.models import FITTED_DIGITS, is_held_out
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables

NUM_BINS = 12
REGULARIZATION_STRENGTH = 2.0


def predict_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on ``entry_reviews`` and rank unposted entries by their risk of failing review.

    Each feature, such as hours, logging delay or the activity's frequency for the account, is binned, and a
    logistic regression learns one weight per bin. Held-out ids and undecided reviews are excluded from
    training. Returns each live entry's id, posted, held_out, the ``wrong`` label if available, ``risk``,
    ``reason`` (the feature that increases the risk most) and, for unposted entries, review_rank.
    Reviews are biased towards suspicious entries, so the risk is conditional on being selected for review.
    """
    tables = Tables(spark, data_dir)
    labels = tables.entry_reviews.selectExpr("entry_id AS id", "wrong")
    features = _build_binned_features()
    clamped_bins = (
        least(greatest(bin_index.cast("int"), lit(0)), lit(NUM_BINS - 1))
        for bin_index in features.values()
    )
    one_hot_indices = array(
        *(
            bin_index + NUM_BINS * feature_index
            for feature_index, bin_index in enumerate(clamped_bins)
        )
    ).alias("slots")
    encoded_entries = _with_context_aggregates(tables.time_entries).select(
        "id", "deleted", "posted", one_hot_indices
    )
    entries = stage(
        encoded_entries.join(labels, "id", "left").withColumn(
            "held_out", is_held_out("id")
        )
    )

    base_log_odds, weights = _fit_risk_model(
        entries.filter("wrong IS NOT NULL AND NOT held_out"), len(features)
    )
    contributions = transform("slots", lambda index: lit(weights)[index])
    odds = exp(
        aggregate(
            "effects", lit(base_log_odds), lambda acc, contribution: acc + contribution
        )
    )
    top_feature = element_at(
        lit(list(features)), array_position("effects", array_max("effects")).cast("int")
    )
    scored = (
        entries.filter("NOT deleted")
        .withColumn("effects", contributions)
        .select(
            "id",
            "posted",
            "held_out",
            "wrong",
            F.round(odds / (1 + odds), FITTED_DIGITS).alias("risk"),
            when(array_max("effects") > 0, top_feature).alias("reason"),
        )
    )
    ranked, _ = number_rows(scored.filter("NOT posted"), desc("risk"), "id")
    ranked = ranked.withColumnRenamed("row_no", "review_rank")
    return scored.filter("posted").unionByName(ranked, allowMissingColumns=True)


def _with_context_aggregates(entries: DataFrame) -> DataFrame:
    """Join each entry to aggregates by content fingerprint, account, account and activity, and issue."""
    content_hash = fingerprint(
        "user_id", "issue_id", "spent_on", "hours", normalize_comment("comments")
    ).alias("work")
    base_entries = entries.select(
        "*", content_hash, (normalize_comment("comments") == "").alias("silent")
    )
    base_entries = stage(base_entries.drop("comments", "user_name", "activity_name"))
    agg_specs = (
        (["work"], ["count(*) AS copies", "min(id) AS first_copy"]),
        (["user_id"], ["count(*) AS logged"]),
        (["user_id", "activity_id"], ["count(*) AS logged_alike"]),
        (
            ["issue_id"],
            ["sum(unix_date(spent_on)) AS issue_days", "count(*) AS issue_entries"],
        ),
    )
    enriched = base_entries
    for keys, agg_exprs in agg_specs:
        summary = base_entries.groupBy(*keys).agg(*map(expr, agg_exprs))
        enriched = skew_join(
            enriched, summary, keys, spread_by="id", keys_from=base_entries
        )
    return enriched


def _build_binned_features() -> dict[str, Column]:
    """Return the bin expression for each feature. Numeric amounts use log2 bins."""

    def log2_bin(amount: Column) -> Column:
        return ceil(log2(greatest(amount, lit(0)) + 1))

    hours = col("hours")
    delay = days_after("created_on", "spent_on")
    others_mean_day = try_divide(
        col("issue_days") - unix_date("spent_on"), col("issue_entries") - 1
    )
    weeks_after_others = (unix_date("spent_on") - others_mean_day) / 7
    # Issues with many entries, such as overhead, are ongoing and never count as finished.
    is_bounded_issue = col("issue_entries") < 100
    return {
        "hours": log2_bin(2 * hours),
        "no_comment": when(col("silent"), log2_bin(hours)).otherwise(0),
        "sent_twice": when(col("copies") == 1, 0)
        .when(col("id") == col("first_copy"), 1)
        .otherwise(2),
        "delay": when(delay < 0, 0).otherwise(1 + log2_bin(delay)),
        "time_of_day": floor(
            pmod(unix_seconds("created_on"), SECONDS_PER_DAY) * 6 / SECONDS_PER_DAY
        ),
        "weekend": weekday("spent_on") >= 5,
        "unusual_activity": floor(log2(col("logged") / col("logged_alike"))),
        "finished_issue": when(
            is_bounded_issue, log2_bin(weeks_after_others)
        ).otherwise(0),
    }


def _fit_risk_model(
    train_entries: DataFrame, num_features: int
) -> tuple[float, list[float]]:
    """Fit the model and return the mean log odds of the training entries and the mean-centred bin weights."""
    num_positives, num_examples = train_entries.agg(
        count_if("wrong"), count("*")
    ).first()
    if num_positives in (0, num_examples):
        return float(
            np.log((num_positives + 1) / (num_examples - num_positives + 1))
        ), [0.0] * (num_features * NUM_BINS)
    one_hot = expr(
        f"transform(sequence(0, {num_features * NUM_BINS - 1}), slot -> double(slots[slot DIV {NUM_BINS}] = slot))"
    )
    examples = train_entries.select(
        array_to_vector(one_hot).alias("features"),
        col("wrong").cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(examples)

    bin_frequencies = np.zeros((num_features, NUM_BINS))
    for index, bin_count in (
        train_entries.select(explode("slots")).groupBy("col").count().collect()
    ):
        bin_frequencies.flat[index] = bin_count / num_examples
    weights = model.coefficients.toArray().reshape(num_features, NUM_BINS)
    mean_weights = (weights * bin_frequencies).sum(axis=1, keepdims=True)
    centred_weights = np.round(weights - mean_weights, FITTED_DIGITS).ravel().tolist()
    return (
        round(model.intercept + float(mean_weights.sum()), FITTED_DIGITS),
        centred_weights,
    )
