"""Test time entry risk rankings against auditor-provided labels."""

from statistics import mean

import numpy as np

from hourbridge.plans.models.reviews import predict_review_verdicts
from hourbridge.plans.models.suspects import score_suspect_entries
from tests.builders import entry, read_table, write_tables
from tests.support import index_by_key


def test_holdout_labels_are_predicted_without_leakage(spark, samples, tmp_path):
    tables = {
        name: read_table(samples / "sf0.1", name)
        for name in ("time_entries", "entry_reviews")
    }
    flipped = [
        row if row["entry_id"] % 5 else row | {"wrong": not row["wrong"]}
        for row in tables["entry_reviews"]
    ]

    predictions = index_by_key(
        predict_review_verdicts(spark, str(samples / "sf0.1")), "id"
    )
    flipped_predictions = index_by_key(
        predict_review_verdicts(
            spark, write_tables(tmp_path, **tables | {"entry_reviews": flipped})
        ),
        "id",
    )

    holdout_rows = [row for row in predictions.values() if row["held_out"]]
    positive_scores, negative_scores = (
        [row["risk"] for row in holdout_rows if row["wrong"] is label]
        for label in (True, False)
    )
    assert (
        mean(
            positive > negative
            for positive in positive_scores
            for negative in negative_scores
        )
        > 0.8
    )
    assert all(
        abs(flipped_predictions[key]["risk"] - row["risk"]) < 1e-5
        for key, row in predictions.items()
    )
    assert predictions.keys() == {
        row["id"] for row in tables["time_entries"] if not row["deleted"]
    }
    unposted = sorted(
        (row for row in predictions.values() if not row["posted"]),
        key=lambda row: (-row["risk"], row["id"]),
    )
    assert [row["review_rank"] for row in unposted] == list(range(1, len(unposted) + 1))


def test_reason_identifies_predictive_feature_and_is_null_without_reviews(
    spark, tmp_path
):
    entries = [
        entry(key, hours=45 if key % 4 == 0 else 2, posted=key < 90)
        for key in range(1, 94)
    ]
    reviews = [
        dict(entry_id=key, reviewed_on=None, wrong=key % 4 == 0)
        for key in [*range(1, 90), 999]
    ]

    trained_df = predict_review_verdicts(
        spark, write_tables(tmp_path / "a", time_entries=entries, entry_reviews=reviews)
    )
    untrained_df = predict_review_verdicts(
        spark, write_tables(tmp_path / "b", time_entries=entries)
    )

    assert index_by_key(
        trained_df.filter("risk > 0.5 AND NOT posted"), "id", "review_rank", "reason"
    ) == {92: (1, "hours")}
    assert set(index_by_key(untrained_df, "id", "risk", "reason").values()) == {
        (0.5, None)
    }


def test_anomaly_scores_correlate_with_unseen_labels(spark, samples, tmp_path):
    tables = {
        name: read_table(samples / "sf0.1", name) for name in ("time_entries", "issues")
    }
    labels = index_by_key(
        read_table(samples / "sf0.1", "entry_reviews"), "entry_id", "wrong"
    )
    # Only unposted entries are scored, so mark the reviewed entries as unposted for this test.
    entries = [
        row | {"posted": row["id"] not in labels} for row in tables["time_entries"]
    ]

    scored_df = score_suspect_entries(
        spark, write_tables(tmp_path, **tables | {"time_entries": entries})
    )

    scores = index_by_key(scored_df, "id", "score")
    positive_scores, negative_scores = (
        [scores[key] for key in scores if labels[key] is label]
        for label in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.6
