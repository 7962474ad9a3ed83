"""Model tests: held-out accuracy, data leakage, reproducibility and degenerate input."""

import math
import random
from datetime import date, timedelta
from statistics import fmean, median, mode

import numpy as np
import pytest

from hourbridge.plans.models.activities import cluster_work_profiles, predict_activity
from hourbridge.plans.models.effort import (
    DEFAULT_ORIGIN,
    fit_hours_per_point,
    forecast_weekly_hours,
    predict_issue_hours,
)
from hourbridge.plans.models.identities import (
    build_labelled_pairs,
    learn_identity_matches,
    get_accounts_with_spellings,
)
from hourbridge.plans.models.suspects import score_suspect_entries
from hourbridge.sources.tables import Tables
from tests.builders import (
    LOGGED_AT,
    employee,
    entry,
    issue,
    read_table,
    user,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    index_by_key,
    records,
    settings,
    sql,
)

MODELS = (
    predict_issue_hours,
    predict_activity,
    forecast_weekly_hours,
    cluster_work_profiles,
    learn_identity_matches,
    score_suspect_entries,
)
INPUTS = ("time_entries", "issues", "tracker_users", "employees")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, samples):
    return str(samples / request.param)


@pytest.fixture
def small(samples):
    return str(samples / "sf0.01")


def write_modified_tables(data_dir, out_dir, table, get_overrides):
    tables = {name: read_table(data_dir, name) for name in INPUTS}
    return write_tables(
        out_dir, **tables | {table: [row | get_overrides(row) for row in tables[table]]}
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_is_invariant_to_row_order_and_partitioning(
    spark, small, tmp_path, model
):
    expected = records(model(spark, small))
    reversed_data = write_tables(
        tmp_path, **{name: read_table(small, name)[::-1] for name in INPUTS}
    )

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(model(spark, reversed_data), expected)


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_empty_and_messy_input(spark, messy, tmp_path, model):
    assert records(model(spark, write_tables(tmp_path))) == []
    assert records(
        model(
            spark,
            messy,
            **{"origin": date(2024, 1, 8)} if model is forecast_weekly_hours else {},
        )
    )


def test_fit_recovers_an_exact_power_law(spark, tmp_path):
    issues = [issue(points, 1, points) for points in (1, 4, 9)]
    data = write_tables(
        tmp_path,
        issues=issues,
        time_entries=[entry(key, key, hours=5 * math.isqrt(key)) for key in (1, 4, 9)],
    )

    assert tuple(fit_hours_per_point(spark, data).first()) == pytest.approx(
        (3, 5, 0.5, 0), abs=1e-7
    )


def test_issue_hours_model_beats_median_baseline(spark, sample):
    worked_issues = [
        row
        for row in predict_issue_hours(spark, sample).collect()
        if row.actual_hours > 0
    ]
    median_hours = float(
        median(row.actual_hours for row in worked_issues if not row.held_out)
    )

    def mean_abs_log_error(predict):
        return fmean(
            abs(math.log(predict(row) / float(row.actual_hours)))
            for row in worked_issues
            if row.held_out
        )

    assert mean_abs_log_error(
        lambda row: row.predicted_hours
    ) <= 0.9 * mean_abs_log_error(lambda row: median_hours)


def test_held_out_hours_do_not_leak_into_predictions(spark, small, tmp_path):
    modified = write_modified_tables(
        small,
        tmp_path,
        "time_entries",
        lambda row: {"hours": 77} if row["issue_id"] % 5 == 0 else {},
    )

    assert_same_rows(
        *(
            predict_issue_hours(spark, data).drop("actual_hours")
            for data in (small, modified)
        )
    )


def test_models_fit_one_example_and_return_nulls_without_training_data(spark, tmp_path):
    issues = [issue(1), issue(5, None, 9000)]
    one_example = write_tables(
        tmp_path / "one",
        issues=issues,
        time_entries=[entry(1, 1, hours=3, comments=None), entry(5, 5, activity_id=0)],
    )
    no_examples = write_tables(
        tmp_path / "none", issues=issues, time_entries=[entry(5, 5)]
    )

    assert index_by_key(
        predict_issue_hours(spark, one_example), "id", "predicted_hours"
    ) == pytest.approx({1: 3, 5: 3})
    assert index_by_key(
        predict_issue_hours(spark, no_examples), "id", "predicted_hours"
    ) == {1: None, 5: None}
    assert index_by_key(
        predict_activity(spark, one_example), "id", "predicted_activity_id"
    ) == {1: 9, 5: 9}
    assert index_by_key(
        predict_activity(spark, no_examples), "id", "predicted_activity_id"
    ) == {5: None}
    assert tuple(fit_hours_per_point(spark, no_examples).first()) == (
        1,
        None,
        None,
        None,
    )


def test_activity_accuracy_beats_majority_class_baseline_by_25_points(spark, sample):
    rows = predict_activity(spark, sample).collect()
    majority_class = mode(row.activity_id for row in rows if row.split == "train")
    held_out = [row for row in rows if row.split == "test"]

    assert (
        fmean(
            (row.predicted_activity_id == row.activity_id)
            - (row.activity_id == majority_class)
            for row in held_out
        )
        >= 0.25
    )


def test_held_out_activities_do_not_leak_into_predictions(spark, small, tmp_path):
    modified = write_modified_tables(
        small,
        tmp_path,
        "time_entries",
        lambda row: {"activity_id": 99} if row["id"] % 5 == 0 else {},
    )

    assert_same_rows(
        *(
            predict_activity(spark, data).select("id", "predicted_activity_id")
            for data in (small, modified)
        )
    )


def test_forecast_error_is_at_most_25_percent_above_baseline(spark, sample):
    forecast = forecast_weekly_hours(spark, sample)
    expected_sql = f"""
        SELECT activity_id, week_start, sum(if(spent_on - week_start BETWEEN 0 AND 6, hours, 0)) AS actual_hours,
               sum(if(origin - spent_on BETWEEN 1 AND 56, hours, 0)) / 8 AS baseline_hours
        FROM (SELECT *, DATE '{DEFAULT_ORIGIN}' AS origin, origin + unnest([0, 7, 14, 21]) AS week_start
              FROM time_entries WHERE NOT deleted)
        GROUP BY 1, 2 HAVING bool_or(spent_on < origin)"""

    assert_same_rows(forecast.drop("forecast_hours"), sql(sample, expected_sql))
    assert (
        forecast.selectExpr(
            "sum(abs(forecast_hours - actual_hours)) / sum(abs(baseline_hours - actual_hours))"
        ).first()[0]
        <= 1.25
    )


def test_future_hours_do_not_leak_into_forecast(spark, small, tmp_path):
    modified = write_modified_tables(
        small,
        tmp_path,
        "time_entries",
        lambda row: {"hours": 77} if row["spent_on"] >= DEFAULT_ORIGIN else {},
    )

    assert_same_rows(
        *(
            forecast_weekly_hours(spark, data).drop("actual_hours")
            for data in (small, modified)
        )
    )


def test_clusters_are_compact_and_converged(spark, sample):
    entry_filter = "NOT deleted AND activity_id <> 0 AND hours > 0"
    entries = sql(
        sample,
        f"SELECT user_id, activity_id, hours::DOUBLE AS h FROM time_entries WHERE {entry_filter}",
    )
    entries = (
        entries.to_pandas().groupby("user_id").filter(lambda group: len(group) >= 20)
    )
    hours = entries.pivot_table("h", "user_id", "activity_id", "sum", fill_value=0)
    profiles = hours.div(hours.sum(axis=1), axis=0).to_numpy()
    result = (
        cluster_work_profiles(spark, sample).orderBy("user_id").toArrow().to_pandas()
    )

    assert (
        dict(zip(result.user_id, result.entries))
        == entries.groupby("user_id").size().to_dict()
    )
    assert set(result.cluster) == set(range(5))
    centroids = np.array(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(result.distance, distances[result.index, result.cluster])
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("kinds", [1, 3])
def test_identical_profiles_share_a_cluster_with_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, kinds
):
    entries = [
        entry(key, user_id=key % 6, activity_id=1 + key % kinds, hours=1 + key % 6)
        for key in range(120)
    ]

    result = index_by_key(
        cluster_work_profiles(spark, write_tables(tmp_path, time_entries=entries)),
        "user_id",
        "cluster",
        "distance",
    )

    assert set(result.values()) == {(cluster, 0) for cluster in range(kinds)}
    assert all(result[key] == result[key % kinds] for key in range(6))


def test_distances_are_exact_for_high_cardinality_activities(spark, tmp_path):
    entries = [
        entry(key, user_id=key % 6, activity_id=2**40 + key, hours=1)
        for key in range(12_000)
    ]

    result = records(
        cluster_work_profiles(
            spark, write_tables(tmp_path, time_entries=entries), clusters=2
        )
    )

    cluster_sizes = np.bincount([row["cluster"] for row in result])
    assert index_by_key(result, "user_id", "entries") == dict.fromkeys(range(6), 2_000)
    for row in result:
        assert row["distance"] == pytest.approx(
            ((1 - 1 / cluster_sizes[row["cluster"]]) / 2_000) ** 0.5
        )


def test_accounts_are_assigned_to_nearest_centroid_when_most_activities_are_hashed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hourbridge.plans.models.activities.OWN_DIMENSIONS", 1)
    hours = np.random.default_rng(1).integers(1, 9, size=(40, 20)) ** 3
    cells = enumerate(np.ndenumerate(hours))
    entries = [
        entry(key, user_id=user, activity_id=activity + 1, hours=spent)
        for key, ((user, activity), spent) in cells
    ]

    result = cluster_work_profiles(
        spark, write_tables(tmp_path, time_entries=entries), clusters=3
    )

    clusters = result.orderBy("user_id").toArrow()["cluster"].to_numpy()
    profiles = hours / hours.sum(axis=1)[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95


def test_at_least_75_percent_of_held_out_links_are_recovered(spark, sample):
    links = index_by_key(read_table(sample, "tracker_users"), "id", "employee_id")
    rows = learn_identity_matches(spark, sample).collect()

    assert sorted(row.id for row in rows) == sorted(links)
    assert all(
        row.score is None if row.proposed_employee_id is None else 0 <= row.score <= 1
        for row in rows
    )
    assert (
        fmean(
            row.proposed_employee_id == links[row.id]
            for row in rows
            if row.split == "test"
        )
        >= 0.75
    )


def test_held_out_links_do_not_leak_into_proposed_matches(spark, small, tmp_path):
    modified = write_modified_tables(
        small,
        tmp_path,
        "tracker_users",
        lambda row: {"employee_id": 1} if row["id"] % 5 == 0 else {},
    )

    assert_same_rows(
        *(
            learn_identity_matches(spark, data).drop("split")
            for data in (small, modified)
        )
    )


def test_every_training_account_yields_a_positive_example(spark, tmp_path):
    # Synthetic data: a rehire linked to the older employee row, and a link with no string similarity.
    employees = [
        employee(1, "ann@example.org", "ann"),
        employee(2, "ann@example.org", "ann"),
        employee(3),
    ]
    users = [user(1, "ann@example.org", 1), user(2, "bo@example.org", 3)]
    tables = Tables(
        spark, write_tables(tmp_path, employees=employees, tracker_users=users)
    )

    examples = build_labelled_pairs(
        get_accounts_with_spellings(tables), tables.employees
    )

    assert index_by_key(examples.where("label = 1"), "id", "employee_id") == {
        1: 1,
        2: 3,
    }


def test_name_disambiguates_employees_with_a_shared_email(spark, tmp_path):
    # All names are fictional.
    employees = [
        employee(key, "desk@example.org", f"other{key}") for key in range(2, 200)
    ] + [employee(1, "desk@example.org", "izhukov")]
    users = [
        user(1, "desk@example.org", firstname="Иван", lastname="Жуков"),
        user(2, None, login=None, firstname=None),
    ]
    proposals = learn_identity_matches(
        spark, write_tables(tmp_path, employees=employees, tracker_users=users)
    )

    assert index_by_key(proposals, "id", "proposed_employee_id") == {1: 1, 2: None}


def test_entry_anomalous_for_its_user_ranks_first_even_if_typical_for_others(
    spark, tmp_path
):
    rng = random.Random(2)
    night_shift = dict(
        hours=11,
        comments="watched the night backup",
        created_on=LOGGED_AT + timedelta(hours=13),
    )
    entries = [
        entry(
            key,
            user_id=1,
            hours=rng.choice([1, 2]),
            comments="fixed the parser",
            posted=key > 30,
        )
        for key in range(100)
    ]
    entries += [
        entry(key, user_id=2, posted=key > 130, **night_shift)
        for key in range(100, 200)
    ]
    ranking = score_suspect_entries(
        spark,
        write_tables(
            tmp_path, time_entries=[*entries, entry(999, user_id=1, **night_shift)]
        ),
    )

    id_by_rank = index_by_key(ranking, "review_rank", "id")
    assert id_by_rank[1] == 999 and sorted(id_by_rank) == list(range(1, 64))
