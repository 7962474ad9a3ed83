"""The approximate jobs stay within their error bounds."""

import pytest

from hourbridge.definitions import get_definition_sql
from hourbridge.plans.estimates.sketches import (
    approx_active_counts,
    approx_heavy_keys,
    approx_lag_quantiles,
    approx_missing_keys,
)
from tests.builders import entry, entry_xml, pages, write_tables
from tests.support import index_by_key, sql


@pytest.fixture(params=["sample", "messy", "empty"])
def data(request, samples, messy, tmp_path):
    return {
        "sample": str(samples / "sf0.1"),
        "messy": messy,
        "empty": write_tables(tmp_path),
    }[request.param]


def query_rows(data, statement):
    return [tuple(row.values()) for row in sql(data, statement).to_pylist()]


def test_active_counts_are_within_five_percent(spark, data):
    exact_rows = query_rows(
        data,
        """SELECT grain, period, count(*), count(DISTINCT user_id), count(DISTINCT nullif(issue_id, 0))
           FROM (SELECT *, unnest(['month', 'quarter', 'all']) AS grain,
                        unnest([date_trunc('month', spent_on), date_trunc('quarter', spent_on), NULL])::DATE AS period
                 FROM time_entries WHERE NOT deleted)
           GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        approx_active_counts(spark, data).orderBy("grain", "period_start").collect(),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percentage_point(spark, data):
    lags_by_month = dict(
        query_rows(
            data,
            """SELECT date_trunc('month', spent_on)::DATE, list(floor(epoch(updated_on) - epoch(spent_on)))
               FROM time_entries WHERE NOT deleted GROUP BY 1""",
        )
    )
    quantiles = approx_lag_quantiles(spark, data).collect()

    assert sorted(row[:2] for row in quantiles) == [
        (month, percentile)
        for month in sorted(lags_by_month)
        for percentile in (50, 90, 99)
    ]
    for month, percentile, entry_count, value in quantiles:
        lags = lags_by_month[month]
        assert entry_count == len(lags) and value in lags
        assert (
            sum(lag <= value for lag in lags) + 1
            >= (percentile - 0.5) / 100 * entry_count
        )
        assert (
            sum(lag < value for lag in lags) - 1
            <= (percentile + 0.5) / 100 * entry_count
        )


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data):
    counts = query_rows(
        data,
        """SELECT dimension, key, count(*)
           FROM (SELECT unnest(['issue', 'user', 'work_order']) AS dimension,
                        unnest([issue_id, user_id, work_order_id]) AS key
                 FROM time_entries e LEFT JOIN issues i ON i.id = e.issue_id WHERE NOT deleted)
           WHERE key IS NOT NULL GROUP BY ALL""",
    )
    exact = {row[:2]: row[2] for row in counts}
    total = sum(count for dimension, _, count in counts if dimension == "user")
    approx = {row[:2]: row[2] for row in approx_heavy_keys(spark, data).collect()}

    assert {
        key for key, count in exact.items() if count >= total / 100
    } <= approx.keys()
    assert all(
        exact[key] >= total / 200 and abs(count - exact[key]) <= total / 400
        for key, count in approx.items()
    )


def test_missing_keys_have_no_false_positives_and_few_false_negatives(spark, data):
    latest_run_filter = f"run_date = ({get_definition_sql('newest_run')})"
    missing = sql(
        data,
        f"""SELECT id, hours, posted FROM time_entries
            WHERE NOT deleted AND id NOT IN (SELECT id FROM ({get_definition_sql("listed_entry_ids")}) WHERE {latest_run_filter})""",
    )
    exact, approx = (
        index_by_key(rows, "id", "hours", "posted")
        for rows in (missing, approx_missing_keys(spark, data))
    )

    assert approx.items() <= exact.items()
    assert len(exact) - len(approx) <= max(5, 0.03 * len(exact))


def test_incomplete_feed_reports_no_missing_keys(spark, tmp_path):
    data = write_tables(
        tmp_path,
        time_entries=[entry(2)],
        feed_pages=pages("time_entries", [entry_xml(entry(1))], total=2),
    )

    assert approx_missing_keys(spark, data).isEmpty()
