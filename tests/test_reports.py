"""Test report edge cases against hand-calculated results on synthetic data."""

from datetime import UTC, date, datetime, timedelta
from hashlib import sha256

from hourbridge.operators import overlap
from hourbridge.plans.hierarchy.subtasks import inherit_work_orders, issue_tree_rollup
from hourbridge.plans.reports.exports import audit_sample
from hourbridge.plans.reports.irregularities import (
    near_duplicate_entries,
    near_duplicate_groups,
    unusual_hours,
)
from hourbridge.plans.reports.timesheets import late_logging, timesheet_gaps
from tests.builders import (
    WORK_DAY,
    ledger_row,
    entry,
    issue,
    issue_xml,
    append_table_file,
    pages,
    write_tables,
)
from tests.support import index_by_key


def test_timesheet_gap_requires_five_working_days(spark, tmp_path):
    logged_dates = [
        date(1969, 12, 26),
        date(1970, 1, 2),
        date(1970, 1, 10),
        date(1970, 1, 26),
    ]
    entries = [entry(key, spent_on=day) for key, day in enumerate(logged_dates)]
    entries.append(entry(9, spent_on=date(1970, 1, 15), hours=0))

    gaps_df = timesheet_gaps(spark, write_tables(tmp_path, time_entries=entries))

    assert index_by_key(gaps_df, "gap_start", "working_days") == {
        date(1970, 1, 3): 5,
        date(1970, 1, 11): 10,
    }


def test_month_end_cutoff_is_midnight_utc(spark, tmp_path):
    before_cutoff = datetime(2024, 1, 31, 23, 59, 59, 999_999, UTC)
    at_cutoff = datetime(2024, 2, 1, tzinfo=UTC)
    entries = [
        entry(1, hours=1, created_on=before_cutoff, updated_on=before_cutoff),
        entry(2, hours=2, created_on=before_cutoff, updated_on=at_cutoff),
        entry(3, hours=4, created_on=at_cutoff, updated_on=at_cutoff),
    ]

    report_df = late_logging(spark, write_tables(tmp_path, time_entries=entries))

    assert index_by_key(
        report_df, "user_id", "hours", "late_hours", "edited_hours", "max_lag_days"
    ) == {10: (7, 4, 2, 17)}


def test_hours_at_outlier_threshold_are_not_flagged(spark, tmp_path):
    entries = [
        entry(key, hours=hours)
        for key, hours in enumerate([3.5, 3.5001, 0, 1, 1, 1, 1])
    ]

    flagged_df = unusual_hours(spark, write_tables(tmp_path, time_entries=entries))

    assert index_by_key(flagged_df, "id", "spread", "reason") == {
        1: (0.25, "too_high"),
        2: (0.25, "not_positive"),
    }


def test_audit_sample_is_reproducible_when_cutoff_falls_within_hash_bucket(
    spark, tmp_path
):
    keys = range(30_001)
    hashed_keys = sorted(
        (sha256(f"audit:{key}".encode()).hexdigest(), key) for key in keys
    )
    assert hashed_keys[600][0][:3] == hashed_keys[601][0][:3]

    sample_df = audit_sample(
        spark,
        write_tables(
            tmp_path, work_ledger=[ledger_row(key, work_date=None) for key in keys]
        ),
    )

    assert index_by_key(sample_df, "ledger_id", "weight") == {
        key: 30_001 / 601 for _, key in hashed_keys[:601]
    }


def test_near_duplicates_require_75_percent_similarity_and_same_user_within_three_days(
    spark, tmp_path
):
    entries = [
        entry(1, comments="Fix the login form"),
        entry(2, comments="fix login FORM!", spent_on=WORK_DAY + timedelta(3)),
        entry(3, comments="fix login form", spent_on=WORK_DAY + timedelta(4)),
        entry(4, comments="fix the login page"),
        entry(5, comments="Fix the login form", user_id=11),
        entry(6, comments="Fix the login form", deleted=True),
    ]
    data_dir = write_tables(tmp_path, time_entries=entries)

    pairs_df = near_duplicate_entries(spark, data_dir)

    assert index_by_key(pairs_df, "first_id", "second_id", "similarity") == {
        1: (2, 0.75),
        2: (3, 1),
    }
    assert index_by_key(
        near_duplicate_groups(spark, data_dir), "id", "earliest_id"
    ) == {1: 1, 2: 1, 3: 2, 4: 4, 5: 5}


def test_staged_rows_do_not_exceed_input_rows_for_low_volume_users(
    spark, tmp_path, monkeypatch
):
    entries = [
        entry(key, comments="fix the login form", spent_on=WORK_DAY + timedelta(key))
        for key in range(300)
    ]
    staged_counts, original_stage = [], overlap.stage

    def stage_spy(df):
        staged_counts.append((staged_df := original_stage(df)).count())
        return staged_df

    monkeypatch.setattr(overlap, "stage", stage_spy)
    groups_df = near_duplicate_groups(
        spark, write_tables(tmp_path, time_entries=entries)
    )

    assert index_by_key(groups_df, "id", "earliest_id") == {
        key: max(key - 3, 0) for key in range(300)
    }
    assert sum(staged_counts) <= len(entries)


def test_numbered_comments_match_earliest_near_duplicate_with_bounded_comparisons(
    spark, tmp_path, monkeypatch
):
    def build_numbered_entry(key):
        text = f"worked all day on the support ticket {key}"
        return entry(key, comments=text, spent_on=WORK_DAY + timedelta(key // 2_000))

    near_misses = [
        entry(key, comments=f"sent a new draft to client {key} x{key}")
        for key in range(20_000, 22_000)
    ]
    data_dir = write_tables(tmp_path, time_entries=near_misses)
    candidate_counts = []
    original_verify = overlap._verified
    append_table_file(
        data_dir, "time_entries", list(map(build_numbered_entry, range(20_000)))
    )

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(overlap, "_verified", verify_spy)
    earliest_ids = index_by_key(
        near_duplicate_groups(spark, data_dir), "id", "earliest_id"
    )

    assert earliest_ids == {
        key: max(key // 2_000 - 3, 0) * 2_000 if key < 20_000 else key
        for key in range(22_000)
    }
    assert sum(candidate_counts) < 4 * overlap.INITIAL_SEARCH_SIZE * 20_000


def test_subtasks_inherit_nearest_work_order_and_roll_up_hours(spark, tmp_path):
    tree = [(1, 7, None), (2, "", 1), (3, "", 2), (4, 8, 2), (5, "", 4), (6, "", 99)]
    issue_pages = pages(
        "issues", [issue_xml(issue(key, order), parent) for key, order, parent in tree]
    )
    entries = [
        entry(1, 3, hours=2),
        entry(2, 3, hours=4, posted=True),
        entry(3, 5),
        entry(4, 5, deleted=True),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_pages=issue_pages,
        time_entries=entries,
        issues=[issue(1, 7, 3), issue(4, 8, 0.5)],
    )

    inherited = index_by_key(
        inherit_work_orders(spark, data_dir),
        "issue_id",
        "work_order_id",
        "distance",
        "unposted_hours",
    )
    totals = index_by_key(
        issue_tree_rollup(spark, data_dir),
        "issue_id",
        "depth",
        "tree_issues",
        "tree_points",
        "tree_hours",
    )

    assert inherited == {2: (7, 1, 0), 3: (7, 2, 2), 5: (8, 1, 1), 6: (None, None, 0)}
    assert [totals[key] for key in (1, 2, 4, 6)] == [
        (0, 5, 3.5, 7),
        (1, 4, 0.5, 7),
        (2, 2, 0.5, 1),
        (0, 1, 0, 0),
    ]
