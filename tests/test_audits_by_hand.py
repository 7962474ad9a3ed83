"""Tests for audits, previews, reports and work lists using small synthetic tables and hand-computed results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from hourbridge.catalog import jobs
from tests import builders as make
from tests.builders import (
    LOGGED_AT,
    RUN_DATE,
    WORK_DAY,
    ledger_row,
    employee,
    entry,
    issue,
    pages,
    user,
    work_order,
)
from tests.support import records

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
EARLIER = RUN_DATE - timedelta(7)
EARLIEST = RUN_DATE - timedelta(14)
NEXT_DAY = WORK_DAY + timedelta(1)
ISSUES = [issue(100, 1), issue(101, None), issue(102, 0)]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and compares its rows (or selected columns) with expected tuples."""

    def assert_job_output(job_name, expected, columns="*", **tables):
        result_df = jobs()[job_name](
            spark, make.write_tables(tmp_path / job_name, **tables)
        ).select(*columns.split())
        assert Counter(tuple(row.values()) for row in records(result_df)) == Counter(
            expected
        )

    return assert_job_output


def posted(key, *args, **overrides):
    return entry(key, *args, **dict(posted=True, ledger_id=10 * key) | overrides)


def build_entry_feed(*entries, **options):
    return pages("time_entries", [make.entry_xml(row) for row in entries], **options)


def build_issue_feed(*issues, **options):
    return pages("issues", [make.issue_xml(row) for row in issues], **options)


EDITED_TABLES = {
    "issues": ISSUES,
    "time_entries": [
        *(posted(key) for key in (1, 2, 5)),
        posted(3, deleted=True, retracted=True),
        posted(4, deleted=True, hours=9),
        posted(6, 101, hours=2),
    ],
    "work_ledger": [
        *(
            ledger_row(key, source)
            for key, source in {10: 1, 11: 1, 40: 4, 70: 404, 80: None}.items()
        ),
        ledger_row(50, 5, hours=None, work_date=None, work_order_id=None),
        ledger_row(60, 6, work_order_id=7),
    ],
}


def test_reconciliation_reports_ledger_discrepancies(check):
    value_mismatches = [
        (finding, 5, 50)
        for finding in ("hours_differ", "date_differs", "work_order_differs")
    ]
    row_mismatches = [
        ("missing_row", 2, 20),
        ("not_removed", 4, 40),
        ("extra_row", 1, 11),
        ("extra_row", 404, 70),
    ]
    check(
        "ledger_reconciliation",
        [*value_mismatches, *row_mismatches, ("hours_differ", 6, 60)],
        **EDITED_TABLES
    )


def test_corrections_reverse_and_rebook_mismatched_rows(check):
    reversals = [(5, "reverse", 50, None, None, 0), (6, "reverse", 60, 7, WORK_DAY, -1)]
    rebookings = [(5, "rebook", 50, 1, WORK_DAY, 1), (6, "rebook", 60, 7, WORK_DAY, 2)]
    check("ledger_corrections", reversals + rebookings, **EDITED_TABLES)


def test_control_totals_separate_imported_and_manual_rows(check):
    ledger = [
        ledger_row(1, 1, hours=2),
        ledger_row(2, notes="x Импортировано из трекера. ", hours=4),
        ledger_row(3, notes="x Импортировано из трекера.", hours=8),
        ledger_row(4, work_order_id=None, work_date=None, hours=None),
    ]
    entries = [
        entry(1, hours=7),
        entry(2, deleted=True),
        entry(3, 101),
        entry(4, 102, spent_on=date(2024, 2, 29)),
    ]
    expected = [
        (1, JANUARY, 7, 6, 8, 1),
        (0, FEBRUARY, 1, 0, 0, 1),
        (None, None, 0, 0, 0, 0),
    ]
    check(
        "ledger_control_totals",
        expected,
        issues=ISSUES,
        time_entries=entries,
        work_ledger=ledger,
    )


def test_backlog_assigns_first_matching_state(check):
    entry_by_state = {
        "retracted": entry(1, deleted=True, retracted=True),
        "deleted_unposted": entry(2, deleted=True, posted=True),
        "to_retract": posted(3, 101, deleted=True),
        "retraction_blocked": posted(4, 999, deleted=True),
        "posted": posted(5),
        "flag_lost": entry(6, 0),
        "to_post": entry(7, 102),
        "no_work_order": entry(8, 101),
        "no_issue": entry(9, 0),
        "issue_not_mirrored": entry(10, 999),
    }
    entries = [row | {"hours": row["id"]} for row in entry_by_state.values()]
    expected = [
        (JANUARY, state, 1, row["id"], LOGGED_AT)
        for state, row in entry_by_state.items()
    ]
    ledger = [ledger_row(1, 6), ledger_row(2, 6), ledger_row(3, 5)]
    check(
        "posting_backlog",
        expected,
        issues=ISSUES,
        time_entries=entries,
        work_ledger=ledger,
    )


def test_detects_orphans_for_all_seven_foreign_keys(check):
    check(
        "orphan_references",
        [
            *[
                ("time_entries.issue_id", 9, 2),
                ("time_entries.user_id", 8, 1),
                ("time_entries.ledger_id", 10, 1),
            ],
            *[("tracker_users.employee_id", 7, 1), ("issues.work_order_id", 6, 1)],
            *[
                ("work_ledger.work_order_id", 5, 1),
                ("work_ledger.source_entry_id", 4, 1),
            ],
        ],
        time_entries=[
            posted(1, 9, 8),
            posted(2, 9, deleted=True, retracted=True),
            entry(3, 0, 0),
        ],
        tracker_users=[user(10, employee_id=7), user(11), user(12, employee_id=1)],
        employees=[employee(1, dismissed=True)],
        issues=[*ISSUES, issue(103, 6)],
        work_orders=[work_order(1)],
        work_ledger=[
            ledger_row(1, 4, work_order_id=5),
            ledger_row(2, 2, work_order_id=None),
        ],
    )


def test_reports_wrong_tombstones_with_ledger_status(check):
    entries = [
        entry(1, deleted=True),
        *(posted(key, deleted=True) for key in (2, 3, 4)),
        entry(5),
    ]
    feed_pages = build_entry_feed(entry(1), entry(2), run=EARLIER)
    feed_pages += build_entry_feed(entry(1), entry(3, hours="n/a"), entry(5), total=9)
    expected = [
        (1, 2, RUN_DATE, True, 1, "never_posted"),
        (2, 1, EARLIER, False, 1, "still_booked"),
        (3, 1, RUN_DATE, True, 1, "removed"),
    ]
    check(
        "wrong_tombstones",
        expected,
        time_entries=entries,
        feed_pages=feed_pages,
        work_ledger=[ledger_row(20)],
    )


def test_stale_issues_include_absent_and_filtered_but_not_rejected(check):
    stored_issues = [
        issue(1, 1, 1),
        issue(2, 1, 2),
        issue(3, 1, 0.25),
        issue(4, 0, None),
        issue(5, None),
        issue(6, 2),
    ]
    feed_pages = build_issue_feed(issue(1, 1, "n/a"), issue(2, -1), issue(6, 2))
    check(
        "stale_issue_hours",
        [(1, 2, 18, 8), (0, 1, 0, 0)],
        issues=stored_issues,
        feed_pages=feed_pages,
    )


def test_identity_link_audit_reports_every_status(check):
    employees = [
        employee(1, "a@x"),
        employee(2, "b@x", dismissed=None),
        employee(3, "c@x"),
        employee(4, "C@X "),
    ]
    cases = [
        ("a@x", 9, "unknown_employee", 1),
        ("b@x", 2, "inactive_employee", 0),
        (None, 1, "address_differs", 0),
        ("A@x ", 1, "ok", 1),
        ("  ", 0, "no_address", 0),
        ("a@x", 0, "linkable", 1),
        ("c@x", 0, "ambiguous", 2),
        ("b@x", 0, "only_inactive", 0),
        (" a@x", 0, "no_match", 0),
    ]
    users = [
        user(key, email, employee_id)
        for key, (email, employee_id, _, _) in enumerate(cases, 1)
    ]
    expected = [
        (key, status, match_count, 2 if key == 1 else 0)
        for key, (_, _, status, match_count) in enumerate(cases, 1)
    ]
    entries = [entry(1, user_id=1, hours=2), entry(2, user_id=1, deleted=True)]
    check(
        "identity_link_audit",
        expected,
        tracker_users=users,
        employees=employees,
        time_entries=entries,
    )


def test_change_detection_compares_text_exactly_and_numbers_by_value(check):
    tables = {
        "tracker_users": [user(1, None), user(2, "a@x")],
        "issues": [issue(1, 1, None), issue(2, 1, 2), issue(3), issue(4)],
        "time_entries": [posted(1, deleted=True), entry(2)],
        "feed_pages": [
            *pages(
                "users",
                [make.user_xml(row) for row in (user(1, ""), user(2, "A@x"), user(3))],
            ),
            *build_issue_feed(
                issue(1, 1, ""), issue(2, 1, "2.00"), issue(3, ""), issue(4, 1, "n/a")
            ),
            *build_entry_feed(
                entry(1),
                entry(
                    2,
                    hours=0.5,
                    spent_on=NEXT_DAY,
                    updated_on=LOGGED_AT + timedelta(hours=1),
                ),
            ),
        ],
    }
    change_types = {
        "users": ["unchanged", "update", "insert"],
        "issues": ["update", "unchanged", "absent", "absent"],
        "time_entries": ["unchanged", "update"],
    }
    check(
        "classify_changes",
        [
            (feed, *row)
            for feed in change_types
            for row in enumerate(change_types[feed], 1)
        ],
        **tables
    )
    column_diffs = [
        ("users", 2, "mail", "a@x", "A@x"),
        ("issues", 1, "story_points", None, "0.0000"),
        ("time_entries", 2, "hours", "1.0000", "0.5000"),
        ("time_entries", 2, "spent_on", "2024-01-15", "2024-01-16"),
        (
            "time_entries",
            2,
            "updated_on",
            "2024-01-15T10:00:00Z",
            "2024-01-15T11:00:00Z",
        ),
    ]
    check("diff_columns", column_diffs, **tables)


THREE_RUN_PAGES = [
    *build_entry_feed(entry(1), entry(2), entry(3), run=EARLIEST),
    *build_entry_feed(entry(1), entry(3, hours=2), entry(4), run=EARLIER),
    *build_entry_feed(entry(1, hours=5), total=3),
]


def test_churn_is_trusted_only_between_complete_runs(check):
    run_pairs = [(EARLIER, EARLIEST), (RUN_DATE, EARLIER)]
    empty_feed_churn = [
        (feed, *run_pair, 0, 0, 0, 0, False)
        for feed in ("users", "issues")
        for run_pair in run_pairs
    ]
    entry_churn = [
        ("time_entries", *run_pairs[0], 1, 1, 1, 1, True),
        ("time_entries", *run_pairs[1], 0, 2, 1, 0, False),
    ]
    check("snapshot_churn", empty_feed_churn + entry_churn, feed_pages=THREE_RUN_PAGES)


def test_mirror_rebuild_derives_flags_from_complete_runs_and_unique_ledger_rows(check):
    check(
        "rebuild_entry_mirror",
        [
            (1, 5, False, True, 7, 1),
            (2, 1, True, False, 0, 0),
            (3, 2, False, False, 0, 2),
            (4, 1, False, False, 0, 0),
        ],
        "id hours deleted posted ledger_id ledger_rows",
        feed_pages=THREE_RUN_PAGES,
        work_ledger=[
            ledger_row(7, 1),
            ledger_row(8, 3),
            ledger_row(9, 3),
            ledger_row(4),
        ],
    )


def test_pagination_is_contiguous_with_sparse_ids(check):
    entries = [entry(7 * key, deleted=key == 0) for key in reversed(range(102))]
    expected = [
        *((0, position, 7 * (position + 1), 101) for position in range(100)),
        (100, 0, 707, 101),
    ]
    check("page_slice", expected, time_entries=entries)


def test_compares_plan_with_booked_and_pending_hours(check):
    check(
        "plan_vs_actual",
        [
            (1, 2, 2.5, 1, 1, 0, "within", False),
            (2, 4, 8, 5, 0, -1, "over", True),
            (3, 0, 0, 0, 0, 0, "unplanned", False),
        ],
        work_orders=[work_order(1, 2), work_order(2, 4), work_order(3)],
        issues=[issue(100, 1, 0.3125), issue(101, 2), issue(102, 3, None)],
        time_entries=[entry(1), entry(2), entry(3, deleted=True), posted(4)],
        work_ledger=[
            ledger_row(1, 2),
            ledger_row(2, work_order_id=2, hours=6),
            ledger_row(3, work_order_id=2, hours=-1),
        ],
    )


def test_burndown_fills_idle_weeks_and_marks_only_the_first_overrun(check):
    weeks = [WORK_DAY + timedelta(weeks=offset) for offset in range(5)]
    hours_by_date = {
        weeks[0] + timedelta(6): 4,
        weeks[2]: 1,
        weeks[3]: -2,
        weeks[4]: 3,
        None: 50,
    }
    ledger = [
        ledger_row(key, work_date=day, hours=hours)
        for key, (day, hours) in enumerate(hours_by_date.items())
    ]
    weekly_metrics = [
        (4, 4, 0, False),
        (0, 4, 0, False),
        (1, 5, -1, True),
        (-2, 3, 1, False),
        (3, 6, -2, False),
    ]
    check(
        "work_order_burndown",
        [
            *((1, week, *row) for week, row in zip(weeks, weekly_metrics)),
            (2, WORK_DAY, 0, 0, None, False),
        ],
        work_orders=[work_order(1, 4), work_order(2)],
        work_ledger=[
            *ledger,
            ledger_row(8, work_order_id=2, hours=None),
            ledger_row(9, work_order_id=3),
        ],
    )


def test_estimate_tolerance_bounds_are_inclusive(check):
    entries = [
        entry(key, key, hours=hours)
        for key, hours in enumerate([5.5, 6, 10, 10.5, 3], 1)
    ]
    issues = [*(issue(key) for key in (1, 2, 3, 4, 6)), issue(5, 1, 0)]
    entries.append(entry(9, 6, deleted=True))
    check(
        "estimate_accuracy",
        [(1, 4, 32, 6, 10.5, 1, 1)],
        issues=issues,
        time_entries=entries,
    )


STAFFING_TABLES = {
    "issues": ISSUES,
    "tracker_users": [
        user(10, employee_id=1),
        user(11, employee_id=1),
        user(12, employee_id=9),
    ],
    "employees": [employee(1, user_name="ann", dismissed=True)],
}


def test_timesheets_aggregate_hours_across_employee_accounts(check):
    sunday = WORK_DAY + timedelta(6)
    monday = WORK_DAY + timedelta(7)
    logged_hours = [
        (10, WORK_DAY, 20),
        (11, WORK_DAY, 4.5),
        (10, sunday, 24),
        (10, monday, 1),
        (12, WORK_DAY, 9),
    ]
    entries = [
        entry(key, 100, user_id, spent_on=day, hours=hours)
        for key, (user_id, day, hours) in enumerate(logged_hours)
    ]
    expected = [
        (1, WORK_DAY, 24.5, 0, 0, 0, 0, 0, 24, 48.5, 8.5, 1),
        (1, monday, 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ]
    check(
        "weekly_timesheets",
        expected,
        time_entries=[*entries, entry(9, deleted=True)],
        **STAFFING_TABLES
    )


def test_duplicate_detection_normalizes_only_case_and_whitespace(check):
    entries = [
        posted(1, comments=" ЁЖ\t\r\nb "),
        posted(2, comments="ёж b", created_on=LOGGED_AT - timedelta(seconds=1)),
        *(
            entry(key, comments=text)
            for key, text in {3: "ёж b", 4: "ёж b.", 5: None, 6: " "}.items()
        ),
        entry(7, comments="", hours=2),
        entry(8, comments="", deleted=True),
    ]
    check(
        "duplicate_entries",
        [(1, 2, 3, 1, True), (3, 2, 3, 1, False), (6, 5, 2, 1, False)],
        time_entries=entries,
    )


def test_near_duplicates_match_earliest_entry_non_transitively(check):
    cases = {
        1: ("a b c", 0),
        2: ("A, b c d", 3),
        3: ("b c d", 3),
        4: ("b c d", 7),
        5: ("a b", 0),
        6: ("a b", 0),
    }
    entries = [
        entry(key, comments=text, spent_on=WORK_DAY + timedelta(days))
        for key, (text, days) in cases.items()
    ]
    entries += [
        entry(0, comments="c b a", created_on=LOGGED_AT + timedelta(1)),
        entry(7, 100, 11, comments="a b c"),
    ]
    expected = [
        (0, 1, 1),
        (2, 1, 0.75),
        (3, 2, 0.75),
        *((key, key, None) for key in (1, 4, 5, 6, 7)),
    ]
    check("near_duplicate_groups", expected, time_entries=entries)


def test_work_lists_use_latest_run(check):
    feed_pages = build_entry_feed(entry(9), run=EARLIER) + build_entry_feed(
        entry(1), entry(2, hours="n/a"), entry(1), total=2
    )
    tables = {
        "feed_pages": feed_pages,
        "time_entries": [entry(2), entry(3), entry(4, deleted=True)],
    }
    check("scan_live_keys", [(1,), (2,)], "id", **tables)
    check("anti_join_missing", [(3, True)], "id trusted", **tables)


def test_work_lists_select_link_candidates_and_pending_retractions(check):
    employees = [
        employee(1, "A@x "),
        employee(2, "a@x", dismissed=True),
        employee(3, "b@x"),
        employee(4, ""),
    ]
    users = [user(1, "a@x"), user(2, "a@x"), user(3, "b@x", 3), user(4, "")]
    check(
        "semi_join_candidates",
        [(1,)],
        "employee_id",
        employees=employees,
        tracker_users=users,
    )

    entries = [
        posted(1),
        posted(2, 101),
        posted(3, 999),
        posted(4, retracted=True),
        entry(5),
    ]
    tables = {
        "issues": ISSUES,
        "time_entries": [row | {"deleted": True} for row in entries] + [posted(6)],
    }
    expected = [(1, 10, 3), (2, 20, None)]
    check(
        "join_pending_retractions",
        expected,
        "id ledger_id hours",
        work_ledger=[ledger_row(10, hours=3)],
        **tables
    )


def test_work_lists_sum_story_hours_and_detect_plan_drift(check):
    issues = [
        issue(1, 1, 0.3125),
        issue(2, 2, 0.4375),
        issue(3, 3, -1),
        issue(4, 0),
        issue(5, None),
        issue(6, 4),
    ]
    orders = [work_order(1, 2), work_order(2, 3), work_order(3, 5), work_order(4)]
    check(
        "sum_story_hours", [(1, 2.5), (2, 3.5), (3, -8), (0, 8), (4, 8)], issues=issues
    )
    check(
        "filter_plan_drift",
        [(2, 3, 4), (4, None, 8)],
        issues=issues,
        work_orders=orders,
    )
