"""End-to-end sync tests: hand-computed results, a row-by-row reference model, restarts and failures."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from hourbridge.catalog import jobs
from hourbridge.plans.sync.nightly import sync_all, sync_replay_runs
from hourbridge.plans.sync.run import STATE_TABLES, SyncFailed, SyncRun, SyncStopped
from hourbridge.plans.sync.steps import STEP_NAMES, EXECUTION_PHASES
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import Folder
from hourbridge.sources.tables import Tables
from tests import builders as make
from tests.builders import (
    ledger_row,
    employee,
    entry,
    issue,
    note,
    pages,
    read_table,
    user,
    work_order,
    write_tables,
)
from tests.row_by_row import build_reference_model
from tests.support import assert_same_rows, inject_write_failure, index_by_key

STORED_TABLES = {
    "employees": [
        employee(1, "ann@example.org", "ann"),
        employee(2, "bob@example.org", "bob", True),
        employee(3, "CY@example.org", "cy"),
    ],
    "tracker_users": [user(10, "ann@example.org", 1, lastname="Old")],
    "issues": [issue(100, 1, 1)],
    "time_entries": [
        entry(1, hours=2, posted=True, ledger_id=501),
        entry(2, posted=True, ledger_id=502),
        entry(3),
    ],
    "work_ledger": [ledger_row(501, 1, hours=2), ledger_row(502, 2)],
    "work_orders": [
        work_order(1, 8),
        work_order(2, 16),
        work_order(3, 8),
        work_order(4),
    ],
}
USERS = [
    user(10, "ann@example.org", lastname="New"),
    user(11, "bob@example.org"),
    user(12, "cy@example.org"),
]
ISSUES = [
    issue(100, 1, 2),
    issue(101, 1, 0.5),
    issue(102, 2, ""),
    issue(103, "", 3),
    issue(104, 3),
    issue(105, 4),
]
ENTRIES = [
    entry(1, hours=3),
    entry(4, 101, 12, hours=1.5),
    entry(5, 102, 11, hours=4),
    entry(6, 103),
    entry(7, ""),
]


def write_scenario(base_dir, entries=ENTRIES, **feed_totals):
    feeds = {
        "users": map(make.user_xml, USERS),
        "issues": map(make.issue_xml, ISSUES),
        "time_entries": map(make.entry_xml, entries),
    }
    feed_pages = [
        page
        for feed, records in feeds.items()
        for page in pages(feed, list(records), total=feed_totals.get(feed))
    ]
    return write_tables(base_dir, feed_pages=feed_pages, **STORED_TABLES)


def get_step_statuses(report):
    return index_by_key(report, "step", "status", "changed_rows")


def assert_run_matches(model, run_date, out_dir):
    assert get_step_statuses(read_table(out_dir / "state", "report")) == model.run(
        run_date
    )
    for name in STATE_TABLES:
        assert_same_rows(read_table(out_dir / "state", name), model.rows(name))


def test_every_step_is_in_exactly_one_chain():
    assert sorted(
        name for phase in EXECUTION_PHASES for chain in phase for name in chain
    ) == sorted(STEP_NAMES)


def test_sync_matches_hand_computed_results_and_is_idempotent(spark, tmp_path):
    data_dir = write_scenario(tmp_path)
    state_dir = tmp_path / "first/state"

    expected_counts = dict(
        users=3,
        links=1,
        issues=5,
        entries=5,
        tombstones=2,
        postings=2,
        retractions=1,
        plans=2,
    )
    assert get_step_statuses(sync_all(spark, data_dir, tmp_path / "first")) == {
        step: ("ok", count) for step, count in expected_counts.items()
    }
    assert index_by_key(
        read_table(state_dir, "tracker_users"), "id", "employee_id"
    ) == {10: 1, 11: 0, 12: 3}
    assert index_by_key(read_table(state_dir, "issues"), "id", "story_points") == {
        100: 2,
        101: 0.5,
        102: 0,
        104: 1,
        105: 1,
    }
    assert index_by_key(
        read_table(state_dir, "time_entries"),
        "id",
        "hours",
        "deleted",
        "ledger_id",
        "retracted",
    ) == {
        1: (3, False, 501, False),
        2: (1, True, 502, True),
        3: (1, True, 0, False),
        4: (1.5, False, 503, False),
        5: (4, False, 504, False),
        6: (1, False, 0, False),
        7: (1, False, 0, False),
    }
    assert index_by_key(
        read_table(state_dir, "work_ledger"),
        "ledger_id",
        "work_order_id",
        "hours",
        "who",
        "notes",
    ) == {
        501: (1, 2, None, None),
        503: (1, 1.5, "cy", "c4 Импортировано из трекера. "),
        504: (2, 4, None, "c5 Импортировано из трекера. "),
    }
    assert index_by_key(
        read_table(state_dir, "work_orders"),
        "work_order_id",
        "planned_hours",
        "progress_log",
    ) == {
        1: (20, note("01.02.2024", 8, 20) + "\n\rold"),
        2: (16, "old"),
        3: (8, "old"),
        4: (8, note("01.02.2024", 0, 8) + "\n\rold"),
    }

    employees_only_dir = write_tables(
        tmp_path / "staff", employees=STORED_TABLES["employees"]
    )
    rerun_report = sync_all(
        spark,
        employees_only_dir,
        tmp_path / "second",
        feed_dir=data_dir,
        state_dir=str(state_dir),
    )
    assert get_step_statuses(rerun_report) == dict.fromkeys(expected_counts, ("ok", 0))
    for name in STATE_TABLES:
        assert_same_rows(
            read_table(tmp_path / "second/state", name), read_table(state_dir, name)
        )


def test_individual_sync_jobs_match_hand_computed_results(spark, tmp_path):
    job_names = (
        "sync_users",
        "sync_issues",
        "upsert_snapshot",
        "sync_time_entries",
        "sync_all_resume",
    )
    data_dir = write_scenario(tmp_path)

    users, issues, merged, synced, ledger = run_concurrently(
        spark, *(partial(jobs()[name], spark, data_dir) for name in job_names)
    )

    assert index_by_key(users, "id", "lastname", "employee_id") == {
        10: ("New", 1),
        11: ("Last", 0),
        12: ("Last", 3),
    }
    assert index_by_key(issues, "id", "work_order_id") == {
        100: 1,
        101: 1,
        102: 2,
        104: 3,
        105: 4,
    }
    expected = {1: (False, 501), 2: (False, 502)} | dict.fromkeys(
        range(3, 8), (False, 0)
    )
    assert (
        index_by_key(merged, "id", "deleted", "ledger_id") == expected
        and index_by_key(merged, "id", "hours")[1] == 3
    )
    assert index_by_key(synced, "id", "deleted", "ledger_id") == expected | {
        2: (True, 502),
        3: (True, 0),
    }
    assert index_by_key(ledger, "ledger_id", "source_entry_id") == {
        501: 1,
        503: 4,
        504: 5,
    }


def test_incomplete_feeds_are_merged_but_dependent_steps_are_skipped(spark, tmp_path):
    report = sync_all(
        spark, write_scenario(tmp_path, users=4, issues=7, time_entries=101)
    )

    assert get_step_statuses(report) == {
        **{"users": ("failed", 3), "issues": ("failed", 5), "entries": ("failed", 5)},
        **dict.fromkeys(("links", "tombstones", "postings"), ("skipped", 0)),
        **{"retractions": ("ok", 0), "plans": ("ok", 2)},
    }


def test_empty_feed_produces_no_tombstones_or_postings(spark, tmp_path):
    report = sync_all(spark, write_scenario(tmp_path, entries=[])).filter("stage = 3")

    assert get_step_statuses(report) == {
        "entries": ("ok", 0),
        "tombstones": ("failed", 0),
        "postings": ("skipped", 0),
    }


def test_run_resumed_after_every_step_matches_uninterrupted_run(spark, tmp_path):
    data_dir = write_scenario(tmp_path)
    out_dir = tmp_path / "out"
    model = build_reference_model(data_dir)

    for step in STEP_NAMES:
        with pytest.raises(SyncStopped):
            SyncRun(Tables(spark, data_dir), Folder(spark, out_dir)).execute(
                stop_after=step
            )
        assert not (out_dir / "state").exists()
        if step == "postings":
            assert (out_dir / "steps/postings.json").exists() and not (
                out_dir / "steps/flags.json"
            ).exists()
    make.append_table_file(
        data_dir, "feed_pages", pages("users", [], run=date(2024, 3, 1))
    )
    sync_all(spark, data_dir, out_dir)

    assert_run_matches(model, make.RUN_DATE, out_dir)
    with pytest.raises(ValueError, match="belongs to another run"):
        sync_all(spark, data_dir, out_dir, hours_per_point=Decimal(6))


@pytest.mark.parametrize(
    ("broken", "affected"),
    [
        ("users", {"users": "failed", "links": "skipped"}),
        ("flags", {"postings": "failed"}),
    ],
)
def test_write_failure_fails_its_stage_and_retry_matches_uninterrupted_run(
    spark, tmp_path, broken, affected
):
    data_dir = write_scenario(tmp_path)
    out_dir = tmp_path / "out"

    with inject_write_failure(broken), pytest.raises(SyncFailed, match=broken):
        sync_all(spark, data_dir, out_dir)
    (failure_path,) = out_dir.glob("failures/*.parquet")
    report = index_by_key(
        read_table(failure_path.parent, failure_path.stem), "step", "status"
    )
    assert {
        step: status for step, status in report.items() if status != "ok"
    } == affected
    assert len(report) == 8 and not (out_dir / "state").exists()

    sync_all(spark, data_dir, out_dir)
    assert_run_matches(build_reference_model(data_dir), make.RUN_DATE, out_dir)


def test_resume_is_rejected_when_input_tables_change(spark, tmp_path):
    data_dir = write_scenario(tmp_path)
    out_dir = Folder(spark, tmp_path / "out")
    with pytest.raises(SyncStopped):
        SyncRun(Tables(spark, data_dir), out_dir, steps=["issues"]).execute(
            stop_after="issues"
        )

    make.append_table_file(data_dir, "issues", [issue(900)])

    with pytest.raises(ValueError, match="input_bytes"):
        SyncRun(Tables(spark, data_dir), out_dir, steps=["issues"]).execute()


def test_tables_are_published_atomically(spark, tmp_path):
    data_dir = write_scenario(tmp_path)
    out_dir = tmp_path / "out"

    with inject_write_failure("work_orders"), pytest.raises(OSError):
        sync_all(spark, data_dir, out_dir)
    assert not (out_dir / "state").exists()

    sync_all(spark, data_dir, out_dir)
    assert_run_matches(build_reference_model(data_dir), make.RUN_DATE, out_dir)


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_replay_matches_reference_model_after_every_run(
    spark, messy, samples, tmp_path, tables
):
    data_dir = messy if tables == "messy" else str(samples / "sf0.01")
    model = build_reference_model(data_dir)

    ledger = sync_replay_runs(spark, data_dir, tmp_path)

    for run_date in sorted({page["run_date"] for page in model.pages}):
        assert_run_matches(model, run_date, tmp_path / str(run_date))
    assert_same_rows(ledger, model.rows("work_ledger"))
    with inject_write_failure(""):
        assert_same_rows(sync_replay_runs(spark, data_dir, tmp_path), ledger)
