"""Output tables and idempotency of the ledger and mirror jobs."""

import shutil

import pytest

from hourbridge.catalog import jobs
from hourbridge.plans.ledger.posting import post_to_ledger, retract_postings
from hourbridge.plans.ledger.repair import repair_ledger
from hourbridge.sources.tables import KEYS, SCHEMAS
from tests.builders import (
    ledger_row,
    entry,
    entry_xml,
    issue,
    pages,
    read_table,
    write_tables,
)
from tests.support import assert_same_rows, inject_write_failure, index_by_key

# Jobs that rewrite one table, with the columns that they may change.
UPDATE_TARGETS_BY_JOB = {
    "link_identities": ("tracker_users", ["employee_id"]),
    "tombstone_missing": ("time_entries", ["deleted"]),
    "repair_posting_flags": ("time_entries", ["posted", "ledger_id"]),
    "backfill_ledger_sources": ("work_ledger", ["source_entry_id"]),
    "backfill_ledger_names": ("work_ledger", ["who"]),
    "reconcile_planned_hours": ("work_orders", ["planned_hours", "progress_log"]),
    "compact_progress_logs": ("work_orders", ["progress_log"]),
}


def fill_missing_tables(data_dir, out_dir):
    """Copy tables that the job did not write into ``out_dir``, making it a complete input dataset."""
    for name in SCHEMAS:
        if not (out_dir / f"{name}.parquet").exists():
            shutil.copytree(f"{data_dir}/{name}.parquet", out_dir / f"{name}.parquet")
    return str(out_dir)


@pytest.mark.parametrize("name", UPDATE_TARGETS_BY_JOB)
def test_job_writes_its_result_and_is_idempotent(spark, messy, tmp_path, name):
    table, columns = UPDATE_TARGETS_BY_JOB[name]

    result = index_by_key(
        jobs()[name](spark, messy, tmp_path / "first").select(KEYS[table], *columns),
        KEYS[table],
    )
    jobs()[name](
        spark, fill_missing_tables(messy, tmp_path / "first"), tmp_path / "second"
    )

    original_rows = read_table(messy, table)
    expected = [row | result.get(row[KEYS[table]], {}) for row in original_rows]
    assert expected != original_rows
    assert_same_rows(read_table(tmp_path / "first", table), expected)
    assert_same_rows(read_table(tmp_path / "second", table), expected)


def test_posting_retry_after_failure_between_writes_creates_no_duplicates(
    spark, tmp_path
):
    retracted = entry(1, deleted=True, posted=True, ledger_id=9, retracted=True)
    entries = [
        entry(5, comments=None),
        entry(4, 101),
        retracted,
        entry(2),
        entry(6, 102),
        entry(7, 999),
    ]
    data = write_tables(
        tmp_path,
        time_entries=entries,
        issues=[issue(100), issue(101, 0), issue(102, None)],
        work_ledger=[ledger_row(3, 2)],
    )
    out = tmp_path / "out"

    with inject_write_failure("time_entries"), pytest.raises(OSError):
        post_to_ledger(spark, data, out)
    posted = post_to_ledger(spark, data, out)

    assert index_by_key(posted, "source_entry_id", "ledger_id", "work_order_id") == {
        4: (10, 0),
        5: (11, 1),
    }
    assert index_by_key(read_table(out, "work_ledger"), "ledger_id", "notes") == {
        3: None,
        10: "c4 Импортировано из трекера. ",
        11: None,
    }
    assert index_by_key(read_table(out, "time_entries"), "id", "ledger_id") == {
        1: 9,
        2: 3,
        4: 10,
        5: 11,
        6: 0,
        7: 0,
    }
    assert post_to_ledger(spark, fill_missing_tables(data, out)).isEmpty()


def test_retraction_deletes_by_ledger_id_and_sets_flags_only_after_ledger_write(
    spark, tmp_path
):
    entries = [
        entry(1, deleted=True, ledger_id=11),
        entry(2, deleted=True, ledger_id=99),
        entry(3, 999, deleted=True, ledger_id=13),
        entry(4, deleted=True),
    ]
    data = write_tables(
        tmp_path,
        time_entries=entries,
        issues=[issue(100, None)],
        work_ledger=[ledger_row(11, 1), ledger_row(12, 1), ledger_row(13, 3)],
    )
    out = tmp_path / "out"

    with inject_write_failure("work_ledger"), pytest.raises(OSError):
        retract_postings(spark, data, out)
    assert not (out / "time_entries.parquet").exists()
    with inject_write_failure("time_entries"), pytest.raises(OSError):
        retract_postings(spark, data, out)

    assert sorted(index_by_key(retract_postings(spark, data, out), "ledger_id")) == [
        12,
        13,
    ]
    assert index_by_key(read_table(out, "time_entries"), "id", "retracted") == {
        1: True,
        2: True,
        3: False,
        4: False,
    }


def test_repair_matches_hand_computed_result_and_is_idempotent(spark, tmp_path):
    entries = [
        entry(1, posted=True, ledger_id=12),
        entry(2),
        entry(3, deleted=True, posted=True, ledger_id=30),
        entry(4, deleted=True, posted=True, ledger_id=90, retracted=True),
        entry(5, posted=True, ledger_id=50),
        entry(6, posted=True, ledger_id=50),
        entry(7, 999, posted=True, ledger_id=70),
        entry(8),
    ]
    entry_id_by_ledger_id = {
        11: 1,
        12: 1,
        21: 2,
        22: 2,
        30: None,
        50: None,
        60: None,
        61: 404,
    }
    data = write_tables(
        tmp_path,
        time_entries=entries,
        issues=[issue(100)],
        work_ledger=[
            ledger_row(ledger_id, entry_id)
            for ledger_id, entry_id in entry_id_by_ledger_id.items()
        ],
        feed_pages=pages("time_entries", [entry_xml(entry(4))], total=9),
    )
    state_dir = tmp_path / "first/state"

    with inject_write_failure("time_entries"), pytest.raises(OSError):
        repair_ledger(spark, data, state_dir.parent)
    assert not state_dir.exists()

    assert index_by_key(
        repair_ledger(spark, data, state_dir.parent), "ledger_id", "entry_id", "action"
    ) == {
        **{
            11: (1, "double"),
            12: (1, "kept"),
            21: (2, "kept"),
            22: (2, "double"),
            30: (3, "left_over"),
        },
        **{
            50: (5, "kept"),
            60: (None, "kept"),
            61: (None, "kept"),
            91: (4, "rebooked"),
            92: (6, "rebooked"),
        },
    }
    assert sorted(index_by_key(read_table(state_dir, "removed_rows"), "ledger_id")) == [
        11,
        22,
        30,
    ]
    assert index_by_key(
        read_table(state_dir, "time_entries"),
        "id",
        "deleted",
        "posted",
        "ledger_id",
        "retracted",
    ) == {
        **{
            key: (False, True, ledger_id, False)
            for key, ledger_id in {1: 12, 2: 21, 4: 91, 5: 50, 6: 92, 7: 70}.items()
        },
        **{3: (True, True, 30, True), 8: (False, False, 0, False)},
    }
    repair_ledger(spark, fill_missing_tables(data, state_dir), tmp_path / "second")
    for name in ("work_ledger", "time_entries"):
        assert_same_rows(
            read_table(tmp_path / "second/state", name), read_table(state_dir, name)
        )
