"""Tests for writing back to an embedded database with simulated concurrent writers."""

import pytest
from hourbridge.sources import database as database_module
from hourbridge.sources.database import (
    Change,
    Database,
    WritePrecondition,
    open_database,
)
from hourbridge.sources.storage import create_literal_df
from hourbridge.sources.tables import Tables
from tests.builders import (
    RUN_DATE,
    ledger_row,
    employee,
    entry,
    entry_xml,
    issue,
    note,
    pages,
    user,
    work_order,
    write_tables,
)
from tests.support import index_by_key

PREPEND_REMARK_SQL = """UPDATE work_orders SET "progress_log" = 'remark ' || "progress_log" WHERE "work_order_id" = 1"""


def test_precondition_detects_changes_to_null_empty_and_long_text(spark, tmp_path):
    long_text = "ё" * 40_000
    texts = [None, "", " ", "a", "A", "a ", long_text, f"{long_text}.", f"{long_text}!"]
    cases = list(enumerate((current, seen) for current in texts for seen in texts))
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            work_orders=[work_order(key, None, current) for key, (current, _) in cases],
        ),
    )
    updates = [
        (key, "written", seen) for key, (_, seen) in [*cases, (999, (None, None))]
    ]
    updates = create_literal_df(
        spark,
        updates,
        "work_order_id bigint, progress_log string, seen_progress_log string",
    )
    precondition = WritePrecondition.as_seen(
        "work_orders", "work_order_id", ["progress_log"]
    )

    with open_database(tables, ["work_orders"], None) as database:
        (result,) = database.apply(
            Change("update", "work_orders", updates, guards=[precondition])
        )
        logs = index_by_key(
            database.read("work_orders"), "work_order_id", "progress_log"
        )

    assert logs == {
        key: "written" if current == seen else current for key, (current, seen) in cases
    }
    assert index_by_key(result.refused, "work_order_id").keys() == {
        999,
        *(key for key, (current, seen) in cases if current != seen),
    }
    assert (result.written, result.conflicts) == (9, 73)


@pytest.fixture
def picked(monkeypatch):
    """Record the keys returned by each `Database.read_matching` call, grouped by table."""
    keys_by_table = {}
    original_read_matching = Database.read_matching

    def read_matching_spy(database, table, *args):
        df = original_read_matching(database, table, *args)
        keys_by_table.setdefault(table, []).append(
            sorted(index_by_key(df, df.columns[0]))
        )
        return df

    monkeypatch.setattr(Database, "read_matching", read_matching_spy)
    return keys_by_table


def test_read_matching_filters_by_staged_values_and_splits_read_across_connections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(database_module, "MIN_ROWS_PER_READ", 1)
    tables = Tables(
        spark,
        write_tables(
            tmp_path, work_ledger=[ledger_row(key, key // 2) for key in range(200)]
        ),
    )
    lookup_df = create_literal_df(
        spark, zip([None, 3, *range(3, 33)]), "source_entry_id bigint"
    )
    name_mapping = {
        "work_ledger": {
            "table": "books.postings",
            "columns": {"source_entry_id": "Entry No"},
        }
    }

    with open_database(
        tables, ["work_ledger"], None, connections=3, names=name_mapping
    ) as database:
        matched_df = database.read_matching("work_ledger", lookup_df, ["ledger_id"])
        assert not database._ask(
            "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'STAGING%'"
        )

    assert (
        sorted(index_by_key(matched_df, "ledger_id")) == list(range(6, 66))
        and len(matched_df.inputFiles()) == 3
    )
