"""Test diffs between two table states."""

from hourbridge.plans.sync import states
from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.plans.sync.states import diff_table_states, compare_states
from hourbridge.sources.storage import Folder, create_literal_df, stage
from hourbridge.sources.tables import KEYS, SCHEMAS, Tables
from hourbridge.sources.warehouse import Layout, RangedTable
from tests.builders import ledger_row, entry, user, work_order, write_tables
from tests.messy import RUN_DATES
from tests.row_by_row import build_reference_model
from tests.support import index_by_key, nodes, get_query_plan


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_diff_reports_inserts_deletes_and_null_to_empty_updates(spark, tmp_path):
    null_fields = dict.fromkeys(["work_order_id", "work_date", "hours"])
    before = dict(
        work_ledger=[ledger_row(1, **null_fields)],
        work_orders=[work_order(1, 8, None)],
        time_entries=[entry(1)],
    )
    after = dict(
        work_ledger=[ledger_row(2, 7, **null_fields)],
        work_orders=[work_order(1, None, "")],
        time_entries=[entry(1)],
    )
    before = write_tables(tmp_path / "before", **before)
    after = write_tables(tmp_path / "after", **after)

    assert collect_sorted_rows(compare_states(spark, before, later_dir=after)) == [
        ("work_ledger", 1, "delete", "ledger_id", "1", None),
        ("work_ledger", 2, "insert", "ledger_id", None, "2"),
        ("work_ledger", 2, "insert", "source_entry_id", None, "7"),
        ("work_orders", 1, "update", "planned_hours", "8.0000", None),
        ("work_orders", 1, "update", "progress_log", None, ""),
    ]


def test_dry_run_diff_matches_reference_model(spark, messy):
    before, after, expected = (
        build_reference_model(messy),
        build_reference_model(messy),
        [],
    )
    after.run(RUN_DATES[-1])
    for name in STATE_TABLES:
        old_rows, new_rows = (
            index_by_key(model.rows(name), KEYS[name]) for model in (before, after)
        )
        for key, row in (old_rows | new_rows).items():
            old, new = old_rows.get(key, {}), new_rows.get(key, {})
            change_type = "update" if old and new else "insert" if new else "delete"
            expected += [
                (name, key, change_type, column)
                for column in row
                if old.get(column) != new.get(column)
            ]

    assert {change[2] for change in expected} == {"insert", "update", "delete"}
    assert collect_sorted_rows(
        compare_states(spark, messy).drop("old_value", "new_value")
    ) == sorted(expected)


def test_diff_skips_shared_partitions_and_avoids_shuffle(
    spark, tmp_path, as_if_large, monkeypatch
):
    name = "tracker_users"
    folder = Folder(spark, tmp_path)
    stage_calls = []
    unpartitioned = Tables(
        spark,
        write_tables(tmp_path / "plain", tracker_users=list(map(user, range(60)))),
    )
    RangedTable(spark, SCHEMAS[name], Layout(2, 10)).store_whole(
        unpartitioned[name], folder / "first", name
    )
    first = Tables(spark, f"{tmp_path}/first")
    second = Tables(spark, f"{tmp_path}/second")
    updates_df = create_literal_df(
        spark, [user(25, employee_id=3).values()], SCHEMAS[name]
    )
    first.store_marked(name, folder / "second", updates_df, "true")

    def stage_spy(df):
        stage_calls.append(
            (get_query_plan(df), {file.rpartition("/")[0] for file in df.inputFiles()})
        )
        return stage(df)

    monkeypatch.setattr(states, "stage", stage_spy)

    for before in (first, unpartitioned):
        assert collect_sorted_rows(diff_table_states(before, second, name)) == [
            (25, "update", "employee_id", "0", "3")
        ]
    assert diff_table_states(second, second, name).isEmpty()
    (plan, scanned_dirs), (_, self_diff_scanned_dirs) = stage_calls
    assert (
        nodes(plan, "Exchange"),
        len(scanned_dirs),
        len(self_diff_scanned_dirs),
    ) == (0, 2, 0)
