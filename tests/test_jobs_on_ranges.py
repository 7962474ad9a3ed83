"""Jobs give the same results on range-partitioned and plain tables, without mirror shuffles or full rewrites."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourbridge.catalog import jobs
from hourbridge.plans.sync.in_warehouse import WarehouseRun, store_in_ranges
from hourbridge.sources import tables as tables_module
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import KEYS, Tables
from tests.builders import append_table_file, read_table
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    index_by_key,
    nodes,
    get_query_plan,
    settings,
)

BUCKETS = 2
OUTPUT_TABLES_BY_JOB = {
    "link_identities": ["tracker_users"],
    "reconcile_planned_hours": ["work_orders"],
    "reconcile_planned_hours_legacy": ["work_orders"],
    "compact_progress_logs": ["work_orders"],
    "backfill_ledger_sources": ["work_ledger"],
    "backfill_ledger_names": ["work_ledger"],
    "repair_posting_flags": ["time_entries"],
    "tombstone_missing": ["time_entries"],
    "repair_ledger": ["work_ledger", "time_entries"],
    "sync_users": ["tracker_users"],
    "sync_time_entries": ["work_ledger", "time_entries"],
}


@pytest.fixture(scope="module")
def ranged(spark, messy, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ranged")
    store_in_ranges(spark, messy, folder, buckets=BUCKETS, file_rows=12)
    append_table_file(folder, "feed_pages", read_table(messy, "feed_pages"))
    return folder


@pytest.fixture(scope="module")
def comparisons(spark, messy, ranged, tmp_path_factory):
    """Return a completed future for each job's comparison. The jobs are small, so they run concurrently."""
    out = tmp_path_factory.mktemp("written")
    input_tables = Tables(spark, ranged)

    def read_output(folder):
        return Tables(
            spark, folder / "state" if (folder / "state").exists() else folder
        )

    def compare_outputs(job):
        plain_dir = out / job / "plain"
        ranged_dir = out / job / "ranged"
        assert_same_rows(
            jobs()[job](spark, ranged, ranged_dir), jobs()[job](spark, messy, plain_dir)
        )
        for name in OUTPUT_TABLES_BY_JOB[job]:
            old, new = input_tables.ranged(name), read_output(ranged_dir).ranged(name)
            old_rows, new_rows = index_by_key(old.rows, KEYS[name]), index_by_key(
                new.rows, KEYS[name]
            )
            changed_keys = [
                key
                for key in old_rows | new_rows
                if old_rows.get(key) != new_rows.get(key)
            ]
            changed_partitions = {
                max(start for start in old.partitions if start <= key)
                for key in changed_keys
            }
            assert new_rows == index_by_key(read_output(plain_dir)[name], KEYS[name])
            assert (
                changed_keys
                and old.apart_from(new).partitions.keys() == changed_partitions
            )

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare_outputs, job)
            for job in reversed(OUTPUT_TABLES_BY_JOB)
        }


@pytest.mark.parametrize("job", OUTPUT_TABLES_BY_JOB)
def test_job_rewrites_exactly_the_partitions_with_changed_rows(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "job", ["classify_changes", "diff_columns", "tombstone_missing", "upsert_snapshot"]
)
def test_join_with_bucketed_mirror_shuffles_only_the_feed(
    spark, messy, ranged, as_if_large, monkeypatch, job
):
    plans = []
    original_compute = WarehouseRun._compute

    def capture_plan(df):
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(tables_module, "stage", lambda df: stage(capture_plan(df)))
    monkeypatch.setattr(
        WarehouseRun, "_compute", lambda *args: capture_plan(original_compute(*args))
    )

    with settings(spark, {"spark.sql.shuffle.partitions": str(BUCKETS + 1)}):
        assert_matches_sql_definition(result := jobs()[job](spark, ranged), messy, job)

    assert result.sparkSession is spark
    join_plans = [plan for plan in plans if "Join" in plan]
    assert join_plans and all(
        "Bucketed: true" in plan and nodes(plan, "Exchange") == 1 for plan in join_plans
    )
