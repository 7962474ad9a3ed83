"""Tests for range-partitioned, bucketed tables and the warehouse sync that uses them."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, isnull

from hourbridge.functions.ranges import MIN_KEY, range_start
from hourbridge.plans.ledger.posting import post_to_ledger, retract_postings
from hourbridge.plans.ledger.reconciliation import posting_backlog
from hourbridge.plans.sync.in_warehouse import (
    WarehouseRun,
    register_state,
    state_partitions,
    store_in_ranges,
    sync_warehouse,
)
from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.sources.storage import Folder, create_literal_df, stage
from hourbridge.sources.tables import SCHEMAS, Tables
from hourbridge.sources.warehouse import Layout, RangedTable
from tests import builders as make
from tests.builders import (
    ledger_row,
    entry,
    issue,
    append_table_file,
    pages,
    write_tables,
)
from tests.messy import RUN_DATES
from tests.row_by_row import build_reference_model
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    inject_write_failure,
    index_by_key,
    nodes,
    get_query_plan,
    settings,
)

SCHEMA = "id bigint, text string"


def stored(folder, rows, layout):
    rows = create_literal_df(folder.spark, rows.items(), SCHEMA)
    RangedTable(folder.spark, SCHEMA, layout).store_whole(rows, folder, "t")
    return RangedTable.open(folder, "t", SCHEMA)


def changed(table, folder, text_by_id):
    """Upsert the given rows and return the new table version. A text of None deletes the key."""
    changes = create_literal_df(table.spark, text_by_id.items(), SCHEMA).withColumn(
        "_removed", isnull("text")
    )
    table.store_changed(stage(changes), folder, "t")
    return RangedTable.open(folder, "t", SCHEMA)


def read_keys_by_range(table):
    partitions = sorted(table.partitions.items())
    return {
        start: pq.read_table(path.removeprefix("file:"))["id"].to_pylist()
        for start, path in partitions
    }


def test_range_start_returns_greatest_lower_bound(spark):
    bounds = [7, -5, 0, 2**63 - 1, 8]
    keys = [MIN_KEY, -6, -5, -1, 0, 6, 7, 8, 9, 2**63 - 1]
    result = create_literal_df(spark, zip(keys), "id bigint").withColumn(
        "start", range_start("id", bounds)
    )

    assert index_by_key(result, "id", "start") == {
        key: max([MIN_KEY, *(bound for bound in bounds if bound <= key)])
        for key in keys
    }


@pytest.mark.parametrize("layout", [Layout(None, 30), Layout(3, 10)])
def test_changes_rewrite_only_affected_partitions_and_preserve_earlier_versions(
    spark, tmp_path, layout
):
    folder = Folder(spark, tmp_path / "it's 100%")
    rows = {key**3: f"row {key}" for key in range(-50, 100)}
    first = stored(folder / "first", rows, layout)
    ranges = list(read_keys_by_range(first).values())
    changes = {
        ranges[1][0]: "edited",
        **dict.fromkeys(ranges[2]),
        **{2**62 + key: "new" for key in range(70)},
    }

    second = changed(first, folder / "second", changes)
    third = changed(second, folder / "third", {ranges[2][0]: "back"})

    expected = {key: text for key, text in (rows | changes).items() if text}
    assert [len(keys) for keys in ranges] == [30] * 5
    assert [len(keys) for keys in read_keys_by_range(second).values()] == [30] * 6 + [
        10
    ]
    assert len(set(first.partitions.values()) & set(second.partitions.values())) == 2
    assert len(set(third.partitions.values()) - set(second.partitions.values())) == 1
    for table, expected_rows in (
        (first, rows),
        (second, expected),
        (third, expected | {ranges[2][0]: "back"}),
    ):
        with table.bucketed_rows() as bucketed_df:
            assert (
                index_by_key(bucketed_df, "id", "text")
                == index_by_key(table.rows, "id", "text")
                == expected_rows
            )
    assert not spark.sql("SHOW TABLES LIKE 'hourbridge*'").collect()


def test_empty_table_accepts_inserts_and_stays_readable_after_deleting_all_rows(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    table = changed(
        stored(folder / "first", {}, Layout(2, 10)),
        folder / "second",
        {-3: "a", 4: None},
    )

    assert index_by_key(table.rows, "id", "text") == {-3: "a"}
    assert changed(table, folder / "third", {-3: None}).rows.isEmpty()


def test_register_rejects_existing_managed_table(spark, tmp_path):
    table = stored(Folder(spark, tmp_path), {1: "a"}, Layout(None, 10))
    spark.sql("CREATE DATABASE foreign_books")
    spark.sql(
        f"CREATE TABLE foreign_books.t ({SCHEMA}, keys_from bigint) USING parquet PARTITIONED BY (keys_from)"
    )

    with pytest.raises(ValueError, match="not as an external table"):
        table.register("foreign_books.t", str(tmp_path))


def test_sync_with_small_partitions_matches_reference_model(spark, messy, tmp_path):
    model = build_reference_model(messy)

    reports = sync_warehouse(
        spark, messy, tmp_path, buckets=2, file_rows=40, by_digest=True
    )

    for run_date in RUN_DATES:
        assert index_by_key(
            reports.filter(reports.run_date == run_date),
            "step",
            "status",
            "changed_rows",
        ) == model.run(run_date)
        for name in STATE_TABLES:
            assert_same_rows(
                Tables(spark, f"{tmp_path}/{run_date}/state")[name], model.rows(name)
            )


def test_incremental_sync_avoids_mirror_shuffle_reuses_partitions_and_resumes_after_failure(
    spark, tmp_path, as_if_large, monkeypatch
):
    def build_entry_pages(run_date, keys):
        return pages(
            "time_entries", [make.entry_xml(entry(key)) for key in keys], run_date
        )

    entries = [entry(key, posted=True, ledger_id=key) for key in range(1, 91)]
    ledger = [ledger_row(key, key) for key in range(1, 91)]
    feed_pages = build_entry_pages(RUN_DATES[0], range(1, 91))
    data_dir = write_tables(
        tmp_path,
        time_entries=entries,
        work_ledger=ledger,
        issues=[issue(100)],
        feed_pages=feed_pages,
    )
    out_dir = tmp_path / "out"
    plans = {}
    original_compute = WarehouseRun._compute
    original_write = RangedTable._write
    sync_warehouse(spark, data_dir, out_dir, database="books", buckets=2, file_rows=15)
    append_table_file(
        data_dir, "feed_pages", build_entry_pages(RUN_DATES[1], [*range(1, 90), 91])
    )

    def compute_spy(run, step, work):
        plans[step.name] = get_query_plan(df := original_compute(run, step, work))
        return df

    def write_spy(table, df, starts, target, deal):
        plans[table.schema] = get_query_plan(df), deal
        original_write(table, df, starts, target, deal)

    monkeypatch.setattr(WarehouseRun, "_compute", compute_spy)
    monkeypatch.setattr(RangedTable, "_write", write_spy)
    with inject_write_failure("report"), pytest.raises(OSError):
        sync_warehouse(spark, data_dir, out_dir, database="books")
    assert_same_rows(spark.table("books.work_ledger").drop("keys_from"), ledger)
    report = sync_warehouse(spark, data_dir, out_dir, database="books")

    rewrite_plan, repartitioned = plans[SCHEMAS["time_entries"]]
    assert "Bucketed: true" in plans["entries"] and not re.search(
        r"Exchange\nInput .*posted", plans["entries"]
    )
    assert (
        "Bucketed: true" in rewrite_plan
        and not repartitioned
        and nodes(rewrite_plan, "Exchange") == rewrite_plan.count("BY_NUM") == 2
    )
    model = build_reference_model(data_dir)
    state_dir = f"{out_dir}/{RUN_DATES[1]}/state"
    assert (
        index_by_key(report, "step", "status", "changed_rows")
        == [model.run(run_date) for run_date in RUN_DATES[:2]][-1]
    )
    for name in STATE_TABLES:
        assert_same_rows(
            spark.table(f"books.{name}").drop("keys_from"), model.rows(name)
        )
    partition_counts = state_partitions(spark, state_dir).groupBy("table_name")
    partition_counts = partition_counts.agg(
        count("*").alias("all"),
        count_if(col("location").contains(state_dir)).alias("new"),
    )
    assert index_by_key(partition_counts, "table_name", "all", "new") == dict(
        time_entries=(3, 1), work_ledger=(6, 1), issues=(1, 0)
    )
    assert (
        sync_warehouse(spark, data_dir, out_dir).isEmpty()
        and not posting_backlog(spark, state_dir).isEmpty()
    )

    register_state(spark, f"{out_dir}/{RUN_DATES[0]}/state", "books")
    assert_same_rows(spark.table("books.work_ledger").drop("keys_from"), ledger)


def test_posting_and_retraction_rewrite_one_partition_per_table_and_resume_after_failure(
    spark, tmp_path
):
    entries = [
        entry(key, posted=key < 60, ledger_id=key % 60, deleted=key == 25)
        for key in range(1, 61)
    ]
    ledger = [ledger_row(key, key) for key in range(1, 60)]
    partitioned_dir = f"{tmp_path}/ranged"
    data_dir = write_tables(
        tmp_path, time_entries=entries, work_ledger=ledger, issues=[issue(100)]
    )

    layout = store_in_ranges(
        spark, data_dir, partitioned_dir, buckets=2, file_rows=10
    ).filter("table_name = 'time_entries'")

    assert index_by_key(layout, "first_key", "last_key", "rows") == {
        1: (20, 20),
        21: (40, 20),
        41: (60, 20),
    }
    for job, updated_filter in (
        (post_to_ledger, "id = 60 AND ledger_id = 60"),
        (retract_postings, "id = 25 AND retracted"),
    ):
        out_dir = tmp_path / job.__name__
        with patch.object(
            Folder, "save_note", side_effect=OSError("made-up stop")
        ), pytest.raises(OSError):
            job(spark, partitioned_dir, out_dir)
        assert_matches_sql_definition(
            job(spark, partitioned_dir, out_dir), data_dir, job.__name__
        )
        output_df = Tables(spark, out_dir).time_entries
        assert (
            output_df.count(),
            output_df.filter(updated_filter).count(),
            len([*out_dir.glob("*.ranges/keys_from=*")]),
        ) == (60, 1, 2)


@pytest.mark.parametrize("partitions", ["2", "3", "8"])
def test_join_uses_bucket_count_regardless_of_shuffle_partitions(
    spark, tmp_path, as_if_large, partitions
):
    table = stored(
        Folder(spark, tmp_path), dict.fromkeys(range(20), "stored"), Layout(3, 100)
    )

    with settings(
        spark, {"spark.sql.shuffle.partitions": partitions}
    ), table.bucketed_rows() as bucketed_df:
        joined_df = table.aligned(
            bucketed_df.join(
                spark.range(30).groupBy((col("id") + 5).alias("id")).count(), "id"
            )
        )
        plan = get_query_plan(joined_df)
        assert (
            not re.search(r"Exchange\nInput .*text", plan)
            and len(joined_df.collect()) == 15
        )
        assert (
            nodes(plan, "Exchange") == 1
            and "partial_count" in plan
            and "Broadcast" not in plan
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_bucket_count_overrides_aqe_initial_partition_num(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "50")
    table = stored(
        Folder(session, tmp_path), dict.fromkeys(range(20), "stored"), Layout(4, 100)
    )

    with table.bucketed_rows() as bucketed_df:
        joined_df = table.aligned(
            bucketed_df.join(
                session.range(30).groupBy((col("id") + 5).alias("id")).count(), "id"
            )
        )
        assert (
            nodes(get_query_plan(joined_df), "Exchange") == 1
            and len(joined_df.collect()) == 15
        )
    assert not session.sql("SHOW VIEWS IN global_temp LIKE 'hourbridge*'").collect()
