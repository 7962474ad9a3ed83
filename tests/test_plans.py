"""Test that physical plans scale to large and skewed tables."""

import re

import pyarrow.parquet as pq

from hourbridge.feeds.pages import filter_by_feeds, filter_by_run
from hourbridge.feeds.records import get_latest_snapshot, read_records
from hourbridge.feeds.specs import TIME_ENTRIES
from hourbridge.operators.joins import narrow_to, build_key_range_filter, skew_join
from hourbridge.plans.ledger.posting import get_postable_entries
from hourbridge.plans.mirrors.changes import compare_mirror
from hourbridge.plans.planning.progress_logs import plan_change_history
from hourbridge.plans.reports.exports import sort_by_key
from hourbridge.plans.sync.run import SyncRun
from hourbridge.sources.storage import Folder, stage
from hourbridge.sources.tables import Tables
from tests.builders import RUN_DATE, entry, entry_xml, pages, write_tables
from tests.support import nodes, get_query_plan, settings


def test_large_feed_is_parsed_once_without_shuffling_page_bodies(
    spark, messy, as_if_large, monkeypatch
):
    monkeypatch.setattr("hourbridge.operators.sizing.SMALL_BYTES_PER_CORE", 1024)
    pages_df = filter_by_feeds(
        filter_by_run(Tables(spark, messy).feed_pages, RUN_DATE), TIME_ENTRIES
    )
    plan = get_query_plan(
        get_latest_snapshot(read_records(pages_df, TIME_ENTRIES), TIME_ENTRIES)
    )

    assert nodes(plan, "ArrowEvalPython") == 1 and nodes(plan, "Exchange") == 2
    assert not re.search(r"Exchange\nInput .*body", plan)
    assert (
        "EqualTo(run_date,2024-02-01)" in plan and "EqualTo(feed,time_entries)" in plan
    )
    assert plan.count("as decimal(12,4)") == 1


def test_merge_shuffles_each_side_once(spark, messy, as_if_large):
    tables = Tables(spark, messy)
    records_df = stage(read_records(tables.feed_pages, TIME_ENTRIES))

    assert (
        nodes(
            get_query_plan(compare_mirror(tables, records_df, TIME_ENTRIES)), "Exchange"
        )
        == 2
    )


def test_posting_pushes_down_entry_filters_and_prunes_ledger_columns(
    spark, messy, as_if_large
):
    plan = get_query_plan(get_postable_entries(Tables(spark, messy)))

    assert "Not(EqualTo(deleted,true)), Not(EqualTo(posted,true))" in plan
    assert "ReadSchema: struct<source_entry_id:bigint>" in plan


def test_narrow_to_broadcasts_small_key_set_without_shuffling_large_table(spark):
    filtered_df = narrow_to(spark.range(10**12), spark.range(5))

    assert (
        nodes(get_query_plan(filtered_df), "Exchange") == 0
        and nodes(get_query_plan(filtered_df), "BroadcastHashJoin") == 1
    )
    assert "Join" not in get_query_plan(narrow_to(spark.range(5), spark.range(10**12)))


def test_key_range_filter_covers_all_keys_and_excludes_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr("hourbridge.operators.joins.MAX_INTERVALS", 2)
    df = spark.range(-(10**7), 10**7, 10**6)
    keys_df = df.filter("id / 1e6 IN (-9, -7, 5, 8)").union(
        df.selectExpr("bigint(NULL)")
    )

    assert [
        row.id // 10**6
        for row in df.filter(build_key_range_filter(keys_df, "id")).collect()
    ] == [-9, -8, -7, 5, 6, 7, 8]
    assert df.filter(build_key_range_filter(keys_df.limit(0), "id")).isEmpty()
    monkeypatch.setattr("hourbridge.operators.joins.MAX_KEY_CELLS", 3)
    assert df.filter(build_key_range_filter(keys_df, "id")).count() == 20


def test_pages_fetched_once_are_exploded_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hourbridge.operators.sizing.SMALL_BYTES_PER_CORE", 1)
    data_dir = write_tables(
        tmp_path,
        feed_pages=pages("time_entries", [entry_xml(entry(key)) for key in range(250)]),
    )

    plan = get_query_plan(
        read_records(Tables(spark, data_dir).feed_pages, TIME_ENTRIES)
    )

    assert "posexplode" in plan and nodes(plan, "Exchange") == nodes(plan, "Sort") == 0


def test_published_mirror_applies_all_changes_in_one_join(
    spark, messy, as_if_large, monkeypatch, tmp_path
):
    published = {}
    monkeypatch.setattr(
        SyncRun, "_publish", lambda run, tables: published.update(tables)
    )

    SyncRun(Tables(spark, messy), Folder(spark, tmp_path)).execute()

    assert nodes(get_query_plan(published["time_entries"]), r"\w+Join") == 1


def test_broadcast_depends_on_join_input_size_not_source_size(spark):
    left = spark.range(10**6)
    source_df = stage(spark.range(50_000).selectExpr("xxhash64(id) AS id"))
    exploded_df = stage(spark.range(3)).selectExpr(
        "explode(sequence(id, 1000000)) AS id"
    )
    summary_df = source_df.selectExpr("id % 3 AS id").groupBy("id").count()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "Broadcast" not in get_query_plan(
            skew_join(left, exploded_df, "id", spread_by="id")
        )
        assert "BroadcastHashJoin" in get_query_plan(
            skew_join(left, summary_df, "id", spread_by="id")
        )


def test_exploded_left_side_is_not_broadcast(spark):
    exploded_df = stage(spark.range(3)).selectExpr(
        "explode(sequence(id, 100000)) AS id"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined_df = skew_join(exploded_df, spark.range(50_000), "id", spread_by="id")

        assert (
            "Broadcast" not in get_query_plan(joined_df)
            and joined_df.count() == 3 * 50_000 - 3
        )


def test_logs_are_parsed_without_a_shuffle(spark, messy):
    assert nodes(get_query_plan(plan_change_history(spark, messy)), "Exchange") == 0


def test_sorted_export_writes_multiple_files_in_id_order(
    spark, messy, as_if_large, tmp_path
):
    sort_by_key(spark, messy, tmp_path)

    files = sorted(tmp_path.glob("sorted_entries.parquet/part-*"))
    ids = [key for file in files for key in pq.read_table(file)["id"].to_pylist()]
    assert len(files) > 1 and ids == sorted(set(ids))
