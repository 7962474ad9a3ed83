"""Test that the streaming sync reprocesses only the IDs affected by late-arriving pages and keeps ledger keys stable."""

import time

import pytest

from hourbridge.feeds import xml_reader
from hourbridge.plans.sync.run import SyncFailed
from hourbridge.sources.tables import SCHEMAS, Tables
from hourbridge.streaming import revisions, sync
from hourbridge.streaming.runner import TriggerOptions
from hourbridge.streaming.sinks import read_output
from hourbridge.streaming.sync import stream_sync_all, synced_state
from tests import builders as make
from tests.builders import (
    entry,
    issue,
    append_table_file,
    pages,
    read_table,
    write_tables,
)
from tests.messy import RUN_DATES, LARGE_ID_BASE
from tests.row_by_row import assert_matches_replay
from tests.support import inject_write_failure, index_by_key


def listing(run_date, listing_id, *entries):
    return pages(
        "time_entries", list(map(make.entry_xml, entries)), run_date, listing_id
    )


def ledger_keys(spark, out_dir):
    return index_by_key(
        Tables(spark, synced_state(spark, out_dir)).work_ledger,
        "ledger_id",
        "source_entry_id",
    )


def test_late_page_is_parsed_incrementally_and_only_affected_ids_are_compared(
    spark, tmp_path, monkeypatch
):
    other_entries = [entry(key) for key in range(10, 40)]
    feed_pages = [
        page
        for run in RUN_DATES[:2]
        for page in listing(run, 1, entry(1), entry(2))
        + listing(run, 2, *other_entries)
    ]
    data_dir = write_tables(tmp_path, feed_pages=feed_pages, issues=[issue(100)])
    out_dir = tmp_path / "out"
    stream_sync_all(spark, data_dir, out_dir)
    initial_keys = ledger_keys(spark, out_dir)
    initial_paths = set((out_dir / "runs").rglob("*"))
    parse_count = spark.sparkContext.accumulator(0)
    original_read_page = xml_reader._read_page
    compared_ids = set()
    original_merge = revisions.merged_rows

    def read_page_spy(*args):
        parse_count.add(1)
        return original_read_page(*args)

    def merge_spy(stored, snapshot, spec):
        compared_ids.update(index_by_key(stored, "id"), index_by_key(snapshot, "id"))
        return original_merge(stored, snapshot, spec)

    monkeypatch.setattr(xml_reader, "_read_page", read_page_spy)
    monkeypatch.setattr(revisions, "merged_rows", merge_spy)
    append_table_file(
        data_dir,
        "feed_pages",
        [
            *feed_pages,
            *listing(RUN_DATES[0], 2, *other_entries),
            make.fetch("time_entries", "<", run=RUN_DATES[0]),
        ],
    )
    stream_sync_all(spark, data_dir, out_dir)
    assert (
        set((out_dir / "runs").rglob("*")) == initial_paths and parse_count.value == 2
    )
    assert [
        row.reason for row in read_output(spark, f"{out_dir}/quarantine").collect()
    ] == ["malformed"]

    append_table_file(
        data_dir, "feed_pages", listing(RUN_DATES[0], 1, entry(1, hours=5), entry(3))
    )
    reports_df = stream_sync_all(spark, data_dir, out_dir)

    assert (
        compared_ids == {1, 2, 3}
        and parse_count.value == 3
        and ledger_keys(spark, out_dir) == initial_keys
    )
    assert_matches_replay(
        reports_df, Tables(spark, synced_state(spark, out_dir)), data_dir
    )


def test_ledger_keys_are_stable_across_removal_failure_and_reinsertion(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_pages=listing(RUN_DATES[0], 1, entry(5), entry(6)),
        issues=[issue(100)],
    )
    out_dir, key_history = tmp_path / "out", []

    for entry_ids in ([], [4, 5], [3, 4, 6]):
        if entry_ids:
            append_table_file(
                data_dir, "feed_pages", listing(RUN_DATES[0], 1, *map(entry, entry_ids))
            )
        if 3 in entry_ids:
            with inject_write_failure("postings"), pytest.raises(SyncFailed):
                stream_sync_all(spark, data_dir, out_dir)
            assert ledger_keys(spark, out_dir) == key_history[-1]
        stream_sync_all(spark, data_dir, out_dir)
        key_history.append(ledger_keys(spark, out_dir))

    assert key_history == [{1: 5, 2: 6}, {1: 5, 3: 4}, {2: 6, 3: 4, 4: 3}]


def test_completed_run_is_applied_while_later_files_are_pending(
    spark, tmp_path, monkeypatch
):
    def build_complete_run(run_date):
        return (
            pages("users", [], run_date)
            + pages("issues", [], run_date)
            + listing(run_date, 1, entry(1))
        )

    data_dir = write_tables(tmp_path)
    out_dir = tmp_path / "out"
    original_take_in = sync._ContinuousSync.take_in
    for feed_pages in (
        build_complete_run(RUN_DATES[0]),
        build_complete_run(RUN_DATES[1])[:1],
    ):
        time.sleep(0.01)
        append_table_file(data_dir, "feed_pages", feed_pages)

    def delay_last_batch_until_first_publish(job, batch, batch_id):
        deadline = time.monotonic() + 180
        while batch_id == 2 and not (out_dir / "current").exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)
        original_take_in(job, batch, batch_id)

    monkeypatch.setattr(
        sync._ContinuousSync, "take_in", delay_last_batch_until_first_publish
    )
    reports_df = stream_sync_all(
        spark,
        data_dir,
        out_dir,
        pace=TriggerOptions(files_per_batch=1),
        hold_unfinished=True,
    )

    assert index_by_key(
        reports_df.filter("step = 'entries'"), "run_date", "status"
    ) == {RUN_DATES[0]: "ok"}


def test_messy_runs_match_replay_after_late_page_replacements(spark, messy, tmp_path):
    tables = {name: read_table(messy, name) for name in SCHEMAS}
    feed_pages = [
        page
        for page in tables["feed_pages"]
        if page["run_date"] in (RUN_DATES[0], RUN_DATES[2])
    ]
    first_run_pages = [
        page
        for page in feed_pages
        if (page["run_date"], page["listing_id"]) == (RUN_DATES[0], LARGE_ID_BASE)
    ]
    latest_fetches = {
        (page["feed"], page["page_offset"]): page
        for page in sorted(first_run_pages, key=lambda page: page["fetch_id"])
    }
    data_dir = write_tables(
        tmp_path,
        **tables
        | {
            "feed_pages": [
                page for page in feed_pages if page not in latest_fetches.values()
            ]
        },
    )
    out_dir = tmp_path / "out"
    layout = {"buckets": 2, "file_rows": 60}

    stream_sync_all(spark, data_dir, out_dir, **layout)
    initial_keys = ledger_keys(spark, out_dir)
    append_table_file(data_dir, "feed_pages", list(latest_fetches.values()))
    reports_df = stream_sync_all(spark, data_dir, out_dir, **layout)

    assert_matches_replay(
        reports_df, Tables(spark, synced_state(spark, out_dir)), data_dir
    )
    assert all(
        initial_keys.get(key, entry_id) == entry_id
        for key, entry_id in ledger_keys(spark, out_dir).items()
    )
