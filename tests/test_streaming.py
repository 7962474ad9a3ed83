"""Streaming jobs produce the same result regardless of arrival order, batch size and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hourbridge.catalog import jobs
from hourbridge.feeds import xml_reader
from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.sources.storage import Folder, create_literal_df
from hourbridge.sources.tables import RUN_LISTINGS_SCHEMA, SCHEMAS, Tables
from hourbridge.streaming.entries import stream_logging_sessions
from hourbridge.streaming.ledger import (
    RESERVED_KEYS_ABOVE,
    stream_match_postings,
    stream_overrun_alerts,
    stream_post_to_ledger,
)
from hourbridge.streaming.pages import stream_distinct_versions, stream_plan_rollup
from hourbridge.streaming.runner import TriggerOptions
from hourbridge.streaming.sinks import AppendOnlyTable, UpsertTable, read_output
from hourbridge.streaming.sync import stream_sync_all, synced_state
from tests import builders as make
from tests.builders import (
    LOGGED_AT,
    ledger_row,
    entry,
    issue,
    issue_xml,
    append_table_file,
    pages,
    read_table,
    work_order,
    write_tables,
)
from tests.messy import RUN_DATES
from tests.row_by_row import RowByRowSync, assert_matches_replay
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    run_sql_definition,
    index_by_key,
)

STREAMED_TABLES_BY_JOB = {
    "stream_mirror_entries": ["feed_pages"],
    "stream_feed_progress": ["feed_pages"],
    "stream_distinct_versions": ["feed_pages"],
    "stream_plan_rollup": ["feed_pages"],
    "stream_match_postings": ["time_entries", "work_ledger"],
    "stream_daily_hours": ["time_entries"],
    "stream_logging_sessions": ["time_entries"],
    "stream_overrun_alerts": ["work_ledger"],
}


def run_stream_with_restart(spark, job_name, tables, streamed_tables, base_dir):
    """Run a job on input split into three files, simulating a crash and restart after the first batch is written."""
    data_dir = write_tables(
        base_dir, **tables | {table: tables[table][0::3] for table in streamed_tables}
    )
    out_dir = base_dir / "out"
    jobs()[job_name](spark, data_dir, out_dir)
    shutil.rmtree(out_dir / "checkpoint/commits")
    for part in (1, 2):
        for table in streamed_tables:
            append_table_file(data_dir, table, tables[table][part::3])
    return jobs()[job_name](
        spark, data_dir, out_dir, pace=TriggerOptions(files_per_batch=1)
    )


@pytest.fixture
def shuffled(messy):
    tables = {name: read_table(messy, name) for name in SCHEMAS}
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    return tables


@pytest.mark.parametrize("name", STREAMED_TABLES_BY_JOB)
def test_stream_matches_sql_definition_with_small_and_replayed_batches(
    spark, messy, shuffled, tmp_path, name
):
    assert_matches_sql_definition(
        run_stream_with_restart(
            spark, name, shuffled, STREAMED_TABLES_BY_JOB[name], tmp_path
        ),
        messy,
        name,
    )


def test_each_entry_is_posted_once_with_a_new_ledger_id(
    spark, messy, shuffled, tmp_path
):
    shuffled["time_entries"] += shuffled["time_entries"][1:90]

    postings = run_stream_with_restart(
        spark, "stream_post_to_ledger", shuffled, ["time_entries"], tmp_path
    )

    assert_same_rows(
        postings.drop("ledger_id"),
        run_sql_definition(messy, "post_to_ledger").drop_columns("ledger_id"),
    )
    assert min(index_by_key(postings, "ledger_id")) > max(
        row["ledger_id"] for row in shuffled["time_entries"] + shuffled["work_ledger"]
    )


def test_generated_ids_exceed_late_arriving_ids_and_output_ledger_is_complete(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        issues=[issue(100)],
        work_ledger=[ledger_row(5)],
        time_entries=[entry(1)],
    )
    out_dir = tmp_path / "out"
    (ledger_id,) = index_by_key(
        stream_post_to_ledger(spark, data_dir, out_dir), "ledger_id"
    )

    written_back = entry(1, posted=True, ledger_id=ledger_id)
    retracted = entry(2, deleted=True, ledger_id=2**50)
    append_table_file(data_dir, "time_entries", [written_back, retracted, entry(3)])
    stream_post_to_ledger(spark, data_dir, out_dir)

    output_ledger = index_by_key(
        read_output(spark, out_dir / "work_ledger"), "ledger_id", "source_entry_id"
    )
    assert ledger_id > 2**50 and output_ledger == {
        5: None,
        ledger_id: 1,
        ledger_id + 1: 3,
    }
    append_table_file(
        data_dir,
        "time_entries",
        [entry(4, posted=True, ledger_id=RESERVED_KEYS_ABOVE + 1)],
    )
    with pytest.raises(StreamingQueryException, match="reserved ledger key"):
        stream_post_to_ledger(spark, data_dir, out_dir)


def test_ledger_row_stays_unmatched_until_its_entry_arrives(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        time_entries=[entry(1)],
        work_ledger=[ledger_row(11, 1), ledger_row(12, 2), ledger_row(13, 3)],
    )
    out_dir = tmp_path / "out"
    stream_match_postings(spark, data_dir, out_dir)
    assert sorted(
        index_by_key(read_output(spark, out_dir / "unmatched_rows"), "ledger_id")
    ) == [12, 13]

    append_table_file(data_dir, "time_entries", [entry(2)])
    assert sorted(
        index_by_key(stream_match_postings(spark, data_dir, out_dir), "ledger_id")
    ) == [11, 12]
    assert sorted(
        index_by_key(read_output(spark, out_dir / "unmatched_rows"), "ledger_id")
    ) == [13]


def test_late_entry_merges_two_sessions(spark, tmp_path):
    def build_entry_at(minutes, **offset_kwargs):
        return entry(
            minutes, created_on=LOGGED_AT + timedelta(minutes=minutes, **offset_kwargs)
        )

    data_dir = write_tables(
        tmp_path,
        time_entries=[
            build_entry_at(0),
            build_entry_at(60),
            build_entry_at(90, microseconds=1),
        ],
    )
    out_dir = tmp_path / "out"
    assert stream_logging_sessions(spark, data_dir, out_dir).count() == 3

    append_table_file(data_dir, "time_entries", [build_entry_at(30)])
    sessions = index_by_key(
        stream_logging_sessions(spark, data_dir, out_dir), "session_start", "entries"
    )
    assert sessions == {
        LOGGED_AT: 3,
        LOGGED_AT + timedelta(minutes=90, microseconds=1): 1,
    }


def test_alert_is_retracted_when_hours_drop_below_threshold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, work_orders=[work_order(1, 10)], work_ledger=[ledger_row(1, hours=15)]
    )
    out_dir = tmp_path / "out"
    assert index_by_key(
        stream_overrun_alerts(spark, data_dir, out_dir), "threshold", "booked_hours"
    ) == {80: 15, 100: 15, 150: 15}

    append_table_file(data_dir, "work_ledger", [ledger_row(2, hours=-7)])
    assert index_by_key(
        stream_overrun_alerts(spark, data_dir, out_dir), "threshold", "booked_hours"
    ) == {80: 8}


def test_rollup_moves_hours_of_reassigned_issue_and_drops_empty_work_order(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, issues=[issue(1, 7, 2), issue(2, 8, None)])
    out_dir = tmp_path / "out"
    assert index_by_key(
        stream_plan_rollup(spark, data_dir, out_dir),
        "work_order_id",
        "issues",
        "estimated_hours",
    ) == {7: (1, 16), 8: (1, 0)}

    append_table_file(
        data_dir, "feed_pages", pages("issues", [issue_xml(issue(1, 8, 3))])
    )
    assert index_by_key(
        stream_plan_rollup(spark, data_dir, out_dir),
        "work_order_id",
        "issues",
        "estimated_hours",
    ) == {8: (2, 24)}


def test_run_is_synced_after_its_last_page_arrives(spark, shuffled, tmp_path):
    run_dates = RUN_DATES[-2:]
    shuffled["feed_pages"] = [
        page for page in shuffled["feed_pages"] if page["run_date"] in run_dates
    ]
    late_pages = [
        page
        for page in shuffled["feed_pages"]
        if (page["run_date"], page["page_offset"]) == (run_dates[1], 100)
    ]
    data_dir = write_tables(
        tmp_path,
        **shuffled
        | {
            "feed_pages": [
                page for page in shuffled["feed_pages"] if page not in late_pages
            ]
        },
    )
    out_dir = tmp_path / "out"

    assert {
        row.run_date
        for row in stream_sync_all(
            spark, data_dir, out_dir, hold_unfinished=True
        ).collect()
    } == {run_dates[0]}
    append_table_file(data_dir, "feed_pages", late_pages)
    reports = stream_sync_all(spark, data_dir, out_dir)

    model = RowByRowSync(shuffled)
    for run_date in run_dates:
        assert index_by_key(
            reports.filter(reports.run_date == run_date),
            "step",
            "status",
            "changed_rows",
        ) == model.run(run_date)
    for name in STATE_TABLES:
        assert_same_rows(
            Tables(spark, synced_state(spark, out_dir))[name], model.rows(name)
        )


def build_run_with_two_listings(run_date, *extra_entry_ids):
    """Build the pages of a complete run: entry 1 in the first listing, entry 2 and any extras in the second."""
    return [
        *pages("users", [], run_date),
        *pages("issues", [issue_xml(issue(100))], run_date),
        *pages("time_entries", [make.entry_xml(entry(1))], run_date, listing=1),
        *pages(
            "time_entries",
            [make.entry_xml(entry(key)) for key in (2, *extra_entry_ids)],
            run_date,
            listing=2,
        ),
    ]


POSTED_TABLES = {
    "issues": [issue(100)],
    "time_entries": [entry(key, posted=True, ledger_id=key) for key in (1, 2)],
    "work_ledger": [ledger_row(key, key) for key in (1, 2)],
}


@pytest.mark.parametrize("late", ["listing", "retry", "run"])
def test_synced_tables_match_replay_with_late_arriving_pages(spark, tmp_path, late):
    failed_fetch = make.fetch("time_entries", None, run=RUN_DATES[0], listing=2)
    older_run = build_run_with_two_listings(RUN_DATES[0], 3)
    newer_run = build_run_with_two_listings(RUN_DATES[1], 4)
    initial_pages, late_pages = {
        "listing": (newer_run[:-1], newer_run[-1:]),
        "retry": (
            [*older_run[:-1], failed_fetch, newer_run[0]],
            [older_run[-1], *newer_run[1:]],
        ),
        "run": (newer_run, older_run),
    }[late]
    data_dir = write_tables(tmp_path, feed_pages=initial_pages, **POSTED_TABLES)
    out_dir = tmp_path / "out"

    stream_sync_all(spark, data_dir, out_dir)
    append_table_file(data_dir, "feed_pages", late_pages)
    reports = stream_sync_all(spark, data_dir, out_dir)

    assert_matches_replay(
        reports, Tables(spark, synced_state(spark, out_dir)), data_dir
    )


def test_sample_run_paused_between_listings_matches_batch_sync(
    spark, samples, tmp_path
):
    tables = {name: read_table(samples / "sf0.01", name) for name in SCHEMAS}
    run_date = max(page["run_date"] for page in tables["feed_pages"])
    tables["feed_pages"] = [
        page for page in tables["feed_pages"] if page["run_date"] == run_date
    ]
    entry_pages = [
        page for page in tables["feed_pages"] if page["feed"] == "time_entries"
    ]
    first_listing_id = min(entry_pages, key=lambda page: page["fetch_id"])["listing_id"]
    late_pages = [
        page for page in entry_pages if page["listing_id"] != first_listing_id
    ]
    initial_pages = [page for page in tables["feed_pages"] if page not in late_pages]
    data_dir = write_tables(tmp_path, **tables | {"feed_pages": initial_pages})
    out_dir = tmp_path / "out"

    stream_sync_all(spark, data_dir, out_dir)
    append_table_file(data_dir, "feed_pages", late_pages)
    reports = stream_sync_all(spark, data_dir, out_dir)

    assert late_pages
    assert_matches_replay(
        reports, Tables(spark, synced_state(spark, out_dir)), data_dir
    )


def test_declared_listing_without_pages_defers_run_and_skips_tombstones(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feed_pages=build_run_with_two_listings(RUN_DATES[0])[:-1],
        **POSTED_TABLES,
    )
    out_dir = tmp_path / "out"
    Folder(spark, data_dir).write(
        "run_listings",
        create_literal_df(
            spark, [(2, RUN_DATES[0], "time_entries")] * 2, RUN_LISTINGS_SCHEMA
        ),
    )
    assert (
        stream_sync_all(spark, data_dir, out_dir, hold_unfinished=True).isEmpty()
        and synced_state(spark, out_dir) is None
    )

    append_table_file(data_dir, "feed_pages", pages("users", [], RUN_DATES[1]))

    tombstones = stream_sync_all(spark, data_dir, out_dir).filter("step = 'tombstones'")
    assert index_by_key(tombstones, "run_date", "status") == dict.fromkeys(
        RUN_DATES[:2], "skipped"
    )
    assert_same_rows(
        Tables(spark, synced_state(spark, out_dir)).work_ledger,
        POSTED_TABLES["work_ledger"],
    )


def test_continuous_sync_processes_run_that_arrives_while_idle(
    spark, shuffled, tmp_path
):
    data_dir = write_tables(tmp_path, **shuffled | {"feed_pages": []})
    out_dir = tmp_path / "out"

    def wait_for(path):
        deadline = time.monotonic() + 120
        while (
            not path.exists() and not sync_future.done() and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        sync_future = pool.submit(
            stream_sync_all,
            spark,
            data_dir,
            out_dir,
            pace=TriggerOptions(interval="1 second"),
        )
        wait_for(out_dir / "checkpoint/commits/0")
        append_table_file(
            data_dir,
            "feed_pages",
            [
                page
                for page in shuffled["feed_pages"]
                if page["run_date"] == RUN_DATES[0]
            ],
        )
        wait_for(state_pointer := out_dir / "current/0000000000.json")
        synced_while_running = state_pointer.exists() and not sync_future.done()
        for query in spark.streams.active:
            query.stop()

    assert index_by_key(
        sync_future.result(), "step", "status", "changed_rows"
    ) == RowByRowSync(shuffled).run(RUN_DATES[0])
    assert synced_while_running


@pytest.mark.parametrize(
    "name",
    ["stream_mirror_entries", "stream_distinct_versions", "stream_match_postings"],
)
def test_small_batch_prunes_stored_files_by_id_range(
    spark, tmp_path, as_if_large, monkeypatch, name
):
    entries = [entry(key * 10**6) for key in random.Random(5).sample(range(400), 400)]
    feed_pages = pages("time_entries", list(map(make.entry_xml, entries)))
    data_dir = write_tables(tmp_path, time_entries=entries, feed_pages=feed_pages)
    out_dir = tmp_path / "out"
    scanned_row_counts = []
    jobs()[name](spark, data_dir, out_dir)

    def record_scanned_rows(df, probes):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(f"{jobs()[name].__module__}.narrow_to", record_scanned_rows)
    append_table_file(
        data_dir,
        "feed_pages",
        pages(
            "time_entries",
            [make.entry_xml(entry(key * 10**6)) for key in (3, 9)],
            listing=2,
        ),
    )
    append_table_file(
        data_dir, "work_ledger", [ledger_row(key, key * 10**6) for key in (3, 9)]
    )
    jobs()[name](spark, data_dir, out_dir)

    assert 2 <= max(scanned_row_counts) <= 120


def test_append_only_table_prunes_partitions_of_other_runs(spark, tmp_path):
    schema = "fetch_id bigint, run_date date"
    table = AppendOnlyTable(Folder(spark, tmp_path), schema, split_by=["run_date"])
    for batch_id, run_date in enumerate(RUN_DATES[:2]):
        table.append(create_literal_df(spark, [(batch_id, run_date)], schema), batch_id)
    # Deliberately corrupt the older run's file so that any scan that opens it fails.
    (older_file,) = tmp_path.glob(f"*/run_date={RUN_DATES[0]}/*.parquet")
    older_file.write_bytes(b"no parquet")

    assert index_by_key(
        table.read().filter(f"run_date = '{RUN_DATES[1]}'"), "fetch_id", "run_date"
    ) == {1: RUN_DATES[1]}


def test_append_only_table_reads_compacted_batches_after_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendOnlyTable, "PARTS_PER_BUNDLE", 3)
    schema = "fetch_id bigint, run_date date"
    run_dates = {fetch_id: RUN_DATES[fetch_id % 2] for fetch_id in range(-1, 13)}
    for batch_ids in (range(-1, 4), range(2, 13)):
        table = AppendOnlyTable(Folder(spark, tmp_path), schema, split_by=["run_date"])
        for batch_id in batch_ids:
            table.append(
                create_literal_df(spark, [(batch_id, run_dates[batch_id])], schema),
                batch_id,
            )

    stale_bundles = ["batch=0-3"]
    active_bundles = ["batch=0-9", "batch=9-12"]
    assert (
        sorted(path.name for path in tmp_path.glob("_bundles/batch=*"))
        == stale_bundles + active_bundles
    )
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "batch=-1",
        *active_bundles,
        "batch=12",
    }
    assert (
        index_by_key(read_output(spark, tmp_path), "fetch_id", "run_date") == run_dates
    )
    for before in (0, 5, 9, 11, 13):
        expected = {
            fetch_id: run_date
            for fetch_id, run_date in run_dates.items()
            if fetch_id < before
        }
        assert index_by_key(table.read(before), "fetch_id", "run_date") == expected


def test_append_only_table_does_not_compact_large_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendOnlyTable, "PARTS_PER_BUNDLE", 2)
    monkeypatch.setattr(AppendOnlyTable, "MAX_BUNDLE_BYTES", 100)
    table = AppendOnlyTable(Folder(spark, tmp_path), "id bigint")
    for batch_id in range(2):
        table.append(spark.range(50), batch_id)

    assert table.read().count() == 100 and not (tmp_path / "_bundles").exists()


def test_change_stream_parses_each_page_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_read_page = xml_reader._read_page

    def read_page_spy(*args):
        parse_count.add(1)
        return original_read_page(*args)

    monkeypatch.setattr(xml_reader, "_read_page", read_page_spy)
    data_dir = write_tables(
        tmp_path, feed_pages=build_run_with_two_listings(RUN_DATES[0])
    )
    append_table_file(
        data_dir, "feed_pages", build_run_with_two_listings(RUN_DATES[1], 3)
    )

    versions = stream_distinct_versions(
        spark, data_dir, tmp_path / "out", pace=TriggerOptions(files_per_batch=1)
    )

    assert sorted(index_by_key(versions, "id")) == [1, 2, 3] and parse_count.value == 4


def test_upsert_table_reads_consistently_across_compactions_and_expires_old_snapshots(
    spark, tmp_path
):
    schema, rng, expected, history = "key int, value int", random.Random(5), {}, []
    table = UpsertTable.empty(Folder(spark, tmp_path), ["key"], schema)
    for batch_id in range(31):
        history.append(expected)
        changes = {
            key: rng.choice([0, batch_id + 1, batch_id + 1])
            for key in rng.sample(range(9), 4)
        }
        table.upsert(
            create_literal_df(spark, changes.items(), schema),
            batch_id,
            remove_if="value = 0",
        )
        expected = {key: value for key, value in (expected | changes).items() if value}

    assert sorted(path.name for path in tmp_path.glob("*-whole")) == [
        "0000000020-whole",
        "0000000030-whole",
    ]
    assert index_by_key(read_output(spark, tmp_path), "key", "value") == expected
    for batch_id in (21, 25, 30):
        assert (
            index_by_key(table.read(before=batch_id), "key", "value")
            == history[batch_id]
        )
