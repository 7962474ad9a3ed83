"""Resuming interrupted fetches and syncing with missing listings. Recorded pages or local files stub the tracker."""

from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from hourbridge.feeds.pages import LISTING_KEY, PAGE_KEY, DuplicatePageFilter
from hourbridge.plans.ingest.landing import land_pages, read_landed_pages
from hourbridge.plans.ingest.quality import feed_completeness
from hourbridge.plans.sync.from_tracker import sync_from_tracker
from hourbridge.plans.sync.in_warehouse import store_in_ranges
from hourbridge.plans.sync.nightly import sync_announced_run
from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.sources.storage import Folder, stage
from hourbridge.sources.tables import Tables
from hourbridge.sources.tracker import RecordedSource
from tests import builders as make
from tests.builders import (
    RUN_DATE,
    run_listing,
    ledger_row,
    entry,
    issue,
    pages,
    read_table,
    write_tables,
)
from tests.row_by_row import build_reference_model
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    index_by_key,
    nodes,
    get_query_plan,
    settings,
)

POSTED_TABLES = {
    "issues": [issue(100)],
    "time_entries": [entry(key, posted=True, ledger_id=key) for key in (1, 2, 3)],
    "work_ledger": [ledger_row(key, key) for key in (1, 2, 3)],
}


@dataclass
class RecordingSpy:
    """A ``RecordedSource`` spy that logs each batch's listing IDs and offsets, and fails after ``waves`` batches."""

    recording: RecordedSource
    waves: int = 99
    asked: list = field(default_factory=list)

    def answer(self, requests):
        if len(self.asked) == self.waves:
            raise ConnectionError("made-up breakdown")
        self.asked.append(
            sorted((row.listing_id, row.page_offset) for row in requests.collect())
        )
        return self.recording.answer(requests)


def listing(listing_id, keys):
    return pages(
        "time_entries", [make.entry_xml(entry(key)) for key in keys], listing=listing_id
    )


def test_resumed_fetch_keeps_completed_batches_and_requests_only_missing_pages(
    spark, tmp_path, as_if_large
):
    recorded = Tables(
        spark,
        write_tables(tmp_path, feed_pages=listing(1, range(550)) + listing(2, [])),
    ).feed_pages
    listings = stage(
        recorded.select(*LISTING_KEY)
        .distinct()
        .withColumn("listing_filter", lit("all"))
    )
    failing_spy = RecordingSpy(RecordedSource(recorded.filter("page_offset != 100")), 2)
    folder = Folder(spark, tmp_path / "out")

    with pytest.raises(ConnectionError):
        land_pages(failing_spy, listings, folder, pages_per_wave=2)
    land_pages(
        retry_spy := RecordingSpy(RecordedSource(recorded)),
        listings,
        folder,
        pages_per_wave=3,
    )

    assert failing_spy.asked == [[(1, 0), (2, 0)], [(1, 100), (1, 200)]]
    assert retry_spy.asked == [[], [(1, 100), (1, 300), (1, 400)], [(1, 500)]]
    assert_same_rows(
        read_landed_pages(folder).select(*PAGE_KEY, "body").dropna(),
        recorded.select(*PAGE_KEY, "body"),
    )


def test_missing_listing_deletes_nothing_and_retry_fetches_only_that_listing(
    spark, tmp_path
):
    data = write_tables(
        tmp_path,
        feed_pages=listing(1, [1, *range(10, 120)]) + listing(2, [2, 4]),
        **POSTED_TABLES,
    )
    recorded = Tables(spark, data).feed_pages
    out = tmp_path / "out"
    model = build_reference_model(data)

    def run_sync(source):
        return index_by_key(
            sync_from_tracker(spark, data, out, source=source),
            "step",
            "attempt",
            "status",
            "changed_rows",
        )

    first = run_sync(RecordedSource(recorded.filter("listing_id != 1")))
    with pytest.raises(ConnectionError):
        run_sync(RecordingSpy(RecordedSource(recorded), waves=1))
    second = run_sync(retry_spy := RecordingSpy(RecordedSource(recorded)))

    steps = ("fetch", "entries", "tombstones", "postings")
    assert [first[step] for step in steps] == [
        (1, "failed", 1),
        (1, "failed", 1),
        (1, "skipped", 0),
        (1, "skipped", 0),
    ]
    assert [second[step] for step in steps] == [
        (2, "ok", 2),
        (2, "ok", 110),
        (2, "ok", 1),
        (2, "ok", 111),
    ]
    assert (
        retry_spy.asked == [[], [(1, 100)]]
        and len(read_table(out / "attempts/1", "report")) == 9
    )
    assert_same_rows(
        read_table(out / "attempts/1/state", "work_ledger"),
        POSTED_TABLES["work_ledger"],
    )
    model.run(RUN_DATE)
    for name in STATE_TABLES:
        assert_same_rows(read_table(out / "attempts/2/state", name), model.rows(name))


def test_sync_from_endpoint_redacts_access_key_from_landed_data(spark, tmp_path):
    access_key = "made-up-key"
    tracker_dir = tmp_path / "tracker"
    out = tmp_path / "out"
    records = [
        make.entry_xml(entry(1, comments=f"see ?key={access_key}")),
        make.entry_xml(entry(4)),
    ]
    tracker_dir.mkdir()
    records_by_resource = {
        "users.xml?": [],
        "issues.xml?status_id=*&cf_5=>=0&": [],
        "time_entries.xml?": records,
    }
    for resource, page_records in records_by_resource.items():
        Path(f"{tracker_dir}/{resource}limit=100&offset=0&key={access_key}").write_text(
            make.body(page_records)
        )
    data = write_tables(tmp_path / "data")
    options = {"endpoint": tracker_dir.as_uri(), "access_key": access_key}
    store_in_ranges(
        spark, write_tables(tmp_path, **POSTED_TABLES), state_dir := f"{tmp_path}/state"
    )

    report = sync_from_tracker(
        spark, data, out, run_date=RUN_DATE, state_dir=state_dir, **options
    )

    changed = index_by_key(
        report.filter("status != 'ok' OR changed_rows > 0"), "step", "changed_rows"
    )
    assert changed == dict(fetch=3, entries=2, tombstones=2, postings=1, retractions=2)
    mirror = Tables(spark, out / "attempts/1/state").ranged("time_entries")
    assert access_key not in str(read_table(out, "feed_pages") + mirror.rows.collect())
    with pytest.raises(ValueError, match="belongs to the run of 2024-02-01"):
        sync_from_tracker(spark, data, out, run_date=RUN_DATE.replace(day=2), **options)


def test_feed_fails_when_an_announced_listing_is_missing(spark, tmp_path):
    announced = [run_listing("time_entries", listing_id) for listing_id in (1, 1, 2)]
    announced.append(run_listing("users", 1, RUN_DATE.replace(day=2)))
    data = write_tables(
        tmp_path, feed_pages=listing(2, [2, 4]), run_listings=announced, **POSTED_TABLES
    )

    report = sync_announced_run(spark, data)
    audit = feed_completeness(spark, data)

    assert index_by_key(
        report.filter("stage IN (3, 4)"), "step", "status", "changed_rows"
    ) == {
        "entries": ("failed", 1),
        "tombstones": ("skipped", 0),
        "postings": ("skipped", 0),
        "retractions": ("ok", 0),
    }
    entries_audit = audit.filter("feed = 'time_entries'")
    assert index_by_key(
        entries_audit,
        "listing_id",
        "total_count",
        "records",
        "complete",
        "feed_complete",
    ) == {1: (None, 0, False, False), 2: (2, 2, True, False)}
    assert assert_matches_sql_definition(audit, data, "feed_completeness") == 3
    assert_matches_sql_definition(report, data, "sync_announced_run")


def build_pages_with_duplicates(spark, count):
    """Build ``count`` pages across ten listings, plus a duplicate of every tenth page."""
    ids = spark.range(count).union(spark.range(0, count, 10))
    key_exprs = (
        "date'2024-02-01' run_date",
        "'users' feed",
        f"id * 10 DIV {count} listing_id",
        "id * 100 page_offset",
    )
    return stage(ids.selectExpr("id AS fetch_id", *key_exprs, "'' AS body"))


def test_most_pages_skip_deduplication_even_when_duplicates_exceed_broadcast_threshold(
    spark,
):
    landed = build_pages_with_duplicates(spark, 20_000)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        routed = DuplicatePageFilter(landed).choose(
            landed, lambda df: df, lambda df: df.replace("", "chosen")
        )
        dedup_ids = [row.fetch_id for row in routed.filter("body = 'chosen'").collect()]

    assert (
        routed.count() == 22_000
        and sum(key % 10 == 0 for key in dedup_ids) == 4_000
        and len(dedup_ids) < 5_500
    )


def test_large_request_set_joins_recorded_pages_by_listing_without_shuffle(spark):
    recorded = build_pages_with_duplicates(spark, 20_000)
    requests = stage(
        recorded.filter("fetch_id % 2000 BETWEEN 1 AND 1500")
        .select(*PAGE_KEY)
        .distinct()
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        matched = RecordedSource(recorded)._requested(requests)
        assert (
            nodes(get_query_plan(matched), "Exchange") == 0
            and matched.count() == 16_500
        )
