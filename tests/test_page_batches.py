"""Test end to end that the Arrow batch size limit applies to the page parser, whichever Spark session a job uses."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, when

from hourbridge.feeds.xml_reader import parse_page
from hourbridge.plans.ingest.archive import archive_feed_records
from hourbridge.plans.ingest.history import entry_version_history, snapshot_churn
from hourbridge.plans.mirrors.changes import classify_changes
from hourbridge.plans.sync.from_tracker import sync_from_tracker
from hourbridge.plans.sync.states import compare_states
from hourbridge.streaming.sync import stream_sync_all
from tests.builders import entry, entry_xml, pages, write_tables
from tests.messy import RUN_DATES

JOBS_AND_RUNS = [
    (sync_from_tracker, 1),
    (compare_states, 1),
    (classify_changes, 1),
    (archive_feed_records, 1),
    (entry_version_history, 2),
    (stream_sync_all, 1),
    (snapshot_churn, 2),
]


@pytest.mark.parametrize(("job", "runs"), JOBS_AND_RUNS)
def test_oversized_pages_are_sent_in_single_row_arrow_batches(
    spark, tmp_path, monkeypatch, job, runs
):
    batch_count = spark.sparkContext.accumulator(0)
    page_count = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_batch(bodies: pa.Array) -> pa.Array:
        batch_count.add(1)
        page_count.add(len(bodies))
        return pa.array([True] * len(bodies))

    monkeypatch.setattr("hourbridge.session.ARROW_BATCH_BYTES", 100)
    monkeypatch.setattr(
        "hourbridge.feeds.pages.parse_page",
        lambda fields: when(count_batch("body"), parse_page(fields)),
    )
    listings = (
        pages("time_entries", [entry_xml(entry(key))], run, key)
        for run in RUN_DATES[:runs]
        for key in range(1, 13)
    )
    data_dir = write_tables(
        tmp_path, feed_pages=[page for listing in listings for page in listing]
    )

    job(spark.newSession(), data_dir).collect()

    assert batch_count.value == page_count.value >= 12 * runs
