"""Test the file storage, database and tracker API sources. All hosts and access keys are fake."""

import logging
from dataclasses import dataclass
from pathlib import Path
from urllib.error import URLError
from urllib.parse import unquote

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from hourbridge.plans.ingest.landing import fetch_run, scan_paged_feed
from hourbridge.plans.ingest.quality import feed_completeness
from hourbridge.session import run_concurrently
from hourbridge.sources.database import (
    Change,
    ChangeFailed,
    Database,
    embedded_database,
)
from hourbridge.sources.storage import Folder, get_shared_folder, stage, staging_scope
from hourbridge.sources.tables import Tables
from hourbridge.sources.tracker import HttpSource
from tests.builders import (
    RUN_DATE,
    body,
    ledger_row,
    entry,
    issue,
    pages,
    read_table,
    user,
    user_xml,
    write_tables,
)
from tests.support import assert_same_rows, index_by_key, records

API_KEY = "made-up-key"


def test_write_rejects_overwrite_and_leaves_no_table_on_failure(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write("kept", spark.range(3))

    with pytest.raises(FileExistsError):
        folder.write("kept", spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        folder.write(
            "broken",
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made-up fault')) AS id"
            ),
        )
    assert (
        folder.names() == ["kept.parquet"]
        and folder.read("kept", "id bigint").count() == 3
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_staging_scope_removes_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope():
        (scoped_path,) = run_concurrently(
            spark, lambda: stage(unscoped_df).inputFiles()[0]
        )
        assert Folder(spark, scoped_path).exists()

    assert not Folder(spark, scoped_path).exists() and unscoped_df.count() == 3


def test_local_storage_and_embedded_database_are_rejected_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    with pytest.raises(ValueError, match="shared one"), embedded_database(spark):
        pass


def test_database_changes_are_atomic(spark, tmp_path):
    issues_df = Tables(
        spark, write_tables(tmp_path, issues=[issue(1), issue(2)])
    ).issues

    with embedded_database(spark) as url:
        database = Database(spark, url)
        database.create("issues", issues_df)
        with pytest.raises(ChangeFailed, match="update"):
            database.apply(
                Change("delete", "issues", issues_df.select("id")),
                Change("update", "issues", issues_df.selectExpr("id", "1 AS unknown")),
            )
        assert_same_rows(database.read("issues"), issues_df)


def test_table_with_skewed_ids_is_read_in_balanced_partitions(spark):
    issues_df = spark.range(18_000).selectExpr(
        "IF(id = 0, 900000000000000000, id) AS id",
        "1L AS work_order_id",
        "1.0 AS story_points",
    )

    with embedded_database(spark) as url:
        database = Database(spark, url, connections=3)
        database.create("issues", issues_df)
        partition_sizes = (
            database.read("issues").groupBy(spark_partition_id()).count().collect()
        )
    assert sorted(size for _, size in partition_sizes) == [5_998, 6_001, 6_001]


def test_load_with_duplicate_keys_leaves_no_table(spark):
    with embedded_database(spark) as url:
        with pytest.raises(Py4JJavaError):
            Database(spark, url).create("issues", spark.range(2).union(spark.range(1)))
        assert not Database(spark, url).has_table("issues")


def test_fetch_run_paginates_by_first_page_total_and_stores_raw_pages(spark, tmp_path):
    users = [user_xml(user(key, lastname="Ёж\r\n")) for key in range(250)]
    responses = {
        "users.xml?limit=100&offset=0": body(users[:100], 250),
        "users.xml?limit=100&offset=200": body(users[200:], 999),
        "issues.xml?status_id=*&cf_5=%3E%3D0&limit=100&offset=0": body([]),
        "time_entries.xml?project_id=1&limit=100&offset=0": body(
            [f"<next>?key={API_KEY}</next>"], 100
        ),
        "time_entries.xml?project_id=2&limit=100&offset=0": f"<html>No route to ?key={API_KEY}",
    }
    tracker_dir = tmp_path / "tracker"
    data_dir = str(tmp_path / "data")

    def serve_and_fetch(**options):
        tracker_dir.mkdir(exist_ok=True)
        for resource, text in responses.items():
            Path(f"{tracker_dir}/{unquote(resource)}&key={API_KEY}").write_bytes(
                text.encode()
            )
        project_filters = {"time_entries": ["project_id=1", "project_id=2"]}
        return records(
            fetch_run(
                spark,
                data_dir,
                endpoint=tracker_dir.as_uri(),
                run_date=RUN_DATE,
                access_key=API_KEY,
                max_requests=2,
                listing_filters=project_filters,
                **options,
            )
        )

    assert sorted(
        (row["feed"], row["listing_id"], row["page_offset"], row["ok"])
        for row in serve_and_fetch()
    ) == [
        ("issues", 1, 0, True),
        ("time_entries", 1, 0, True),
        ("time_entries", 2, 0, False),
        ("users", 1, 0, True),
        ("users", 1, 100, False),
        ("users", 1, 200, True),
    ]
    stored_bodies = {row["body"] for row in read_table(data_dir, "feed_pages")}
    assert stored_bodies == {
        None,
        *(
            text.replace(API_KEY, "hidden")
            for text in responses.values()
            if "<html>" not in text
        ),
    }
    assert len(read_table(data_dir, "run_listings")) == 4
    assert Path(data_dir, "feed_pages.parquet/run_date=2024-02-01/feed=users").is_dir()

    responses["users.xml?limit=100&offset=100"] = body(users[100:200], 250)
    assert index_by_key(serve_and_fetch(), "feed", "page_offset", "ok") == {
        "users": (100, True),
        "time_entries": (0, False),
    }
    assert feed_completeness(spark, data_dir).filter("feed = 'users'").first().complete
    assert (
        len(serve_and_fetch(refetch=True)) == 6
        and len(index_by_key(read_table(data_dir, "feed_pages"), "fetch_id")) == 14
    )


def test_live_feed_with_multiple_listings_requires_listing_filters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_pages=[*pages("users", [], listing=1), *pages("users", [], listing=2)],
    )

    with pytest.raises(ValueError, match="users has several listings"):
        scan_paged_feed(spark, data_dir, endpoint="http://tracker.invalid")


def test_max_requests_limits_partition_count(spark):
    requests_df = spark.range(50).selectExpr(
        "current_date() AS run_date",
        "'users' AS feed",
        "1 AS listing_id",
        "id AS page_offset",
        "'' AS resource",
    )

    assert (
        HttpSource("http://tracker.invalid", max_requests=3)
        .answer(requests_df)
        .rdd.getNumPartitions()
        == 3
    )


def test_fetch_retries_failed_or_truncated_responses_without_leaking_api_key(caplog):
    responses = [None, body([])[:-3], body([])]

    @dataclass(frozen=True, repr=False)
    class FlakyHttpSource(HttpSource):
        def download(self, url):
            if response := responses.pop(0):
                return response
            raise URLError(f"cannot reach {url}")

    source = FlakyHttpSource("http://tracker.invalid", API_KEY, backoff_seconds=0)
    with caplog.at_level(logging.WARNING):
        assert source.fetch("users.xml?offset=0") == body([])
    assert "users.xml" in caplog.text and API_KEY not in caplog.text + repr(source)
