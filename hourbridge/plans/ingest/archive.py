"""Archiving of full raw records, so fields that the scans do not extract can be queried later.

Each run is parsed once and published atomically to ``feed_records/run_date=<date>/fetches=<n>`` as two tables::

    holds=records/feed=<feed>       one row per record
    holds=bare_pages/feed=<feed>    empty pages and unreadable fetches, which a sync uses to audit the feed

If late pages arrive for a run, it is archived again under its new fetch count, and readers use the highest
count. Reading requires neither the raw pages nor a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from hourbridge.feeds.archive import (
    ARCHIVE_SCHEMA,
    build_archive,
    read_archived_records,
    extract_listed_fields,
)
from hourbridge.feeds.pages import filter_by_run
from hourbridge.feeds.records import build_snapshots
from hourbridge.feeds.specs import FEEDS, Field
from hourbridge.session import run_concurrently, with_settings
from hourbridge.sources.storage import Folder, resolve_output_folder
from hourbridge.sources.tables import Tables

ARCHIVE = "feed_records"
MAX_CONCURRENT_RUNS = 4
# By default Spark shreds a VARIANT into a column per field and rebuilds it on read, which is smaller but much slower.
NO_SHREDDING_SETTINGS = {
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.inferShreddingSchema": "false",
}
COMMON_FIELDS = {
    "users": ("mail", "created_on"),
    "issues": ("subject", "status.name", "parent.id", "cf_5", "cf_15"),
    "time_entries": ("billable", "hours", "comments", "user.name"),
}
ISSUE_DETAILS = {"subject": "subject", "status": "status.name", "parent": "parent.id"}


def open_archive(data_folder: Folder, output_folder: Folder) -> DataFrame:
    """Archive any new or updated runs from ``data_folder``, then return both archive tables as one DataFrame."""
    spark = data_folder.spark
    archive_root = output_folder / ARCHIVE

    def get_archived_fetch_count(run_folder: Folder) -> int:
        return max(
            (int(name.removeprefix("fetches=")) for name in run_folder.names()),
            default=0,
        )

    def archive_run(pages: DataFrame, run_date: date, fetch_count: int) -> None:
        if fetch_count > get_archived_fetch_count(
            run_folder := archive_root / f"run_date={run_date}"
        ):
            rows = build_archive(filter_by_run(pages, run_date)).drop("run_date")
            row_type = expr("IF(position IS NULL, 'bare_pages', 'records')")
            with run_folder.publishing(f"fetches={fetch_count}") as staging_folder:
                rows.withColumn("holds", row_type).write.partitionBy(
                    "holds", "feed"
                ).parquet(staging_folder.path)

    if data_folder.has_table("feed_pages"):
        pages = with_settings(
            Tables(spark, data_folder.path).feed_pages, NO_SHREDDING_SETTINGS
        )
        for batch in batched(
            pages.groupBy("run_date").agg(count_distinct("fetch_id")).collect(),
            MAX_CONCURRENT_RUNS,
        ):
            run_concurrently(
                spark, *(partial(archive_run, pages, *run) for run in batch)
            )
    latest_paths = [
        f"{archive_root.path}/{run}/fetches={max_fetches}"
        for run in archive_root.names()
        if (max_fetches := get_archived_fetch_count(archive_root / run))
    ]
    if not latest_paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("basePath", archive_root.path)
        .parquet(*latest_paths)
        .drop("fetches", "holds")
    )


def archive_feed_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fields: Mapping[str, Sequence[str]] = COMMON_FIELDS,
) -> DataFrame:
    """Archive all raw records in ``out_dir`` and extract the given ``fields`` of each feed from the archive.

    A field is a child element's text (``subject``), a child element's attribute (``status.name``) or a custom
    field (``cf_15``). Call again with the same ``out_dir`` to extract other fields: archived runs are not
    parsed again, and their raw pages are no longer required.
    """
    return extract_listed_fields(
        open_archive(Folder(spark, data_dir), resolve_output_folder(spark, out_dir)),
        fields,
    )


def scan_archived_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: str = "issues",
    extra_fields: Mapping[str, str] = ISSUE_DETAILS,
) -> DataFrame:
    """Load a feed's typed snapshots from the archive in ``out_dir``, adding ``extra_fields`` as string columns.

    Returns the same rows as the feed's regular scan. ``extra_fields`` maps each new column name to its field path.
    """
    spec = {feed_spec.name: feed_spec for feed_spec in FEEDS}[feed]
    extended_spec = replace(
        spec,
        fields=(
            *spec.fields,
            *(Field(name, path) for name, path in extra_fields.items()),
        ),
    )
    archive = open_archive(
        Folder(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    return build_snapshots(read_archived_records(archive, extended_spec), extended_spec)
