"""Jobs that parse the raw feeds into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by

from hourbridge.feeds.pages import PAGE_KEY, filter_by_feeds
from hourbridge.feeds.records import (
    get_latest_raw_records,
    quarantine,
    read_records,
    build_snapshots,
)
from hourbridge.feeds.specs import ISSUES, TIME_ENTRIES, USERS, FeedSpec
from hourbridge.feeds.xml_reader import (
    ColumnExtractor,
    custom_fields,
    make_batch_reader,
)
from hourbridge.functions.strict import to_id
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import Folder, resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def explode_xml_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's latest readable fetch into one row per record, with its position in the document."""
    records = read_records(Tables(spark, data_dir).feed_pages).filter(
        "position IS NOT NULL"
    )
    return records.selectExpr(*PAGE_KEY, "position", "fetch_id", "id AS record_id")


def scan_feed(pages: DataFrame, spec: FeedSpec, output_folder: Folder) -> DataFrame:
    """Write a feed's typed snapshots, partitioned by run date, and quarantine invalid fetches and records."""
    records = stage(read_records(filter_by_feeds(pages, spec), spec))
    snapshots, _ = run_concurrently(
        output_folder.spark,
        lambda: output_folder.write(
            f"{spec.name}_snapshots",
            build_snapshots(records, spec),
            partition_by=["run_date"],
        ),
        lambda: quarantine(records, output_folder),
    )
    return snapshots


def scan_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tracker's accounts as one typed snapshot per run."""
    return scan_feed(
        Tables(spark, data_dir).feed_pages, USERS, resolve_output_folder(spark, out_dir)
    )


def scan_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the issues that reference a work order, with their story points, as one snapshot per run."""
    return scan_feed(
        Tables(spark, data_dir).feed_pages,
        ISSUES,
        resolve_output_folder(spark, out_dir),
    )


def scan_time_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the time entries as one flat, validated snapshot per run."""
    return scan_feed(
        Tables(spark, data_dir).feed_pages,
        TIME_ENTRIES,
        resolve_output_folder(spark, out_dir),
    )


def extract_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, issue and custom field, keeping the first value of a duplicated field."""
    extractor = ColumnExtractor(
        "fields",
        make_batch_reader(custom_fields),
        data_type="array<struct<key: string, name: string, value: string>>",
    )
    issues = get_latest_raw_records(
        filter_by_feeds(Tables(spark, data_dir).feed_pages, ISSUES), extractor
    )
    return (
        issues.selectExpr(
            "run_date", "id AS issue_id", "posexplode(fields) AS (place, field)"
        )
        .withColumn("field_id", to_id("field.key"))
        .filter("field_id IS NOT NULL")
        .groupBy("run_date", "issue_id", "field_id")
        .agg(
            min_by("field.name", "place").alias("field_name"),
            min_by("field.value", "place").alias("field_value"),
            count("*").cast("int").alias("occurrences"),
        )
    )
