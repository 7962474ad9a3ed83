"""Streaming jobs that process incoming feed pages.

Every readable fetch is processed, because a stream cannot know whether a retry will follow. Records are
ranked by source position rather than arrival time, so arrival order and duplicates do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hourbridge.feeds.completeness import page_count, with_expected_counts
from hourbridge.feeds.pages import (
    LISTING_KEY,
    summarize_page_fetches,
    check_fetches,
    filter_by_feeds,
    get_run_dates,
)
from hourbridge.feeds.records import accepted, read_records, get_rejected_records
from hourbridge.feeds.specs import ISSUES, TIME_ENTRIES, FeedSpec
from hourbridge.functions.hours import story_points_to_hours, total
from hourbridge.operators.joins import narrow_to, build_key_range_filter, skew_join
from hourbridge.operators.keyed import delete_rows, latest_per_key
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import stage
from hourbridge.streaming.runner import AVAILABLE_NOW, TriggerOptions, StreamJob
from hourbridge.streaming.sinks import AppendOnlyTable, UpsertTable

ORIGIN_TYPE = "struct<run_date: date, listing_id: bigint, page_offset: bigint, fetch_id: bigint, position: int>"
REJECTS_SCHEMA = "fetch_id bigint, position int, run_date date, feed string, record_id bigint, reason string, raw_value string"
PROGRESS_SCHEMA = """
    run_date date, feed string, listing_id bigint, fetches bigint, failed_fetches bigint, expected_pages bigint,
    pages_landed bigint, all_landed boolean, last_fetched_at timestamp"""


class StreamingMirror:
    """A feed's mirror table, updated from incoming pages. The ``origin`` column tracks each row's source position."""

    def __init__(self, job: StreamJob, spec: FeedSpec) -> None:
        self._spec = spec
        initial_df = job.tables[spec.table].withColumn(
            "origin", lit(None).cast(ORIGIN_TYPE)
        )
        self._table = UpsertTable(
            job.out / spec.table, ["id"], initial_df, sort_by="id"
        )
        self._quarantine = UpsertTable.empty(
            job.out / "quarantine", ["fetch_id", "position"], REJECTS_SCHEMA
        )

    def merge(self, pages_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch of pages and return the upserted rows, with previous values in ``old`` (null for inserts)."""
        spec = self._spec
        records_df = stage(read_records(pages_df, spec, every_fetch=True))
        origin_expr = (
            "struct(run_date, listing_id, page_offset, fetch_id, position) AS origin"
        )
        incoming_df = latest_per_key(
            accepted(records_df, spec).selectExpr("id", *spec.values, origin_expr),
            ["id"],
            ["origin"],
        )
        local_columns = {
            name: coalesce(f"old.{name}", lit(default))
            for name, default in spec.local_defaults.items()
        }
        existing_df = narrow_to(
            self._table.read(before=batch_id).filter(
                build_key_range_filter(records_df, "id")
            ),
            records_df.select("id"),
        )
        joined_df = incoming_df.join(
            existing_df.selectExpr("id", "struct(*) AS old"), "id", "left"
        )
        upserts_df, _ = run_concurrently(
            pages_df.sparkSession,
            lambda: stage(
                joined_df.filter(
                    "old.origin IS NULL OR origin > old.origin"
                ).withColumns(local_columns)
            ),
            lambda: self._quarantine.upsert(
                get_rejected_records(records_df).distinct(), batch_id
            ),
        )
        self._table.upsert(upserts_df, batch_id)
        return upserts_df

    def read(self) -> DataFrame:
        return self._table.read().drop("origin")


def stream_mirror_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Update the time entry mirror as pages arrive. Late and duplicate pages never overwrite newer data."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    mirror = StreamingMirror(job, TIME_ENTRIES)
    job.run(filter_by_feeds(job.stream("feed_pages"), TIME_ENTRIES), mirror.merge)
    return mirror.read()


def stream_plan_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain estimated hours per work order as issue pages arrive.

    A changed issue is subtracted from its old work order and added to its new one, so each batch
    updates only the affected work orders.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)

    def build_deltas(issues_df: DataFrame, sign: int) -> DataFrame:
        signed_hours = (story_points_to_hours("story_points") * sign).alias(
            "estimated_hours"
        )
        return issues_df.filter("work_order_id IS NOT NULL").select(
            "work_order_id", lit(sign).alias("issues"), signed_hours
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("work_order_id").agg(
            F.sum("issues").alias("issues"),
            total("estimated_hours").alias("estimated_hours"),
        )

    mirror = StreamingMirror(job, ISSUES)
    rollup_table = UpsertTable(
        job.out / "plan_rollup",
        ["work_order_id"],
        aggregate_totals(build_deltas(job.tables.issues, 1)),
    )

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        changed_df = mirror.merge(pages_df, batch_id)
        deltas_df = build_deltas(changed_df, 1).union(
            build_deltas(changed_df.select("old.*"), -1)
        )
        affected_df = rollup_table.read(before=batch_id).join(
            deltas_df.select("work_order_id").distinct(), "work_order_id"
        )
        rollup_table.upsert(
            aggregate_totals(affected_df.union(deltas_df)),
            batch_id,
            remove_if="issues = 0",
        )

    job.run(filter_by_feeds(job.stream("feed_pages"), ISSUES), process_batch)
    return rollup_table.read()


def stream_distinct_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate repeated full snapshots into a change stream with one row per time entry version.

    A duplicate may arrive after any delay, so each batch is deduplicated against the output table.
    This avoids unbounded state on the executors.
    """
    job = StreamJob(spark, data_dir, out_dir, pace)
    version_key = ["id", "updated_on", "issue_id", "spent_on", "hours"]
    schema = "id bigint, updated_on timestamp, issue_id bigint, spent_on date, hours decimal(12,4)"
    versions_table = AppendOnlyTable(job.out / "entry_versions", schema, sort_by="id")

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        records_df = accepted(
            read_records(pages_df, TIME_ENTRIES, every_fetch=True), TIME_ENTRIES
        )
        incoming_df = stage(records_df.select(*version_key).distinct())
        existing_df = narrow_to(
            versions_table.read(before=batch_id).filter(
                build_key_range_filter(incoming_df, "id")
            ),
            incoming_df,
        )
        versions_table.append(
            delete_rows(incoming_df, existing_df, version_key), batch_id
        )

    job.run(filter_by_feeds(job.stream("feed_pages"), TIME_ENTRIES), process_batch)
    return versions_table.read()


class FetchProgress:
    """Tracks fetch progress per listing. Each batch recomputes only the affected listings."""

    def __init__(self, job: StreamJob) -> None:
        fetch_schema = "run_date date, feed string, listing_id bigint, page_offset bigint, fetch_id bigint, fetched_at timestamp"
        self._fetches = AppendOnlyTable(
            job.out / "fetches",
            f"{fetch_schema}, total_count bigint",
            split_by=["run_date"],
        )
        self._progress = UpsertTable.empty(
            job.out / "feed_progress", LISTING_KEY, PROGRESS_SCHEMA
        )

    def update(self, pages_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = (
            self._fetches.append(check_fetches(pages_df), batch_id)
            .select(*LISTING_KEY)
            .distinct()
        )
        run_fetches_df = self._fetches.read().filter(
            col("run_date").isin(get_run_dates(affected_keys_df))
        )
        fetches_df = skew_join(
            run_fetches_df,
            affected_keys_df,
            LISTING_KEY,
            "left_semi",
            spread_by="fetch_id",
        )
        listings_df = (
            with_expected_counts(stage(summarize_page_fetches(fetches_df)))
            .groupBy(*LISTING_KEY)
            .agg(
                expr("sum(fetches) AS fetches"),
                expr("sum(failed_fetches) AS failed_fetches"),
                F.max(page_count("announced")).alias("expected_pages"),
                expr("count(total_count) AS pages_landed"),
                expr("count_if(expected) AS arrived"),
                expr("max(fetched_at) AS last_fetched_at"),
            )
        )
        self._progress.upsert(
            listings_df.withColumn("all_landed", expr("arrived <=> expected_pages")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._progress.read()


def stream_feed_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track fetch attempts, failures and received page counts per listing as pages arrive."""
    job = StreamJob(spark, data_dir, out_dir, pace)
    progress = FetchProgress(job)
    job.run(job.stream("feed_pages"), progress.update)
    return progress.read()
