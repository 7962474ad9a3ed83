"""Change history of records across runs.

Windows are partitioned by id with one row per run, so partition size is bounded by the number of run dates.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from hourbridge.feeds.completeness import audit_feeds, audit_listings
from hourbridge.feeds.pages import filter_by_feeds, get_run_dates
from hourbridge.feeds.records import FEED_ORDER, accepted, read_records, build_snapshots
from hourbridge.feeds.specs import FEEDS, TIME_ENTRIES
from hourbridge.functions.text import fingerprint
from hourbridge.operators.keyed import latest_per_key
from hourbridge.sources.storage import create_literal_df, resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def entry_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each time entry across runs, with a validity period per version.

    A new version starts when any feed column differs from the entry's previous snapshot. An entry's
    absence from a run neither ends a version nor starts one.
    """
    pages = filter_by_feeds(Tables(spark, data_dir).feed_pages, TIME_ENTRIES)
    snapshots = build_snapshots(read_records(pages, TIME_ENTRIES), TIME_ENTRIES)

    entry_window = Window.partitionBy("id")
    history_window = entry_window.orderBy("run_date")
    values = struct(*TIME_ENTRIES.values)
    version_starts = snapshots.withColumns(
        {
            "repeats": values.eqNullSafe(lag(values).over(history_window)),
            "seen_before": lag("run_date").over(history_window),
            "seen_last": F.max("run_date").over(entry_window),
        }
    ).filter("NOT repeats")
    history = version_starts.select(
        "id",
        row_number().over(history_window).alias("version"),
        col("run_date").alias("valid_from"),
        coalesce(lead("seen_before").over(history_window), "seen_last").alias(
            "last_seen"
        ),
        lead("run_date").over(history_window).alias("valid_to"),
        *("issue_id", "user_name", "activity_id", "hours", "comments", "spent_on"),
    )
    return resolve_output_folder(spark, out_dir).write("entry_versions", history)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added, dropped and changed in each feed between consecutive runs.

    The counts are ``trusted`` when the feed was complete in both runs.
    """
    pages = Tables(spark, data_dir).feed_pages
    run_pair_rows = [
        (spec.name, run, previous)
        for previous, run in pairwise(get_run_dates(pages))
        for spec in FEEDS
    ]
    run_pairs = create_literal_df(
        spark, run_pair_rows, "feed string, run_date date, previous_run date"
    )
    records = stage(read_records(filter_by_feeds(pages, *FEEDS), *FEEDS))

    key_cols = ["feed", "run_date", "id"]
    digests = (
        accepted(records, spec).select(
            *key_cols, *FEED_ORDER, fingerprint(*spec.values).alias("digest")
        )
        for spec in FEEDS
    )
    history_window = Window.partitionBy("feed", "id").orderBy("run_date")
    counts = (
        latest_per_key(reduce(DataFrame.union, digests), key_cols, FEED_ORDER)
        .withColumns(
            {
                "seen_before": lag("run_date").over(history_window),
                "old_digest": lag("digest").over(history_window),
            }
        )
        .join(broadcast(run_pairs), ["feed", "run_date"], "left")
        .groupBy("feed", "run_date")
        .agg(
            expr("count(*) AS size"),
            expr("count_if(seen_before = previous_run) AS kept"),
            expr(
                "count_if(seen_before = previous_run AND digest = old_digest) AS unchanged"
            ),
        )
    )
    run_stats = stage(
        audit_feeds(audit_listings(records)).join(counts, ["feed", "run_date"], "left")
    )
    previous_stats = run_stats.selectExpr(
        "feed",
        "run_date AS previous_run",
        "size AS old_size",
        "feed_complete AS was_complete",
    )
    return (
        run_pairs.join(run_stats, ["feed", "run_date"], "left")
        .join(previous_stats, ["feed", "previous_run"], "left")
        .fillna(0)
        .selectExpr(
            "feed",
            "run_date",
            "previous_run",
            "size - kept AS added",
            "old_size - kept AS dropped",
            "kept - unchanged AS changed",
            "unchanged",
            "(feed_complete AND was_complete) IS TRUE AS trusted",
        )
    )
