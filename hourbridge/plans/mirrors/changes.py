"""Preview the changes that the latest run would apply to the mirrors."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbridge.feeds.pages import filter_latest_run
from hourbridge.feeds.records import accepted, get_latest_snapshot, read_records
from hourbridge.feeds.specs import FEEDS, TIME_ENTRIES, FeedSpec
from hourbridge.operators.digests import find_differing_ranges
from hourbridge.operators.snapshots import changed_cells, compare_snapshot
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables


def compare_mirror(tables: Tables, records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Merge the accepted records into a feed's mirror and label each row with its ``change`` type."""
    return compare_snapshot(
        tables[spec.table],
        get_latest_snapshot(records, spec),
        "id",
        spec.local_defaults,
    )


def prune_matching_ranges(
    mirror: DataFrame, records: DataFrame, spec: FeedSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the mirror and the accepted records, excluding id ranges where the records match the live rows."""
    incoming = accepted(records, spec)
    compare_columns = ["id", *spec.values]
    ranges = find_differing_ranges(
        mirror.filter(_live_row_condition(spec)).select(*compare_columns).fillna(""),
        incoming.select(*compare_columns),
        "id",
    )
    return ranges.keep(mirror), ranges.keep(incoming)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync: label each account, issue and entry as insert, update, unchanged or absent."""

    def classify_feed(tables: Tables, records: DataFrame, spec: FeedSpec) -> DataFrame:
        def classify_rows(mirror: DataFrame, snapshot: DataFrame) -> DataFrame:
            return compare_snapshot(mirror, snapshot, "id", spec.local_defaults).select(
                "id", "change"
            )

        return tables.join_in_place(
            spec.table, get_latest_snapshot(records, spec), classify_rows
        )

    return _union_feed_comparisons(Tables(spark, data_dir), classify_feed, "change")


def mirror_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List only the rows that differ between a mirror and the latest run, without shuffling matching ranges.

    Uses the same labels as `classify_changes`. A deleted entry missing from the run does not count as drift.
    """

    def find_drift(tables: Tables, records: DataFrame, spec: FeedSpec) -> DataFrame:
        mirror, incoming = prune_matching_ranges(tables[spec.table], records, spec)
        merged = compare_mirror(tables.replace(**{spec.table: mirror}), incoming, spec)
        return merged.filter(
            f"change IN ('insert', 'update') OR (change = 'absent' AND {_live_row_condition(spec)})"
        )

    return _union_feed_comparisons(Tables(spark, data_dir), find_drift, "change")


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored value that the latest run would change, with the old and new values as strings."""

    def diff_feed(tables: Tables, records: DataFrame, spec: FeedSpec) -> DataFrame:
        return tables.join_in_place(
            spec.table,
            get_latest_snapshot(records, spec),
            partial(changed_cells, key="id"),
        )

    return _union_feed_comparisons(
        Tables(spark, data_dir), diff_feed, "column_name", "old_value", "new_value"
    )


def _live_row_condition(spec: FeedSpec) -> str:
    return "NOT deleted" if spec is TIME_ENTRIES else "true"


def _union_feed_comparisons(
    tables: Tables,
    compare: Callable[[Tables, DataFrame, FeedSpec], DataFrame],
    *columns: str,
) -> DataFrame:
    records = stage(read_records(filter_latest_run(tables.feed_pages, *FEEDS), *FEEDS))
    comparisons = (
        compare(tables, records, spec).select(
            lit(spec.name).alias("feed"), "id", *columns
        )
        for spec in FEEDS
    )
    return reduce(DataFrame.union, comparisons)
