"""Typed records and the views that jobs derive from them: snapshots, listed ids and rejected records.

`read_records` parses each body once into a flat table that backs all of these views. A job that
needs more than one view stages that table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from hourbridge.feeds.pages import (
    counted_fetches,
    explode_records,
    filter_by_feeds,
    parse_fetches,
)
from hourbridge.feeds.specs import ID_FIELD, FeedSpec, Field
from hourbridge.feeds.xml_reader import ColumnExtractor
from hourbridge.functions import expand_struct_once
from hourbridge.functions.strict import is_full_match
from hourbridge.functions.text import fingerprint
from hourbridge.operators.keyed import latest_per_key
from hourbridge.sources.storage import Folder

# Deduplication order within a run: among records with the same id, the last by these columns is kept.
FEED_ORDER = ["listing_id", "page_offset", "position"]


def read_records(
    pages: DataFrame, *specs: FeedSpec, every_fetch: bool = False
) -> DataFrame:
    """Parse and validate pages, returning one row per record, empty page or unparseable fetch.

    Each row has its page's key, fetch_id, problem and total_count, followed by position, id and the
    fields of ``specs``. ``verdict`` is accepted, skipped or rejected, or null if there is no
    record. ``fault`` holds the reason and raw_value of the first field that failed validation.

    Superseded fetches of a page are excluded unless ``every_fetch`` is set.
    """
    picks = [
        ColumnExtractor(field.name, field.read, spec.name)
        for spec in specs
        for field in spec.fields
    ]
    return validate_records(
        explode_records(
            (parse_fetches if every_fetch else counted_fetches)(pages, picks)
        ),
        *specs,
    )


def validate_records(records: DataFrame, *specs: FeedSpec) -> DataFrame:
    """Replace the ``record`` struct of raw strings with typed columns, ``fault`` and ``verdict``."""
    fields = [ID_FIELD, *(field for spec in specs for field in spec.fields)]
    if len({field.name for field in fields}) < len(fields):
        raise ValueError("feeds that share a column name must be read one at a time")
    cast_columns = expand_struct_once(
        struct(*(typed(field).alias(field.name) for field in fields if field.convert))
    )
    return (
        records.select(
            "*",
            cast_columns,
            *(typed(field).alias(field.name) for field in fields if not field.convert),
        )
        .withColumn("fault", _first_validation_error(fields))
        .withColumn("verdict", _validation_status(fields))
        .drop("record")
    )


def get_latest_raw_records(pages: DataFrame, *picks: ColumnExtractor) -> DataFrame:
    """Return run_date, id and the raw ``picks`` columns of the latest record per run and id, without validation."""
    records = explode_records(counted_fetches(pages, picks))
    raw_columns = [f"record.{extractor.name}" for extractor in picks]
    keyed_records = records.select(
        "run_date", typed(ID_FIELD).alias("id"), *FEED_ORDER, *raw_columns
    ).filter("id IS NOT NULL")
    return latest_per_key(keyed_records, ["run_date", "id"], FEED_ORDER).drop(
        *FEED_ORDER
    )


def accepted(records: DataFrame, *specs: FeedSpec) -> DataFrame:
    return filter_by_feeds(records, *specs).filter("verdict = 'accepted'")


def build_snapshots(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest accepted record for each run_date and id."""
    accepted_records = accepted(records, spec).selectExpr(
        "run_date", "id", *spec.values, *FEED_ORDER
    )
    return latest_per_key(accepted_records, ["run_date", "id"], FEED_ORDER).drop(
        *FEED_ORDER
    )


def get_latest_snapshot(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest accepted record for each id, already partitioned for a join on id."""
    order_columns = ["run_date", *FEED_ORDER]
    accepted_records = accepted(records, spec).selectExpr(
        "id", *spec.values, *order_columns
    )
    return latest_per_key(accepted_records, ["id"], order_columns).drop(*order_columns)


def get_listed_ids(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return run_date and id for every record with a valid id, accepted or not, including duplicates."""
    return (
        filter_by_feeds(records, spec).filter("id IS NOT NULL").select("run_date", "id")
    )


def find_changed_ids(
    old_records: DataFrame, new_records: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Return ids found in only one of two runs, or whose latest accepted records differ. Only hashes are shuffled."""
    version = when(
        col("verdict") == "accepted",
        struct(*FEED_ORDER, fingerprint(*spec.values).alias("digest")),
    )
    old_versions, new_versions = (
        filter_by_feeds(records, spec)
        .filter("id IS NOT NULL")
        .select("id", lit(run).alias("run"), version.alias("version"))
        for run, records in enumerate([old_records, new_records])
    )
    old_digest, new_digest = (
        F.max(when(col("run") == run, col("version")))["digest"] for run in (0, 1)
    )
    is_unchanged = (F.min("run") < F.max("run")) & old_digest.eqNullSafe(new_digest)
    return (
        old_versions.union(new_versions)
        .groupBy("id")
        .agg(is_unchanged.alias("same"))
        .filter("NOT same")
        .select("id")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records and unparseable fetches (at position -1), each with its failure reason."""
    return records.filter("problem IS NOT NULL OR verdict = 'rejected'").selectExpr(
        "fetch_id",
        "ifnull(position, -1) AS position",
        "run_date",
        "feed",
        "id AS record_id",
        "ifnull(problem, fault.reason) AS reason",
        "fault.raw_value",
    )


def quarantine(records: DataFrame, output_folder: Folder) -> DataFrame:
    """Write the `get_rejected_records` output to the ``quarantine`` table, partitioned by run_date and feed."""
    return output_folder.write(
        "quarantine", get_rejected_records(records), partition_by=["run_date", "feed"]
    )


def typed(field: Field) -> Column:
    """Convert the field's raw text in ``record`` to its typed value, or null if the text is invalid."""
    text = col(f"record.{field.name}")
    if field.if_empty is not None:
        text = when(text == "", field.if_empty).otherwise(text)
    return field.convert(text) if field.convert else text


def _first_validation_error(fields: Sequence[Field]) -> Column:
    when_clauses = " ".join(
        f"WHEN {name} IS NULL AND record.{name} IS NOT NULL THEN struct('{name}' AS reason, record.{name} AS raw_value)"
        for name in (field.name for field in fields if field.convert)
    )
    return expr(f"CASE {when_clauses} END")


def _validation_status(fields: Sequence[Field]) -> Column:
    status = when(isnull("position"), lit(None))
    for field in fields:
        if field.skip_if is not None:
            status = status.when(
                is_full_match(f"record.{field.name}", field.skip_if), "skipped"
            )
    return status.when(isnull("fault"), "accepted").otherwise("rejected")
