"""Sync from archived records when a run's source pages are unavailable or tracker fields have been remapped.

The archive stores each page's total count and every unreadable fetch alongside the records. The completeness audit
and quarantine therefore match a sync from pages, and gaps in the archive never cause records to be tombstoned.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hourbridge.functions.hours import HOURS_PER_POINT
from hourbridge.plans.ingest.archive import open_archive
from hourbridge.plans.sync.in_warehouse import create_sync_run
from hourbridge.plans.sync.run import resolve_input_tables
from hourbridge.sources.storage import Folder, resolve_output_folder
from hourbridge.sources.tables import Tables


def sync_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    state_dir: str | None = None,
    run_date: date | None = None,
    field_paths: Mapping[str, str] | None = None,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Run the full sync from the record archive, without XML parsing or Python workers, and return the step report.

    Any pages in ``data_dir`` missing from the archive in ``archive_dir`` are archived first; pages are optional.
    The latest archived run is used unless ``run_date`` is given, and the result matches
    `hourbridge.plans.sync.nightly.sync_announced_run`. ``field_paths`` overrides the source fields of mirrored
    columns, for example ``{"story_points": "cf_15"}`` after the tracker's estimates moved to custom field 15.
    """
    tables = resolve_input_tables(Tables(spark, data_dir), None, state_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    archive = open_archive(
        Folder(spark, data_dir),
        Folder(spark, archive_dir) if archive_dir else output_folder,
    )
    options = {
        "run_date": run_date,
        "field_paths": field_paths,
        "hours_per_point": hours_per_point,
    }
    return (
        create_sync_run(
            tables, output_folder, announced=True, archive=archive, **options
        )
        .execute()
        .report
    )
