"""Sync for partitioned and bucketed tables: each run scans the mirrors and rewrites only the changed partitions.

The three mirror tables are bucketed by id, so merging a feed shuffles only the feed. The ledger and the work orders
are updated by key but never joined in full, so they are unbucketed and use much smaller key ranges.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hourbridge.feeds.pages import get_run_dates
from hourbridge.feeds.records import get_latest_snapshot
from hourbridge.feeds.specs import FEEDS
from hourbridge.functions.hours import HOURS_PER_POINT
from hourbridge.functions.ranges import range_start
from hourbridge.operators.joins import narrow_to
from hourbridge.operators.keyed import apply_row_changes
from hourbridge.operators.sizing import estimate_source_bytes
from hourbridge.plans.ledger.posting import get_open_entry_ids
from hourbridge.plans.mirrors.changes import prune_matching_ranges
from hourbridge.plans.sync.run import (
    REPORT_SCHEMA,
    STATE_TABLES,
    SyncRun,
    resolve_input_tables,
)
from hourbridge.plans.sync.steps import (
    STEP_NAMES,
    STEPS,
    Step,
    SyncContext,
    merged_rows,
)
from hourbridge.session import (
    release_finished_queries,
    run_concurrently,
    get_target_parallelism,
)
from hourbridge.sources.storage import (
    Folder,
    create_literal_df,
    resolve_output_folder,
    stage,
    staging_scope,
)
from hourbridge.sources.tables import KEYS, SCHEMAS, Tables
from hourbridge.sources.warehouse import Layout, RangedTable

FILE_ROWS = 1_000_000
# Default target bucket size for mirrors, with at least one bucket per core and at most one per shuffle partition.
BUCKET_BYTES = 32 * 2**20
MIRROR_TABLES = tuple(spec.table for spec in FEEDS)


class WarehouseRun(SyncRun):
    """A sync run that publishes range-partitioned tables, as described in `hourbridge.sources.warehouse`.

    Input tables already in that format keep their layout. The others are converted once, using ``buckets``
    buckets and about ``file_rows`` rows per file. With ``by_digest``, only feed ranges whose digests differ from
    the mirror's are shuffled, which helps when changes are few or clustered.
    """

    def __init__(
        self,
        tables: Tables,
        folder: Folder,
        *,
        buckets: int | None = None,
        file_rows: int = FILE_ROWS,
        by_digest: bool = False,
        **options: Any,
    ) -> None:
        super().__init__(tables, folder, **options)
        self._layout = {"buckets": buckets, "file_rows": file_rows}
        self._by_digest = by_digest

    def execute(self, stop_after: str | None = None) -> WarehouseRun:
        if self._published.exists():
            return self
        with staging_scope(), ExitStack() as stack:
            mirror_names = [
                name for name in MIRROR_TABLES if name in self._written_tables
            ]
            partitioned_tables = {
                name: table
                for name in mirror_names
                if (table := self._before.ranged(name))
            }
            bucketed_dfs = {
                name: stack.enter_context(table.bucketed_rows())
                for name, table in partitioned_tables.items()
            }
            context = self._work_out(self._before.replace(**bucketed_dfs), stop_after)
            with self._folder.publishing("state") as staging_folder:
                write_tasks = (
                    partial(self._store, name, context, staging_folder)
                    for name in self._written_tables
                )
                run_concurrently(
                    self._spark,
                    partial(staging_folder.write, "report", self._report()),
                    *write_tasks,
                )
        return self

    def _narrow_for(self, step: Step, context: SyncContext) -> None:
        if step.name == "postings":
            context.tables["work_ledger"] = narrow_to(
                context.tables.work_ledger, stage(get_open_entry_ids(context.tables))
            )

    def _compute(self, step: Step, context: SyncContext) -> DataFrame:
        if not step.feed:
            return step.compute(context)
        target_df = context.tables[step.table]
        records = context.intake.records
        mirror = self._before.ranged(step.table)
        if self._by_digest:
            target_df, records = prune_matching_ranges(target_df, records, step.feed)
        merged_df = merged_rows(
            target_df, get_latest_snapshot(records, step.feed), step.feed
        )
        return mirror.aligned(merged_df) if mirror else merged_df

    def _store(self, name: str, context: SyncContext, staging_folder: Folder) -> None:
        changes = context.net_changes(name)
        store_ranged(
            self._before,
            name,
            None if changes is None else stage(changes),
            staging_folder,
            **self._layout,
        )


def create_sync_run(
    tables: Tables, folder: Folder, steps: Collection[str] = STEP_NAMES, **options: Any
) -> SyncRun:
    """Create a `WarehouseRun` if any target table is range-partitioned, otherwise a plain `SyncRun`."""
    is_partitioned = any(
        tables.ranged(step.table) for step in STEPS if step.name in steps
    )
    return (WarehouseRun if is_partitioned else SyncRun)(
        tables, folder, steps=steps, **options
    )


def store_ranged(
    tables: Tables,
    name: str,
    changes: DataFrame | None,
    folder: Folder,
    buckets: int | None,
    file_rows: int,
) -> None:
    """Apply changes and write the affected partitions, or the full table if it is not yet range-partitioned."""
    if partitioned_table := tables.ranged(name):
        partitioned_table.store_changed(changes, folder, name)
    else:
        df = (
            tables[name]
            if changes is None
            else apply_row_changes(tables[name], changes, KEYS[name])
        )
        _convert_to_range_partitioned(df, folder, name, buckets, file_rows)


def sync_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    state_dir: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
    file_rows: int = FILE_ROWS,
    by_digest: bool = False,
    hours_per_point: Decimal = HOURS_PER_POINT,
) -> DataFrame:
    """Apply pending landed runs to bucketed tables, oldest first. Returns their step reports.

    Call it nightly with the same ``out_dir``, which gets one run folder per date; an interrupted run is resumed
    first. The first run converts the tables in ``state_dir`` or ``data_dir`` to the layout set by ``buckets``
    and ``file_rows``. Later runs do not shuffle the mirrors and write only the partitions that change.
    A feed is complete only if every listing expected in ``run_listings`` has landed. Runs older than the
    last applied run are skipped; use `hourbridge.streaming.sync` for late-arriving pages.

    Any job can read a run's ``state`` as a regular data folder. If ``database`` is given, its five catalog
    tables are also pointed at the latest state, for SQL consumers.
    """
    tables, output_folder = resolve_input_tables(
        Tables(spark, data_dir), feed_dir, state_dir
    ), resolve_output_folder(spark, out_dir)
    started_dates = [date.fromisoformat(name) for name in output_folder.names()]
    last_applied = max(
        (
            run_date
            for run_date in started_dates
            if (output_folder / f"{run_date}/state").exists()
        ),
        default=None,
    )
    if last_applied:
        tables = tables.taking(
            f"{output_folder.path}/{last_applied}/state", STATE_TABLES
        )
    options = {
        "buckets": buckets,
        "file_rows": file_rows,
        "by_digest": by_digest,
        "hours_per_point": hours_per_point,
    }
    reports = create_literal_df(spark, [], f"run_date date, {REPORT_SCHEMA}")
    for run_date in [
        day
        for day in get_run_dates(tables.feed_pages)
        if day >= max(started_dates, default=day)
    ]:
        if run_date != last_applied:
            run = WarehouseRun(
                tables,
                output_folder / str(run_date),
                run_date=run_date,
                announced=True,
                **options,
            ).execute()
            tables, last_applied, reports = (
                run.state,
                run_date,
                reports.union(run.report.select(lit(run_date), "*")),
            )
            release_finished_queries(spark)
    if database and last_applied:
        register_state(spark, f"{output_folder.path}/{last_applied}/state", database)
    return reports


def store_in_ranges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
    file_rows: int = FILE_ROWS,
) -> DataFrame:
    """Rewrite the keyed tables into range partitions and buckets. Returns row counts and min/max keys per partition.

    Use this to migrate plain tables, change a state's layout, or consolidate a state spread across many run
    folders so that they can be deleted. Call it again with the same ``out_dir`` to resume.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)

    def convert_table(name: str) -> DataFrame:
        if not Tables(spark, output_folder.path).has(name):
            _convert_to_range_partitioned(
                tables[name], output_folder, name, buckets, file_rows
            )
        table = Tables(spark, output_folder.path).ranged(name)
        group_cols = lit(name).alias("table_name"), range_start(
            table.key, table.partitions
        ).alias("keys_from")
        agg_exprs = (
            "count(*) AS rows",
            f"min({table.key}) AS first_key",
            f"max({table.key}) AS last_key",
        )
        return table.rows.groupBy(*group_cols).agg(*map(expr, agg_exprs))

    table_names = [*STATE_TABLES, *filter(tables.has, ["employees"])]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(convert_table, name) for name in table_names)
        ),
    )


def register_state(spark: SparkSession, state_dir: str, database: str) -> None:
    """Point a catalog database's tables at a range-partitioned state: the latest, or an older one to roll back."""
    state = Tables(spark, state_dir)
    folder = Folder(spark, state_dir).qualified
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STATE_TABLES:
        state.ranged(name).register(
            f"`{database}`.{name}", f"{folder.path}/{name}.ranges"
        )


def state_partitions(spark: SparkSession, state_dir: str) -> DataFrame:
    """List a state's partitions (table_name, keys_from, location). Retention policies must keep these folders."""
    state = Tables(spark, state_dir)
    rows = [
        (name, *partition)
        for name in STATE_TABLES
        for partition in state.ranged(name).partitions.items()
    ]
    return create_literal_df(
        spark, rows, "table_name string, keys_from bigint, location string"
    )


def _convert_to_range_partitioned(
    df: DataFrame, folder: Folder, name: str, buckets: int | None, file_rows: int
) -> None:
    spark = folder.spark
    default_buckets = min(
        get_target_parallelism(spark),
        max(
            spark.sparkContext.defaultParallelism,
            estimate_source_bytes(df) // BUCKET_BYTES,
        ),
    )
    layout = Layout(
        (buckets or default_buckets) if name in MIRROR_TABLES else None, file_rows
    )
    RangedTable(spark, SCHEMAS[name], layout).store_whole(df, folder, name)
