"""Table schemas and table access for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbridge.session import bind_to_session
from hourbridge.sources.storage import Folder, create_literal_df, stage, staging_scope
from hourbridge.sources.warehouse import RangedTable

# The first column is the primary key. An id of 0 in any other column means "no reference".
SCHEMAS = {
    "feed_pages": """
        fetch_id bigint, run_date date, feed string, listing_id bigint, page_offset bigint,
        fetched_at timestamp, body string""",
    "tracker_users": """
        id bigint, login string, firstname string, lastname string, mail string, employee_id bigint""",
    "issues": "id bigint, work_order_id bigint, story_points decimal(12,4)",
    "time_entries": """
        id bigint, issue_id bigint, user_id bigint, user_name string, activity_id bigint,
        activity_name string, hours decimal(12,4), comments string, spent_on date, created_on timestamp,
        updated_on timestamp, deleted boolean, posted boolean, ledger_id bigint, retracted boolean""",
    "employees": "employee_id bigint, email string, user_name string, dismissed boolean",
    "work_ledger": """
        ledger_id bigint, work_order_id bigint, work_date date, hours decimal(12,4), who string,
        notes string, source_entry_id bigint""",
    # planned_hours is a sum over any number of issues, so it needs more precision than a single amount.
    # Files written with lower precision are upcast on read.
    "work_orders": "work_order_id bigint, planned_hours decimal(22,4), progress_log string",
}
KEYS = {name: schema.split()[0] for name, schema in SCHEMAS.items()}
RUN_LISTINGS_SCHEMA = "listing_id bigint, run_date date, feed string"
# Tables that are read as empty when missing from a folder: the listings each run declared before its
# first request, and audit results for posted entries.
OPTIONAL_SCHEMAS = {
    "run_listings": RUN_LISTINGS_SCHEMA,
    "entry_reviews": "entry_id bigint, reviewed_on date, wrong boolean",
}

Join = Callable[[DataFrame, DataFrame], DataFrame]


def _table(name: str) -> property:
    return property(lambda tables: tables[name])


class Tables:
    """Lazily loaded tables of a data folder, each a ``<name>.parquet`` file or folder, or a `RangedTable`.

    DataFrames passed as keyword arguments override the stored tables. Use this to pass one step's
    output to the next, or to supply tables from a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **frames: DataFrame | RangedTable,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._frames = frames

    def __getitem__(self, name: str) -> DataFrame:
        return (
            partitioned_table.rows
            if (partitioned_table := self.ranged(name))
            else self._opened(name)
        )

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df

    def ranged(self, name: str) -> RangedTable | None:
        """Return the table if it is range-partitioned, otherwise None."""
        return table if isinstance(table := self._opened(name), RangedTable) else None

    def replace(self, **frames: DataFrame | RangedTable) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **{**self._frames, **frames})

    def taking(self, folder: str, names: Iterable[str]) -> Tables:
        """Return a copy that reads the named tables from another folder."""
        source_tables = Tables(self.spark, folder)
        return self.replace(**{name: source_tables._opened(name) for name in names})

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder, as plain Parquet or range-partitioned."""
        folder = Folder(self.spark, self.folder)
        return (
            folder.has_table(name)
            or RangedTable.open(folder, name, SCHEMAS[name]) is not None
        )

    def join_in_place(
        self, name: str, other_df: DataFrame, join_fn: Join, always_stage: bool = False
    ) -> DataFrame:
        """Apply ``join_fn(table, other_df)``, a join on the table's key. ``other_df`` is aggregated by that key.

        A bucketed table is not shuffled. Its bucket metadata is only available while it has a catalog entry, so
        in that case the result is staged eagerly, and ``join_fn`` should return only the required columns.
        """
        partitioned_table = self.ranged(name)
        if not (partitioned_table and partitioned_table.layout.buckets):
            joined_df = join_fn(self[name], other_df)
            return stage(joined_df) if always_stage else joined_df
        with partitioned_table.bucketed_rows() as bucketed_df:
            return bind_to_session(
                stage(partitioned_table.aligned(join_fn(bucketed_df, other_df))),
                self.spark,
            )

    def store_next(
        self,
        name: str,
        out: Folder,
        snapshot_df: DataFrame,
        changed: DataFrame,
        removed: bool | Column = False,
    ) -> None:
        """Publish a table's next snapshot in its current storage format.

        A range-partitioned table rewrites only the partitions with ``changed`` rows. Otherwise,
        ``snapshot_df`` is written in full.
        """
        if partitioned_table := self.ranged(name):
            with staging_scope():
                partitioned_table.store_changed(
                    stage(changed.withColumn("_removed", lit(removed))), out, name
                )
        else:
            out.write(name, snapshot_df)

    def store_marked(
        self, name: str, out: Folder, snapshot_df: DataFrame, changed: str
    ) -> None:
        """Call `store_next` with a full snapshot, using the ``changed`` predicate on its extra columns to find changes."""
        columns = self[name].columns
        self.store_next(
            name,
            out,
            snapshot_df.select(*columns),
            snapshot_df.filter(changed).select(*columns),
        )

    def _opened(self, name: str) -> DataFrame | RangedTable:
        if name not in self._frames:
            folder = Folder(self.spark, self.folder)
            if name in OPTIONAL_SCHEMAS:
                schema = OPTIONAL_SCHEMAS[name]
                table = (
                    folder.read(name, schema)
                    if folder.has_table(name)
                    else create_literal_df(self.spark, [], schema)
                )
            else:
                table = RangedTable.open(folder, name, SCHEMAS[name]) or folder.read(
                    name, SCHEMAS[name]
                )
            self._frames[name] = table
        return self._frames[name]

    feed_pages = _table("feed_pages")
    tracker_users = _table("tracker_users")
    issues = _table("issues")
    time_entries = _table("time_entries")
    employees = _table("employees")
    work_ledger = _table("work_ledger")
    work_orders = _table("work_orders")
    run_listings = _table("run_listings")
    entry_reviews = _table("entry_reviews")

    @property
    def live_entries(self) -> DataFrame:
        """Time entries that are not soft-deleted."""
        return self.time_entries.filter("NOT deleted")

    @property
    def issue_orders(self) -> DataFrame:
        """Mapping of issue_id to work_order_id for issues with a non-null work order id, including 0."""
        return self.issues.filter("work_order_id IS NOT NULL").selectExpr(
            "id AS issue_id", "work_order_id"
        )
