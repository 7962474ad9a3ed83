"""Sync step definitions. Each step computes its changed rows from the current tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hourbridge.feeds.records import get_listed_ids, get_latest_snapshot
from hourbridge.feeds.specs import ISSUES, TIME_ENTRIES, USERS, FeedSpec
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import delete_rows, net_changes, upsert_batches
from hourbridge.operators.snapshots import compare_snapshot
from hourbridge.plans.identity.linking import link_users_to_employees
from hourbridge.plans.ledger.posting import (
    build_posted_flags,
    build_new_postings,
    build_retractions,
)
from hourbridge.plans.mirrors.tombstones import new_tombstones
from hourbridge.plans.planning.replanning import update_stale_plans
from hourbridge.plans.sync.intake import RunIngestion
from hourbridge.sources.database import SEEN_PREFIX, Change, WritePrecondition
from hourbridge.sources.tables import KEYS, Tables

MERGED_CONDITION = "change IN ('insert', 'update')"
# Time entry columns that determine whether an entry is posted and with which values.
POSTING_INPUT_COLUMNS = (
    "deleted",
    "posted",
    "ledger_id",
    "retracted",
    "issue_id",
    "user_id",
    "spent_on",
    "hours",
    "comments",
)


@dataclass(frozen=True)
class SyncContext:
    """State shared by the steps of a run: the current tables, the feeds, and each step's inputs and output."""

    tables: Tables
    intake: RunIngestion | None
    run_date: date
    hours_per_point: Decimal
    last_ledger_id: int
    step_rows: dict[str, DataFrame] = field(default_factory=dict)
    step_inputs: dict[str, Tables] = field(default_factory=dict)
    _layers: dict[str, list[DataFrame]] = field(default_factory=dict)
    _changes: dict[str, list[tuple[DataFrame, bool]]] = field(default_factory=dict)

    def upsert(self, table: str, rows: DataFrame) -> None:
        """Upsert rows into a table. The base table is joined only once, however many steps change it."""
        layers = self._layers.setdefault(table, [self.tables[table]])
        layers.append(rows)
        self._change(table, upsert_batches(layers[0], layers[1:], [KEYS[table]]), rows)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows with new keys, which requires no join."""
        self._change(table, self.tables[table].unionByName(rows), rows)

    def delete(self, table: str, keys: DataFrame) -> None:
        self._change(
            table,
            delete_rows(self.tables[table], keys, [KEYS[table]]),
            keys,
            removed=True,
        )

    def net_changes(self, table: str) -> DataFrame | None:
        """Return the table's net changes for `hourbridge.operators.keyed.apply_row_changes`, or None if untouched."""
        batches = [
            rows.selectExpr(
                *(name for name in self.tables[table].columns if name in rows.columns),
                f"{removed} _removed",
            )
            for rows, removed in self._changes.get(table, ())
        ]
        return net_changes(batches, KEYS[table]) if batches else None

    def _change(
        self, table: str, result: DataFrame, rows: DataFrame, removed: bool = False
    ) -> None:
        self.tables[table] = result
        self._changes.setdefault(table, []).append((rows, removed))


@dataclass(frozen=True)
class Step:
    """An atomic sync step.

    Computed rows that match the ``changed`` predicate replace rows of ``table``. ``sets`` lists the
    updated columns, and ``rests_on`` lists the other columns of the row that the update depends on.
    ``feed`` is the feed to merge, and ``needs_records`` is a feed that must not be empty. A step
    that is ``part_of`` another is not reported separately.
    """

    stage: int
    name: str
    table: str
    compute: Callable[[SyncContext], DataFrame]
    sets: Sequence[str] = ()
    rests_on: Sequence[str] = ()
    changed: str = "true"
    feed: FeedSpec | None = None
    needs_records: FeedSpec | None = None
    part_of: str | None = None

    def apply(self, work: SyncContext, rows: DataFrame) -> None:
        """Apply the changed rows to the tables in the sync context."""
        work.upsert(self.table, rows)

    def database_changes(self, rows: DataFrame, inputs: Tables) -> list[Change]:
        """Build the database writes for the changed rows, each conditional on the row still matching ``inputs``."""
        key = KEYS[self.table]
        checked_columns = [*self.sets, *self.rests_on]
        updates = rows.select(key, *self.sets).join(
            _select_seen_columns(inputs[self.table], key, checked_columns), key
        )
        return [
            Change(
                "update",
                self.table,
                updates,
                guards=[WritePrecondition.as_seen(self.table, key, checked_columns)],
            )
        ]


class MergeStep(Step):
    """A step whose rows are labelled as inserts or updates."""

    def database_changes(self, rows: DataFrame, inputs: Tables) -> list[Change]:
        key_absent = WritePrecondition(self.table, ("id", "id"), exists=False)
        inserts = Change(
            "insert",
            self.table,
            rows.filter("change = 'insert'").drop("change"),
            guards=[key_absent],
        )
        return [
            *super().database_changes(rows.filter("change = 'update'"), inputs),
            inserts,
        ]


class PostStep(Step):
    """A step that appends ledger rows, all with new keys."""

    def apply(self, work: SyncContext, rows: DataFrame) -> None:
        work.append(self.table, rows)

    def database_changes(self, rows: DataFrame, inputs: Tables) -> list[Change]:
        entries = _select_seen_columns(
            inputs.time_entries.filter("NOT posted"),
            "id AS source_entry_id",
            POSTING_INPUT_COLUMNS,
        )
        links = _select_seen_columns(
            inputs.tracker_users, f"id AS {SEEN_PREFIX}user_id", ["employee_id"]
        )
        rows = rows.join(entries, "source_entry_id")
        rows = skew_join(
            rows,
            links,
            f"{SEEN_PREFIX}user_id",
            "left",
            spread_by="ledger_id",
            keys_from=entries,
        )
        guards = [
            WritePrecondition(
                self.table, ("source_entry_id", "source_entry_id"), exists=False
            ),
            WritePrecondition.as_seen(
                "time_entries", "source_entry_id", POSTING_INPUT_COLUMNS
            ),
            WritePrecondition(
                "issues",
                ("id", f"{SEEN_PREFIX}issue_id"),
                {"work_order_id": "work_order_id"},
            ),
            WritePrecondition.as_seen(
                "tracker_users", f"{SEEN_PREFIX}user_id", ["employee_id"]
            )._replace(exists=None),
        ]
        return [
            Change(
                "insert",
                self.table,
                rows,
                ("time_entries", "source_entry_id"),
                guards,
                "source_entry_id",
            )
        ]


class FlagStep(Step):
    """A step that links each entry to the single ledger row that references it."""

    def database_changes(self, rows: DataFrame, inputs: Tables) -> list[Change]:
        (update,) = super().database_changes(rows, inputs)
        posted_once = WritePrecondition(
            "work_ledger", ("source_entry_id", "id"), {"ledger_id": "ledger_id"}
        )
        return [update._replace(guards=[*update.guards, posted_once])]


class RetractStep(Step):
    """A step that marks entries as retracted and deletes their ledger rows."""

    def apply(self, work: SyncContext, rows: DataFrame) -> None:
        super().apply(work, rows)
        work.delete("work_ledger", rows.select("ledger_id").distinct())

    def database_changes(self, rows: DataFrame, inputs: Tables) -> list[Change]:
        # The ledger delete and the flag update share a precondition, so either both apply or neither does.
        (update,) = super().database_changes(rows, inputs)
        deletes = update.rows.withColumn("ledger_id", col(f"{SEEN_PREFIX}ledger_id"))
        return [
            Change(
                "delete",
                "work_ledger",
                deletes,
                guards=update.guards,
                told_apart_by="id",
            ),
            update,
        ]


def merged_rows(stored: DataFrame, snapshot: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the rows that a merge step stores.

    Besides inserts and updates, these include live time entries missing from the feed. Tombstones
    are derived from those entries, which avoids a second join against the full mirror table.
    """
    condition = (
        f"{MERGED_CONDITION} OR (change = 'absent' AND NOT deleted)"
        if spec is TIME_ENTRIES
        else MERGED_CONDITION
    )
    return compare_snapshot(stored, snapshot, "id", spec.local_defaults).filter(
        condition
    )


def _select_seen_columns(
    table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return table.selectExpr(
        key, *(f"{name} AS {SEEN_PREFIX}{name}" for name in columns)
    )


def _merge(stage: int, name: str, spec: FeedSpec) -> Step:
    def compute(work: SyncContext) -> DataFrame:
        return merged_rows(
            work.tables[spec.table],
            get_latest_snapshot(work.intake.records, spec),
            spec,
        )

    return MergeStep(
        stage,
        name,
        spec.table,
        compute,
        spec.values,
        changed=MERGED_CONDITION,
        feed=spec,
    )


def _compute_links(work: SyncContext) -> DataFrame:
    unlinked = work.tables.tracker_users.filter("employee_id = 0")
    return link_users_to_employees(unlinked, work.tables.employees).filter(
        "newly_linked"
    )


def _compute_tombstones(work: SyncContext) -> DataFrame:
    absent_entries = (
        work.step_rows["entries"].filter("change = 'absent'").drop("change")
    )
    return new_tombstones(
        absent_entries,
        get_listed_ids(
            work.intake.records.filter("verdict != 'accepted'"), TIME_ENTRIES
        ),
    )


def _compute_flags(work: SyncContext) -> DataFrame:
    return build_posted_flags(work.tables)


def _compute_retractions(work: SyncContext) -> DataFrame:
    return build_retractions(work.tables)


def _compute_plan_updates(work: SyncContext) -> DataFrame:
    return update_stale_plans(work.tables, work.run_date, work.hours_per_point).filter(
        "changed"
    )


STEPS = (
    _merge(1, "users", USERS),
    Step(1, "links", "tracker_users", _compute_links, ["employee_id"], ["mail"]),
    _merge(2, "issues", ISSUES),
    _merge(3, "entries", TIME_ENTRIES),
    Step(
        3,
        "tombstones",
        "time_entries",
        _compute_tombstones,
        ["deleted"],
        needs_records=TIME_ENTRIES,
    ),
    PostStep(
        3,
        "postings",
        "work_ledger",
        lambda work: build_new_postings(work.tables, work.last_ledger_id),
    ),
    FlagStep(
        3,
        "flags",
        "time_entries",
        _compute_flags,
        ["posted", "ledger_id"],
        ["deleted", "retracted"],
        part_of="postings",
    ),
    RetractStep(
        4,
        "retractions",
        "time_entries",
        _compute_retractions,
        ["retracted"],
        ["deleted", "ledger_id", "issue_id"],
    ),
    Step(
        5,
        "plans",
        "work_orders",
        _compute_plan_updates,
        ["planned_hours", "progress_log"],
    ),
)
STEP_NAMES = tuple(step.name for step in STEPS)

# Each phase holds independent chains of steps: no chain reads data that another in the phase changes.
# Running a phase's chains concurrently gives the same result as running all steps sequentially.
EXECUTION_PHASES = (
    (("users", "links"), ("issues", "plans"), ("entries", "tombstones")),
    (("postings", "flags", "retractions"),),
)
