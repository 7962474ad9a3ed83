"""A single restartable sync run.

Each step checkpoints only the rows it changes, and later steps read the input tables with those changes
applied. Each large table is therefore written only once, at the end. A run folder contains::

    run.json              the run date and options, pinned when the run first starts
    archive.json          for a run from the archive, its column-to-field overrides
    input_bytes.json      input table sizes, used to detect a restart with different inputs
    records.parquet       the records parsed from the run's pages
    feeds.json            whether each feed is complete and has records
    quarantine.parquet    unreadable responses and rejected records
    steps/                each completed step's outcome and changed rows
    failures/             the report of each attempt in which a step failed to write its output
    state/                the new tables and the report, published atomically

Existing outputs are reused, so a new run on the same folder resumes where the previous
one stopped or failed. The input tables are never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from hourbridge.feeds.archive import read_archived_records
from hourbridge.feeds.pages import get_latest_run_date, filter_by_run
from hourbridge.feeds.specs import FeedSpec, override_field_paths
from hourbridge.functions.hours import HOURS_PER_POINT
from hourbridge.operators.sizing import estimate_source_bytes
from hourbridge.plans.ledger.posting import get_max_ledger_id
from hourbridge.plans.sync.intake import RunIngestion
from hourbridge.plans.sync.steps import (
    STEP_NAMES,
    STEPS,
    EXECUTION_PHASES,
    Step,
    SyncContext,
)
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import Folder, create_literal_df, staging_scope
from hourbridge.sources.tables import Tables

log = logging.getLogger(__name__)

STATE_TABLES = ("tracker_users", "issues", "time_entries", "work_ledger", "work_orders")
REPORT_SCHEMA = "stage int, step string, status string, changed_rows bigint"


class SyncStopped(Exception):
    """The run stopped after the requested step. Nothing is published until it is resumed."""


class SyncFailed(Exception):
    """A step failed to write its output. Nothing is published, and resuming retries that step."""


class StepOutcome(NamedTuple):
    """A step's status and changed row count, with the name and schema of its output table."""

    status: str
    changed_rows: int = 0
    rows_table: str | None = None
    rows_schema: str | None = None


def resolve_input_tables(
    tables: Tables, feed_dir: str | None, state_dir: str | None
) -> Tables:
    """Return ``tables`` with landed data read from ``feed_dir`` and state tables from ``state_dir``, if given."""
    if feed_dir:
        tables = tables.taking(feed_dir, ["feed_pages", "run_listings"])
    return tables.taking(state_dir, STATE_TABLES) if state_dir else tables


def read_step_output(run_folder: Folder, step_name: str) -> DataFrame | None:
    """Read a step's checkpointed output from a run folder, or return None if there is none."""
    checkpoint_folder = run_folder / "steps"
    outcome = StepOutcome(
        **(checkpoint_folder.load_note(step_name) or {"status": "skipped"})
    )
    return (
        checkpoint_folder.read(outcome.rows_table, outcome.rows_schema)
        if outcome.rows_table
        else None
    )


class SyncRun:
    """One attempt to apply a landed run to ``tables``. Uses the latest run unless ``run_date`` is given.

    With ``announced``, a feed is incomplete if any of its listings expected in ``run_listings`` has no pages.
    If given, ``archive`` records are read instead of the pages, and ``field_paths`` overrides their field mapping.
    """

    def __init__(
        self,
        tables: Tables,
        folder: Folder,
        *,
        run_date: date | None = None,
        steps: Collection[str] = STEP_NAMES,
        hours_per_point: Decimal = HOURS_PER_POINT,
        announced: bool = False,
        archive: DataFrame | None = None,
        field_paths: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = tables.spark
        self._before = tables
        self._folder = folder
        self._journal = folder / "steps"
        self._published = folder / "state"
        self._steps = {step.name: step for step in STEPS if step.name in steps}
        self._written_tables = sorted({step.table for step in self._steps.values()})
        self._hours_per_point = hours_per_point
        self._announced = announced
        self._archive = archive
        self._archived_feeds = override_field_paths(field_paths or {})
        self._outcomes: dict[str, StepOutcome] = {}
        self._errors: dict[str, Exception] = {}
        self.run_date = self._pin_run(run_date)
        if archive is not None:
            self._pin("archive", field_paths=dict(field_paths or {}))

    @property
    def state(self) -> Tables:
        """The state of the tables after the completed run."""
        return self._before.taking(self._published.path, self._written_tables)

    @property
    def report(self) -> DataFrame:
        """The completed run's report, with columns stage, step, status and changed_rows."""
        return self._published.read("report", REPORT_SCHEMA)

    def execute(self, stop_after: str | None = None) -> SyncRun:
        """Run or resume the sync and publish the result. Raises `SyncStopped` after the ``stop_after`` step."""
        if not self._published.exists():
            tables = self._work_out(self._before, stop_after).tables
            self._publish(
                {"report": self._report()}
                | {name: tables[name] for name in self._written_tables}
            )
        return self

    def _intake(self, feeds: Sequence[FeedSpec]) -> RunIngestion:
        expected_listings = (
            filter_by_run(self._before.run_listings, self.run_date)
            if self._announced
            else None
        )
        if self._archive is not None:
            records = read_archived_records(
                filter_by_run(self._archive, self.run_date), *self._archived_feeds
            )
            return RunIngestion.keep(records, self._folder, expected_listings)
        return RunIngestion.parse(
            self._before.feed_pages,
            self.run_date,
            feeds,
            self._folder,
            expected_listings,
        )

    def _last_ledger_id(self) -> int:
        return get_max_ledger_id(self._before.work_ledger, self._before.time_entries)

    def _narrow_for(self, step: Step, context: SyncContext) -> None:
        """Hook that lets runs with incremental writes filter the context's tables to the rows the step needs."""

    def _compute(self, step: Step, context: SyncContext) -> DataFrame:
        return step.compute(context)

    def _work_out(self, tables: Tables, stop_after: str | None) -> SyncContext:
        if stop_after is not None and stop_after not in self._steps:
            raise ValueError(f"stop_after must be one of {', '.join(self._steps)}")
        context = self._prepare(tables)
        for phase in EXECUTION_PHASES:
            chain_tasks = (
                partial(self._run_chain, chain, context, stop_after) for chain in phase
            )
            run_concurrently(self._spark, context.intake.check, *chain_tasks)
        self._raise_errors()
        return context

    def _raise_errors(self) -> None:
        if self._errors:
            (self._folder / "failures").write(
                f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}", self._report()
            )
            failed_steps, errors = zip(*self._errors.items())
            raise SyncFailed(
                f"{', '.join(failed_steps)} failed in {self._folder.path}; nothing was published"
            ) from errors[0]

    def _pin_run(self, run_date: date | None) -> date:
        """Pin the run's settings on the first attempt so that late-arriving pages cannot change them."""
        if run_date is None and (run_metadata := self._folder.load_note("run")):
            run_date = date.fromisoformat(run_metadata["run_date"])
        if run_date is None:
            source_df = (
                self._before.feed_pages if self._archive is None else self._archive
            )
            run_date = get_latest_run_date(source_df) or self._last_work_day()
        self._pin(
            "run",
            run_date=str(run_date),
            steps=list(self._steps),
            hours_per_point=str(self._hours_per_point),
        )
        return run_date

    def _last_work_day(self) -> date:
        """Return the latest ``spent_on`` as a fallback run date that does not depend on the system clock.

        Used when no data has landed, in which case only retractions and replanning proceed.
        """
        return self._before.time_entries.selectExpr("max(spent_on)").first()[0] or date(
            1970, 1, 1
        )

    def _pin(self, metadata_name: str, **metadata: object) -> None:
        """Persist metadata on the first attempt, and raise if it differs on a later attempt."""
        saved_metadata = self._folder.load_note(
            metadata_name
        ) or self._folder.save_note(metadata_name, metadata)
        if saved_metadata != metadata:
            raise ValueError(
                f"{self._folder.path} belongs to another run: {metadata_name} was {saved_metadata} and is now {metadata}"
            )

    def _prepare(self, tables: Tables) -> SyncContext:
        feeds = [step.feed for step in self._steps.values() if step.feed]
        # Checkpointed changes are valid only for the input tables they were computed from.
        self._pin(
            "input_bytes",
            **{
                name: estimate_source_bytes(self._before[name])
                for name in self._written_tables
            },
        )
        ingestion, max_ledger_id = run_concurrently(
            self._spark,
            partial(self._intake, feeds),
            self._last_ledger_id if "postings" in self._steps else lambda: 0,
        )
        return SyncContext(
            tables.replace(),
            ingestion,
            self.run_date,
            self._hours_per_point,
            max_ledger_id,
        )

    def _run_chain(
        self, chain: Sequence[str], context: SyncContext, stop_after: str | None
    ) -> None:
        for step in (self._steps[name] for name in chain if name in self._steps):
            self._narrow_for(step, context)
            context.step_inputs[step.name] = context.tables.replace()
            outcome = self._outcomes[step.name] = self._outcome_of(step, context)
            log.info(
                "%s %s: %s, %d rows changed",
                self.run_date,
                step.name,
                outcome.status,
                outcome.changed_rows,
            )
            if outcome.rows_table:
                context.step_rows[step.name] = self._journal.read(
                    outcome.rows_table, outcome.rows_schema
                )
            if outcome.changed_rows:
                step.apply(context, context.step_rows[step.name].filter(step.changed))
            if step.name == stop_after:
                raise SyncStopped(
                    f"stopped after {step.name}; run again on {self._folder.path} to resume"
                )

    def _outcome_of(self, step: Step, context: SyncContext) -> StepOutcome:
        if checkpoint := self._journal.load_note(step.name):
            return StepOutcome(**checkpoint)
        outcome = self._attempt(step, context)
        # Stop checkpointing outcomes after a failed write: a retry may change the inputs of later steps.
        if not self._errors:
            self._journal.save_note(step.name, outcome._asdict())
        return outcome

    def _attempt(self, step: Step, context: SyncContext) -> StepOutcome:
        stage_outcomes = (
            self._outcomes.get(other.name)
            for other in self._steps.values()
            if other.stage == step.stage
        )
        if any(outcome and outcome.status == "failed" for outcome in stage_outcomes):
            return StepOutcome("skipped")
        if step.needs_records and not context.intake.has_records(step.needs_records):
            return StepOutcome("failed")
        try:
            outcome = self._store_rows(step, context)
        except (OSError, Py4JJavaError, PySparkException) as error:
            log.exception("%s %s could not store its rows", self.run_date, step.name)
            self._errors[step.name] = error
            return StepOutcome("failed")
        # Valid records from an incomplete feed are still merged, but dependent steps must not run.
        if step.feed and not context.intake.is_complete(step.feed):
            return outcome._replace(status="failed")
        return outcome

    def _store_rows(self, step: Step, context: SyncContext) -> StepOutcome:
        output_table = f"{step.name}-{uuid4().hex}"
        with staging_scope():
            # Rebalance so that a few changes to a large table do not produce many small files.
            output_df = self._journal.write(
                output_table, self._compute(step, context).hint("rebalance")
            )
        return StepOutcome(
            "ok",
            output_df.filter(step.changed).count(),
            output_table,
            output_df.schema.toDDL(),
        )

    def _publish(self, tables: dict[str, DataFrame]) -> None:
        with self._folder.publishing("state") as staging_folder:
            run_concurrently(
                self._spark,
                *(
                    partial(staging_folder.write, name, df)
                    for name, df in tables.items()
                ),
            )

    def _report(self) -> DataFrame:
        report_entries = {}
        for name, step in self._steps.items():
            outcome = self._outcomes[name]
            if step.part_of is None:
                report_entries[name] = outcome
            elif outcome.status == "failed":
                report_entries[step.part_of] = report_entries[step.part_of]._replace(
                    status="failed"
                )
        rows = [
            (self._steps[name].stage, name, entry.status, entry.changed_rows)
            for name, entry in report_entries.items()
        ]
        return create_literal_df(self._spark, rows, REPORT_SCHEMA).hint("rebalance")
