"""Reconcile the ledger against the mirror.

The sync posts an entry once and never revisits it, so edits, crashes and manual changes
can cause the two to drift. These jobs detect drift without modifying either table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from hourbridge.functions.dates import month_start
from hourbridge.functions.hours import HOURS_TYPE, TOTAL_HOURS_TYPE, total
from hourbridge.functions.notes import has_import_suffix
from hourbridge.operators.joins import skew_join
from hourbridge.plans.ledger.posting import count_ledger_rows_per_entry
from hourbridge.sources.storage import resolve_output_folder
from hourbridge.sources.tables import KEYS, Tables

# Entry-level findings, mapped to SQL conditions on the output of `_join_ledger_rows`.
MISMATCH_CONDITIONS = {
    "hours_differ": "standing AND hours IS DISTINCT FROM booked.hours",
    "date_differs": "standing AND spent_on IS DISTINCT FROM booked.work_date",
    "work_order_differs": "standing AND wanted_order IS DISTINCT FROM booked.work_order_id",
}
FINDING_CONDITIONS = {
    "missing_row": "posted AND NOT retracted AND booked IS NULL",
    "not_removed": "deleted AND booked IS NOT NULL",
    **MISMATCH_CONDITIONS,
}

# Foreign keys as (table, column, target table, row filter).
FOREIGN_KEYS = (
    ("time_entries", "issue_id", "issues", "true"),
    ("time_entries", "user_id", "tracker_users", "true"),
    ("time_entries", "ledger_id", "work_ledger", "NOT retracted"),
    ("tracker_users", "employee_id", "employees", "true"),
    ("issues", "work_order_id", "work_orders", "true"),
    ("work_ledger", "work_order_id", "work_orders", "true"),
    ("work_ledger", "source_entry_id", "time_entries", "true"),
)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ledger row that is missing, stale, duplicated or inconsistent with its entry."""
    tables = Tables(spark, data_dir)
    finding_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in FINDING_CONDITIONS.items()
    )
    entries = tables.time_entries.filter("posted OR (deleted AND ledger_id > 0)")
    entry_findings = (
        _join_ledger_rows(
            entries, tables.work_ledger.filter("ledger_id > 0"), tables.issue_orders
        )
        .selectExpr(
            f"explode(array({finding_exprs})) AS finding", "id AS entry_id", "ledger_id"
        )
        .filter("finding IS NOT NULL")
    )
    imported_rows = tables.work_ledger.selectExpr(
        "source_entry_id AS entry_id", "ledger_id"
    ).filter("entry_id IS NOT NULL")
    entry_refs = tables.time_entries.selectExpr("id AS entry_id", "ledger_id")
    unmatched_rows = imported_rows.join(
        entry_refs, ["entry_id", "ledger_id"], "left_anti"
    )
    return entry_findings.unionByName(
        unmatched_rows.withColumn("finding", lit("extra_row"))
    )


def ledger_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a reversal and a rebooking row for each entry whose work order, date or hours were edited."""
    corrections_expr = f"""inline(array(
        named_struct('kind', 'reverse', 'ledger_id', ledger_id, 'work_order_id', booked.work_order_id,
                     'work_date', booked.work_date, 'hours', CAST(-ifnull(booked.hours, 0) AS {HOURS_TYPE})),
        named_struct('kind', 'rebook', 'ledger_id', ledger_id, 'work_order_id', wanted_order,
                     'work_date', spent_on, 'hours', hours)))"""
    tables = Tables(spark, data_dir)
    entries = _join_ledger_rows(
        tables.live_entries.filter("posted"), tables.work_ledger, tables.issue_orders
    )
    edited = entries.filter(" OR ".join(MISMATCH_CONDITIONS.values()))
    return resolve_output_folder(spark, out_dir).write(
        "ledger_corrections", edited.selectExpr("id AS entry_id", corrections_expr)
    )


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tracker hours with imported and manually entered ledger hours per work order and month."""
    tables = Tables(spark, data_dir)
    issue_hours = tables.live_entries.groupBy("issue_id", month_start("spent_on")).agg(
        F.sum("hours").alias("hours")
    )
    tracker_hours = (
        issue_hours.join(tables.issue_orders, "issue_id")
        .withColumn("side", lit("tracker"))
        .drop("issue_id")
    )
    is_imported = isnotnull("source_entry_id") | has_import_suffix("notes")
    side = when(is_imported, "imported").otherwise("manual").alias("side")
    ledger_hours = tables.work_ledger.select(
        "work_order_id", month_start("work_date"), "hours", side
    )
    sum_exprs = (
        total("hours", col("side") == name).alias(f"{name}_hours")
        for name in ("tracker", "imported", "manual")
    )
    return (
        ledger_hours.unionByName(tracker_hours)
        .groupBy("work_order_id", "month_start")
        .agg(*sum_exprs)
        .withColumn(
            "difference", expr("tracker_hours - imported_hours").cast(TOTAL_HOURS_TYPE)
        )
    )


def posting_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and hours by month and posting state, showing why unposted entries are blocked."""
    tables = Tables(spark, data_dir)
    entries = tables.time_entries
    unposted = entries.filter("NOT deleted AND NOT posted").join(
        count_ledger_rows_per_entry(tables.work_ledger), "id", "left"
    )
    entry_state_expr = """
        CASE WHEN deleted AND retracted THEN 'retracted'
             WHEN deleted AND ledger_id <= 0 THEN 'deleted_unposted'
             WHEN deleted THEN 'to_retract'
             WHEN posted THEN 'posted'
             WHEN ledger_rows > 0 THEN 'flag_lost'
             ELSE 'to_post' END AS state"""
    final_state_expr = """
        CASE WHEN state = 'to_retract' AND mirrored IS NULL THEN 'retraction_blocked'
             WHEN state != 'to_post' OR work_order_id IS NOT NULL THEN state
             WHEN mirrored THEN 'no_work_order'
             WHEN issue_id = 0 THEN 'no_issue'
             ELSE 'issue_not_mirrored' END AS state"""
    issue_totals = (
        unposted.unionByName(
            entries.filter("deleted OR posted"), allowMissingColumns=True
        )
        .groupBy("issue_id", month_start("spent_on"), expr(entry_state_expr))
        .agg(
            count("*").alias("entries"),
            F.sum("hours").alias("hours"),
            F.min("created_on").alias("oldest"),
        )
    )
    issues = tables.issues.selectExpr(
        "id AS issue_id", "work_order_id", "true AS mirrored"
    )
    by_month_and_state = issue_totals.join(issues, "issue_id", "left").groupBy(
        "month_start", expr(final_state_expr)
    )
    return by_month_and_state.agg(
        F.sum("entries").alias("entries"),
        total("hours").alias("hours"),
        F.min("oldest").alias("oldest_created_on"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching row, since referential integrity is not enforced."""
    tables = Tables(spark, data_dir)

    def find_orphans(
        table: str, column: str, target_table: str, row_filter: str
    ) -> DataFrame:
        references = (
            tables[table]
            .filter(f"{row_filter} AND {column} != 0")
            .selectExpr(f"{column} AS missing_id")
        )
        target_keys = tables[target_table].selectExpr(
            f"{KEYS[target_table]} AS missing_id"
        )
        orphans = (
            references.groupBy("missing_id")
            .count()
            .join(target_keys, "missing_id", "left_anti")
        )
        return orphans.selectExpr(
            f"'{table}.{column}' AS reference", "missing_id", "count AS referring_rows"
        )

    return reduce(
        DataFrame.union, (find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
    )


def _join_ledger_rows(
    entries: DataFrame, ledger: DataFrame, issue_orders: DataFrame
) -> DataFrame:
    """Left join each entry to its ledger row on ledger_id.

    ``booked`` is the matched row or null, ``standing`` is true if that row should stay in the ledger, and
    ``wanted_order`` is the issue's work order, falling back to the ledger row's if unknown.
    """
    ledger_rows = ledger.selectExpr(
        "ledger_id", "struct(work_order_id, work_date, hours) AS booked"
    )
    joined = skew_join(entries, ledger_rows, "ledger_id", "left", spread_by="id")
    return skew_join(
        joined, issue_orders, "issue_id", "left", spread_by="id", keys_from=entries
    ).selectExpr(
        "*",
        "posted AND NOT deleted AND booked IS NOT NULL AS standing",
        "ifnull(work_order_id, booked.work_order_id) AS wanted_order",
    )
