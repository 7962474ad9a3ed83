"""Backfills for missing values in legacy ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from hourbridge.functions.notes import has_import_suffix
from hourbridge.operators.joins import skew_join
from hourbridge.plans.identity.linking import link_users_to_employees
from hourbridge.plans.ledger.posting import get_employee_ledger_names
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables


def backfill_source_ids(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Backfill source_entry_id where exactly one entry references the ledger row, and add an ``origin`` column.

    Rows that already have a source_entry_id bypass the join.
    """
    entry_refs = (
        entries.filter("ledger_id > 0")
        .groupBy("ledger_id")
        .agg(count("*").alias("claims"), F.min("id").alias("claimant"))
    )
    origin = (
        when(col("claims") == 1, "backfilled")
        .when(col("claims") > 1, "ambiguous")
        .when(has_import_suffix("notes"), "unclaimed_import")
        .otherwise("manual")
    )
    backfilled_rows = (
        ledger.filter("source_entry_id IS NULL")
        .join(entry_refs, "ledger_id", "left")
        .withColumns(
            {
                "source_entry_id": expr("IF(claims = 1, claimant, NULL)"),
                "origin": origin,
            }
        )
        .drop("claims", "claimant")
    )
    return (
        ledger.filter("source_entry_id IS NOT NULL")
        .withColumn("origin", lit("stored"))
        .unionByName(backfilled_rows)
    )


def backfill_ledger_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate a legacy ledger by backfilling each row's source time entry id, which is required for safe restarts."""
    tables = Tables(spark, data_dir)
    updated_ledger = backfill_source_ids(tables.work_ledger, tables.time_entries)
    tables.store_marked(
        "work_ledger",
        resolve_output_folder(spark, out_dir),
        updated_ledger,
        "origin = 'backfilled'",
    )
    return updated_ledger.select("ledger_id", "source_entry_id", "origin")


def backfill_ledger_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill employee names on ledger rows posted before their account was linked. Existing names never change."""
    tables = Tables(spark, data_dir)
    ledger = tables.work_ledger
    entries = tables.time_entries
    rows_missing_name = ledger.filter("who IS NULL")

    source_ids = backfill_source_ids(rows_missing_name, entries).select(
        "ledger_id", "source_entry_id"
    )
    entry_users = entries.selectExpr("id AS source_entry_id", "user_id")
    ledger_users = skew_join(
        source_ids,
        entry_users,
        "source_entry_id",
        spread_by="ledger_id",
        keys_from=rows_missing_name,
    )
    employee_names = get_employee_ledger_names(
        link_users_to_employees(tables.tracker_users, tables.employees),
        tables.employees,
    )
    resolved_names = skew_join(
        ledger_users, employee_names, "user_id", spread_by="ledger_id"
    ).select("ledger_id", "who")
    backfilled_rows = stage(
        rows_missing_name.drop("who").join(resolved_names, "ledger_id", "left")
    )

    updated_ledger = ledger.filter("who IS NOT NULL").unionByName(backfilled_rows)
    tables.store_next(
        "work_ledger",
        resolve_output_folder(spark, out_dir),
        updated_ledger,
        backfilled_rows.filter("who IS NOT NULL"),
    )
    return backfilled_rows.selectExpr("ledger_id", "who", "who IS NOT NULL AS filled")
