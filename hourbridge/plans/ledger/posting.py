"""Post time entries to the ledger and retract them.

The ledger is always written before the entries' flags, and each posted row references its entry in
``source_entry_id``. A failure between the two writes therefore loses no data: the row prevents the
entry from being posted again, and the flags are repaired from it. For tables partitioned by key
range (see `hourbridge.sources.warehouse`), only the changed ranges are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hourbridge.functions.notes import with_import_suffix
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import delete_rows, update_rows
from hourbridge.operators.numbering import number_rows
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables

# Entries whose flags can still be updated. An entry that is both deleted and retracted is final.
OPEN_ENTRY_CONDITION = "NOT posted AND NOT (deleted AND retracted)"
PENDING_RETRACTION_CONDITION = "deleted AND NOT retracted AND ledger_id > 0"


def count_ledger_rows_per_entry(ledger: DataFrame) -> DataFrame:
    """Count ``ledger_rows`` per entry id. ``booked_as`` is the ledger_id, meaningful only when the count is 1."""
    rows_by_entry = ledger.filter("source_entry_id IS NOT NULL").groupBy(
        col("source_entry_id").alias("id")
    )
    return rows_by_entry.agg(
        count("*").alias("ledger_rows"), F.max("ledger_id").alias("booked_as")
    )


def get_employee_ledger_names(users: DataFrame, employees: DataFrame) -> DataFrame:
    """Map each linked user_id to the employee's ledger name (``who``), including dismissed employees."""
    return users.join(employees, "employee_id").selectExpr(
        "id AS user_id", "user_name AS who"
    )


def get_postable_entries(tables: Tables) -> DataFrame:
    """Return live, unposted entries that no ledger row references and whose issue has a work_order_id."""
    unposted = tables.live_entries.filter("NOT posted")
    not_in_ledger = delete_rows(
        unposted, count_ledger_rows_per_entry(tables.work_ledger), ["id"]
    )
    return skew_join(
        not_in_ledger,
        tables.issue_orders,
        "issue_id",
        spread_by="id",
        keys_from=unposted,
    )


def get_max_ledger_id(ledger: DataFrame, entries: DataFrame) -> int:
    """Return the highest ledger_id ever assigned. Entries retain the ids of retracted rows, which are never reused."""
    return (
        ledger.select("ledger_id")
        .union(entries.select("ledger_id"))
        .agg(F.max("ledger_id"))
        .first()[0]
        or 0
    )


def get_open_entry_ids(tables: Tables) -> DataFrame:
    """Return open entry ids as source_entry_id, covering every ledger row that posting and flagging may read."""
    return tables.time_entries.filter(OPEN_ENTRY_CONDITION).selectExpr(
        "id AS source_entry_id"
    )


def build_pending_ledger_rows(tables: Tables) -> DataFrame:
    """Build one ledger row per postable entry, without a ledger_id."""
    employee_names = get_employee_ledger_names(tables.tracker_users, tables.employees)
    unposted = tables.live_entries.filter("NOT posted")
    return skew_join(
        get_postable_entries(tables),
        employee_names,
        "user_id",
        "left",
        spread_by="id",
        keys_from=unposted,
    ).select(
        "work_order_id",
        col("spent_on").alias("work_date"),
        "hours",
        "who",
        with_import_suffix("comments").alias("notes"),
        col("id").alias("source_entry_id"),
    )


def assign_ledger_ids(pending_rows: DataFrame, max_ledger_id: int) -> DataFrame:
    """Assign sequential ledger_id values in entry order, starting at ``max_ledger_id + 1``."""
    numbered, _ = number_rows(pending_rows, "source_entry_id")
    return numbered.select(
        (col("row_no") + max_ledger_id).alias("ledger_id"), *pending_rows.columns
    )


def build_new_postings(tables: Tables, max_ledger_id: int) -> DataFrame:
    """Build the pending ledger rows and assign them ids above ``max_ledger_id``."""
    return assign_ledger_ids(build_pending_ledger_rows(tables), max_ledger_id)


def build_posted_flags(tables: Tables) -> DataFrame:
    """Return open entries referenced by exactly one ledger row, marked as posted with that row's ledger_id."""
    unique_matches = count_ledger_rows_per_entry(tables.work_ledger).filter(
        "ledger_rows = 1"
    )
    entries = tables.time_entries.filter(OPEN_ENTRY_CONDITION)
    flags = {"posted": lit(True), "ledger_id": col("booked_as")}
    return (
        entries.join(unique_matches, "id")
        .withColumns(flags)
        .selectExpr(*entries.columns)
    )


def build_retractions(tables: Tables) -> DataFrame:
    """Return the entries pending retraction whose issue is mirrored, marked as retracted."""
    pending = tables.time_entries.filter(PENDING_RETRACTION_CONDITION)
    retractable = skew_join(
        pending,
        tables.issues.selectExpr("id AS issue_id"),
        "issue_id",
        "left_semi",
        spread_by="id",
    )
    return retractable.withColumn("retracted", lit(True)).selectExpr(*pending.columns)


def drop_retracted_rows(ledger: DataFrame, retractions: DataFrame) -> DataFrame:
    """Drop ledger rows whose ledger_id is referenced by a retracted entry."""
    return delete_rows(
        ledger, retractions.select("ledger_id").distinct(), ["ledger_id"]
    )


def post_to_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post every live, unposted entry whose issue has a work order, and return the new ledger rows.

    Rerunning with the same ``out_dir`` resumes an interrupted attempt.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    max_ledger_id = get_max_ledger_id(tables.work_ledger, tables.time_entries)
    output_tables = Tables(spark, output_folder.path)
    if not output_tables.has("work_ledger"):
        postings = build_new_postings(tables, max_ledger_id)
        tables.store_next(
            "work_ledger",
            output_folder,
            tables.work_ledger.unionByName(postings),
            postings,
        )
    if not output_tables.has("time_entries"):
        flags = stage(
            build_posted_flags(tables.replace(work_ledger=output_tables.work_ledger))
        )
        tables.store_next(
            "time_entries",
            output_folder,
            update_rows(tables.time_entries, flags, ["id"], among=OPEN_ENTRY_CONDITION),
            flags,
        )
    return output_tables.work_ledger.filter(col("ledger_id") > max_ledger_id)


def retract_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove the ledger rows of entries deleted after posting, and return the remaining ledger.

    Rerunning with the same ``out_dir`` resumes an interrupted attempt.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    retractions = stage(build_retractions(tables))
    output_tables = Tables(spark, output_folder.path)
    if not output_tables.has("work_ledger"):
        retracted_ids = retractions.select("ledger_id").distinct()
        tables.store_next(
            "work_ledger",
            output_folder,
            drop_retracted_rows(tables.work_ledger, retractions),
            retracted_ids,
            removed=True,
        )
    if not output_tables.has("time_entries"):
        entries = update_rows(
            tables.time_entries, retractions, ["id"], among=PENDING_RETRACTION_CONDITION
        )
        tables.store_next("time_entries", output_folder, entries, retractions)
    return output_tables.work_ledger


def repair_posting_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set the posting flags of open entries that are already referenced by exactly one ledger row."""
    tables = Tables(spark, data_dir)
    flags = stage(build_posted_flags(tables))
    repaired = update_rows(
        tables.time_entries, flags, ["id"], among=OPEN_ENTRY_CONDITION
    )
    tables.store_next(
        "time_entries", resolve_output_folder(spark, out_dir), repaired, flags
    )

    outcome_expr = f"""
        CASE WHEN {OPEN_ENTRY_CONDITION} AND ledger_rows = 1 THEN 'repaired'
             WHEN {OPEN_ENTRY_CONDITION} AND ledger_rows > 1 THEN 'ambiguous' ELSE 'unchanged' END"""
    entries_with_counts = tables.time_entries.join(
        count_ledger_rows_per_entry(tables.work_ledger), "id", "left"
    )
    return entries_with_counts.withColumn("outcome", expr(outcome_expr)).selectExpr(
        "id",
        "posted OR outcome = 'repaired' AS posted",
        "IF(outcome = 'repaired', booked_as, ledger_id) AS ledger_id",
        "ifnull(ledger_rows, 0) AS ledger_rows",
        "outcome",
    )
