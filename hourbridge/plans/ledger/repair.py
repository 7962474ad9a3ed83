"""Repair ledger inconsistencies caused by crashes and incorrect tombstones."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hourbridge.feeds.pages import filter_latest_run
from hourbridge.feeds.records import get_listed_ids, read_records
from hourbridge.feeds.specs import TIME_ENTRIES
from hourbridge.operators.joins import skew_join
from hourbridge.operators.keyed import delete_rows, update_rows
from hourbridge.plans.ledger.posting import get_max_ledger_id, build_new_postings
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import Tables

RETAINED_CONDITION = "action IN ('kept', 'rebooked')"


def repair_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore entries that the tracker still lists, remove duplicate and stale postings, and repost missing hours.

    Returns every existing and new ledger row with its owning entry_id and an ``action``: kept, double,
    left_over or rebooked. work_ledger, time_entries and removed_rows are published together under ``state``.
    """
    tables = Tables(spark, data_dir)
    entries = _restore_relisted_entries(tables)
    ledger_columns = tables.work_ledger.columns
    owned_rows = stage(_resolve_ledger_owners(tables.work_ledger, entries))
    # Deduplicate each live entry's rows, keeping the one it already references or else the oldest.
    survivor_expr = "min_by(ledger_id, struct(ledger_id != claimed, ledger_id)) FILTER (WHERE NOT owner_deleted) AS remaining"
    owners = stage(owned_rows.groupBy("entry_id").agg(expr(survivor_expr)))

    action_expr = "CASE WHEN owner_deleted THEN 'left_over' WHEN ledger_id != remaining THEN 'double' ELSE 'kept' END"
    rows_with_survivor = skew_join(
        owned_rows, owners, "entry_id", spread_by="ledger_id"
    )
    existing_rows = tables.work_ledger.join(
        rows_with_survivor, "ledger_id", "left"
    ).withColumn("action", expr(action_expr))
    entries_to_repost = delete_rows(
        entries.filter("posted AND NOT deleted"),
        owners.selectExpr("entry_id AS id"),
        ["id"],
    )
    reposted_rows = build_new_postings(
        tables.replace(
            time_entries=stage(entries_to_repost).withColumn("posted", lit(False))
        ),
        get_max_ledger_id(tables.work_ledger, tables.time_entries),
    ).selectExpr("*", "source_entry_id AS entry_id", "'rebooked' AS action")
    all_rows = stage(existing_rows.select(*reposted_rows.columns).union(reposted_rows))

    entry_ledger_ids = owners.union(reposted_rows.select("entry_id", "ledger_id"))
    flags = {
        "posted": expr("posted OR remaining IS NOT NULL"),
        "ledger_id": coalesce("remaining", "ledger_id"),
        "retracted": expr("retracted OR (deleted AND entry_id IS NOT NULL)"),
    }
    is_changed = reduce(
        or_, (value != col(name) for name, value in flags.items()), col("revived")
    )
    updated_entries = entries.join(
        entry_ledger_ids, col("id") == col("entry_id"), "left"
    ).withColumns(flags | {"changed": is_changed})
    ledger = all_rows.filter(RETAINED_CONDITION).select(*ledger_columns)
    is_removed = expr(f"NOT {RETAINED_CONDITION}")
    with resolve_output_folder(spark, out_dir).publishing("state") as staging_folder:
        run_concurrently(
            spark,
            partial(
                tables.store_next,
                "work_ledger",
                staging_folder,
                ledger,
                all_rows.filter("action != 'kept'"),
                is_removed,
            ),
            partial(
                tables.store_marked,
                "time_entries",
                staging_folder,
                updated_entries,
                "changed",
            ),
            partial(staging_folder.write, "removed_rows", all_rows.filter(is_removed)),
        )
    return all_rows


def _restore_relisted_entries(tables: Tables) -> DataFrame:
    """Return all entries, restoring deleted or retracted ones found in the latest run and marking them ``revived``."""
    listed_ids = get_listed_ids(
        read_records(filter_latest_run(tables.feed_pages, TIME_ENTRIES)), TIME_ENTRIES
    )
    removed_condition = "deleted OR retracted"
    relisted = tables.time_entries.filter(removed_condition).join(
        listed_ids.select("id").distinct(), "id", "left_semi"
    )
    restored = stage(
        relisted.withColumns(
            {"deleted": lit(False), "retracted": lit(False), "revived": lit(True)}
        )
    )
    return update_rows(
        tables.time_entries.withColumn("revived", lit(False)),
        restored,
        ["id"],
        among=removed_condition,
    )


def _resolve_ledger_owners(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Map each ledger_id to its owner, if any: its source entry, or else the first posted entry referencing it."""
    entry_refs = (
        entries.filter("posted AND ledger_id > 0")
        .groupBy("ledger_id")
        .agg(F.min("id").alias("entry_id"))
    )
    inferred_owners = (
        ledger.filter("source_entry_id IS NULL")
        .select("ledger_id")
        .join(entry_refs, "ledger_id")
    )
    explicit_owners = ledger.filter("source_entry_id IS NOT NULL").selectExpr(
        "ledger_id", "source_entry_id AS entry_id"
    )
    entry_states = entries.selectExpr(
        "id AS entry_id", "deleted AS owner_deleted", "ledger_id AS claimed"
    )
    return skew_join(
        explicit_owners.union(inferred_owners),
        entry_states,
        "entry_id",
        spread_by="ledger_id",
        keys_from=explicit_owners,
    )
