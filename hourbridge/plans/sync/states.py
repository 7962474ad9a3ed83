"""Diff two states of the tables, to review a nightly run or see what changed since a monthly close.

Range-partitioned states share any partitions that no intervening run rewrote. Shared partitions are skipped and
the rest are joined bucket by bucket, so the cost scales with the changes rather than the table size.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourbridge.operators.snapshots import diff_tables
from hourbridge.plans.sync.in_warehouse import create_sync_run
from hourbridge.plans.sync.run import STATE_TABLES
from hourbridge.session import run_concurrently
from hourbridge.sources.storage import resolve_output_folder, stage
from hourbridge.sources.tables import KEYS, Tables


def diff_table_states(before: Tables, after: Tables, name: str) -> DataFrame:
    """Diff one table with `hourbridge.operators.snapshots.diff_tables`. Either side may be plain or partitioned."""
    old_table = before.ranged(name)
    new_table = after.ranged(name)
    if not (old_table and new_table):
        return diff_tables(before[name], after[name], KEYS[name])
    with old_table.apart_from(
        new_table
    ).bucketed_rows() as old_df, new_table.apart_from(
        old_table
    ).bucketed_rows() as new_df:
        return stage(diff_tables(old_df, new_df, KEYS[name]))


def compare_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    later_dir: str | None = None,
) -> DataFrame:
    """List every value in the five synced tables that differs in ``later_dir``, or that the latest run would change.

    Returns table_name, row_key, ``change``, column_name, old_value and new_value. Only net changes are listed:
    a row posted and then retracted between the two states is omitted. Without ``later_dir``, the latest
    run is applied in ``out_dir``, as in `hourbridge.plans.sync.nightly.sync_announced_run`, and the
    resulting ``state`` can be promoted once the diff is approved.
    """
    before = Tables(spark, data_dir)
    if later_dir:
        after = Tables(spark, later_dir)
    else:
        after = (
            create_sync_run(
                before, resolve_output_folder(spark, out_dir), announced=True
            )
            .execute()
            .state
        )

    def build_table_diff(name: str) -> DataFrame:
        return diff_table_states(before, after, name).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(build_table_diff, name) for name in STATE_TABLES)
        ),
    )
