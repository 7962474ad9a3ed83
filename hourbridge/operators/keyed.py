"""Insert, update and delete operations on keyed tables, implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row that sorts last by ``order``.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    latest = rows.groupBy(*keys).agg(
        expr(f"max_by(struct({value_columns}), struct({', '.join(order)})) AS _latest")
    )
    return latest.selectExpr(
        *(column if column in keys else f"_latest.{column}" for column in rows.columns)
    )


def delete_rows(table: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table without the rows whose key is in ``deletes``."""
    return table.join(deletes.select(*keys), list(keys), "left_anti").selectExpr(
        *table.columns
    )


def upsert_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``rows``, which must be unique by key, into the table.

    Only the keys of ``rows`` are joined, so a small change set does not shuffle the table,
    and filters on the result are still pushed down to the table scan.
    """
    return delete_rows(table, rows, keys).union(rows.selectExpr(*table.columns))


def upsert_batches(
    table: DataFrame, batches: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Upsert the batches in order, as with `upsert_rows`. They are combined first so the table is joined only once."""
    if len(batches) == 1:
        return upsert_rows(table, batches[0], keys)
    indexed_batches = (
        batch.selectExpr(*table.columns, f"{index} AS _turn")
        for index, batch in enumerate(batches)
    )
    changes = reduce(DataFrame.union, indexed_batches)
    return delete_rows(table, changes, keys).union(
        latest_per_key(changes, keys, ["_turn"]).drop("_turn")
    )


def net_changes(batches: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's row from the latest batch containing it. Columns missing from that batch are null."""
    if len(batches) == 1:
        return batches[0]
    indexed_batches = (
        batch.withColumn("_turn", lit(index)) for index, batch in enumerate(batches)
    )
    changes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_batches
    )
    return latest_per_key(changes, [key], ["_turn"]).drop("_turn")


def apply_row_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply upserts and deletes. A change flagged ``_removed`` is a tombstone and only needs the key."""
    upserts = changes.filter("NOT _removed")
    return (
        delete_rows(table, changes, [key])
        .unionByName(upserts, allowMissingColumns=True)
        .selectExpr(*table.columns)
    )


def update_rows(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], among: str
) -> DataFrame:
    """Upsert ``rows``, assuming every replaced row satisfies the ``among`` predicate. Other rows bypass the join."""
    return table.filter(f"({among}) IS NOT TRUE").union(
        upsert_rows(table.filter(among), rows, keys)
    )
