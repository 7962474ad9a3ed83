"""Comparing a stored table with a fresh snapshot of some of its columns.

Both sides have one row per key. Values compare by type and text compares exactly, except that a
stored null equals an empty string: a snapshot cannot tell the two apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from hourbridge.functions.dates import utc_text


def compare_snapshot(
    stored: DataFrame, snapshot: DataFrame, key: str, defaults: Mapping[str, Any]
) -> DataFrame:
    """The stored table with the snapshot merged in, and a ``change`` label on each row.

    - insert: only in the snapshot; the columns that it lacks take their ``defaults``.
    - update: takes the snapshot's differing values and keeps its other columns.
    - unchanged: on both sides and equal.
    - absent: only stored, and left as it is.
    """
    differs = _differences(snapshot, key)
    change = f"""
        CASE WHEN old_{key} IS NULL THEN 'insert' WHEN new_{key} IS NULL THEN 'absent'
             WHEN {" OR ".join(differs.values()) or "false"} THEN 'update' ELSE 'unchanged' END AS change"""

    def merged(name: str) -> Column:
        if name == key:
            return coalesce(f"old_{key}", f"new_{key}")
        if name in differs:
            takes_new = (
                f"old_{key} IS NULL OR (new_{key} IS NOT NULL AND {differs[name]})"
            )
            return expr(f"IF({takes_new}, new_{name}, old_{name})")
        return when(isnull(f"old_{key}"), defaults[name]).otherwise(col(f"old_{name}"))

    columns = (merged(name).alias(name) for name in stored.columns)
    return _pair(stored, snapshot, key, "full").select(*columns, expr(change))


def changed_cells(stored: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """One row per key and differing column, with column_name, old_value and new_value as text."""
    cells = _cells(dict(snapshot.dtypes), _differences(snapshot, key))
    pairs = _pair(stored, snapshot, key, "inner")
    return pairs.select(col(f"old_{key}").alias(key), cells).filter(
        "column_name IS NOT NULL"
    )


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """As `changed_cells` for two states of one table, with row_key and the row's ``change``: insert, update or delete.

    Both are stored, so here a null differs from an empty text. A row that only one of them has lists
    all its values that are not null, the key among them.
    """
    cells = _cells(
        dict(after.dtypes),
        {name: f"old_{name} IS DISTINCT FROM new_{name}" for name in after.columns},
    )
    change = f"CASE WHEN old_{key} IS NULL THEN 'insert' WHEN new_{key} IS NULL THEN 'delete' ELSE 'update' END"
    row = coalesce(f"old_{key}", f"new_{key}").alias("row_key"), expr(change).alias(
        "change"
    )
    return (
        _pair(before, after, key, "full")
        .select(*row, cells)
        .filter("column_name IS NOT NULL")
    )


def _cells(types: Mapping[str, str], differs: Mapping[str, str]) -> Column:
    """A generator of column_name, old_value and new_value per compared column; nulls where it does not differ."""

    def text(side: str, name: str) -> Column:
        value = col(f"{side}_{name}")
        return (
            utc_text(value) if types[name] == "timestamp" else value.cast("string")
        ).alias(f"{side}_value")

    cells = (
        when(
            expr(condition),
            struct(
                lit(name).alias("column_name"), text("old", name), text("new", name)
            ),
        )
        for name, condition in differs.items()
    )
    return inline(array(*cells))


def _pair(stored: DataFrame, snapshot: DataFrame, key: str, how: str) -> DataFrame:
    old = stored.toDF(*(f"old_{name}" for name in stored.columns))
    new = snapshot.toDF(*(f"new_{name}" for name in snapshot.columns))
    return old.join(new, col(f"old_{key}") == col(f"new_{key}"), how)


def _differences(snapshot: DataFrame, key: str) -> dict[str, str]:
    """Per compared column, the condition that its old and new value differ."""
    return {
        name: (
            f"ifnull(old_{name}, '') != ifnull(new_{name}, '')"
            if data_type == "string"
            else f"(old_{name} IS DISTINCT FROM new_{name})"
        )
        for name, data_type in snapshot.dtypes
        if name != key
    }
