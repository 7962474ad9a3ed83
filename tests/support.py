"""Test helpers for comparing results with each other and with their SQL definitions."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hourbridge.definitions import get_definition_sql
from hourbridge.sources.storage import Folder
from hourbridge.sources.tables import OPTIONAL_SCHEMAS

# Disable automatic broadcast joins and partition coalescing to reproduce large-table query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def inject_write_failure(table_prefix: str):
    """Return a context manager that fails writes to tables whose names start with `table_prefix`."""
    original_write = Folder.write

    def failing_write(folder, name, *args, **kwargs):
        if name.startswith(table_prefix):
            raise OSError("made-up disk failure")
        return original_write(folder, name, *args, **kwargs)

    return patch.object(Folder, "write", failing_write)


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def nodes(plan: str, node_type: str) -> int:
    """Count the nodes of the given type in a formatted query plan."""
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def sql(data_dir, statement: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        paths = {path.stem: path for path in Path(data_dir).glob("*.parquet")}
        for name in (name for name in paths if name in statement):
            files = (
                paths[name] / "**" / "*.parquet"
                if paths[name].is_dir()
                else paths[name]
            )
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        for name in OPTIONAL_SCHEMAS.keys() - paths:
            connection.execute(f"CREATE TABLE {name} ({OPTIONAL_SCHEMAS[name]})")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name: str) -> pa.Table:
    return sql(data_dir, get_definition_sql(name))


def records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def index_by_key(rows, key: str, *columns: str) -> dict:
    """Map each unique key to one column's value, a tuple of several, or the whole row if no columns are given."""
    index = {}
    for row in records(rows):
        assert row[key] not in index
        values = tuple(row[column] for column in columns)
        index[row[key]] = values[0] if len(columns) == 1 else values or row
    return index


def to_multiset(rows) -> Counter:
    def normalize_value(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize_value(value)) for name, value in sorted(row.items()))
        for row in records(rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra + missing
    ), f"{len(extra)} extra, e.g. {extra[:2]}\n{len(missing)} lacking, e.g. {missing[:2]}"


def assert_matches_sql_definition(result_df: DataFrame, data_dir, name: str) -> int:
    """Assert that column names, types and rows match the SQL definition, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql_definition(data_dir, name)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
    return actual.num_rows
