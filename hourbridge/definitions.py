"""Reference DuckDB SQL definitions of each job's result, used to verify the Spark code on small datasets.

Each definition is a ``.sql`` file next to the job's code that queries the input tables by name.
A ``${name}`` placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def defined_results() -> dict[str, Path]:
    """Return the path of each definition's SQL file, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_definition_sql(name: str) -> str:
    """Return the named definition as a self-contained SELECT statement."""
    return expand_definitions(defined_results()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_definition_sql(match[1])})", sql
    )
