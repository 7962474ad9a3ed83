"""Column expressions that use only Spark built-in functions and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it only once, at this point in the query plan.

    Predicate pushdown copies an ordinary expression into every filter that references it and moves those
    filters towards the scan. Wrapping the struct in a generator prevents this.
    """
    return inline(array(struct))
