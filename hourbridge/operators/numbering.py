"""Assign consecutive, globally ordered row numbers without shuffling to a single partition.

Rows are range-partitioned and written as sorted Parquet files. A row's number is its index within
its file plus the row counts of all preceding files, regardless of the sort key distribution.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hourbridge.functions import ColumnOrName
from hourbridge.sources.storage import create_literal_df, stage

# Part numbers are padded to five digits, so file name order matches partition order only up to this limit.
MAX_SORTED_FILES = 100_000


def sort_globally(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort rows so that the written files, read in file name order, follow ``order``."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_SORTED_FILES
    ):
        return df.orderBy(*order)
    return df.repartitionByRange(MAX_SORTED_FILES, *order).sortWithinPartitions(*order)


def number_stored_rows(parquet_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a 1-based ``row_no`` to a Parquet scan in file name order. Return the result and its row count."""
    with_metadata = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(sorted(with_metadata.groupBy("_file").count().collect()))
    file_offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    file_offsets_df = create_literal_df(
        parquet_df.sparkSession, file_offsets, "_file string, _first bigint"
    )
    with_offsets = with_metadata.join(broadcast(file_offsets_df), "_file")
    return with_offsets.selectExpr(
        "_first + _index AS row_no", *parquet_df.columns
    ), sum(row_counts.values())


def number_rows(df: DataFrame, *order: ColumnOrName) -> tuple[DataFrame, int]:
    """Add a 1-based ``row_no`` following ``order``, which must have no ties. Return the result and its row count."""
    return number_stored_rows(stage(sort_globally(df, *order)))
