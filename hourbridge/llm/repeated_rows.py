"""Skew handling for rows with too many exact duplicates for a single task.

Duplicates share a row_hash, so neither hash nor range partitioning separates them. They are counted
using only that column. An operator then either processes one copy and replicates the result, or salts
the key of each copy. Tables without skewed rows pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from hourbridge.llm.corpus import materialize
from hourbridge.llm.ranges import ROW_OVERHEAD_BYTES
from hourbridge.operators.joins import skew_join
from hourbridge.session import get_target_parallelism

# A row is skewed if its duplicates, excluding the first copy, exceed this total size.
SKEW_THRESHOLD_BYTES = 2**20
COPIED_BYTES_PER_RUN = 64 * 2**20


@dataclass(frozen=True)
class SkewedDuplicates:
    """A table's skewed rows (``heavy``, or None if there are none) and its size after deduplicating them."""

    heavy: DataFrame | None
    folded_bytes: int

    @classmethod
    def of(cls, df: DataFrame, size: Column) -> SkewedDuplicates:
        """Detect skewed rows by counting duplicates per row_hash; ``size`` is the row size in bytes."""
        counts_df = df.groupBy("row_hash").agg(
            count("*").alias("copies"), F.max(size).cast("bigint").alias("size")
        )
        copies = col("copies")
        row_bytes = col("size") + ROW_OVERHEAD_BYTES
        is_skewed = (copies - 1) * row_bytes > SKEW_THRESHOLD_BYTES
        total, has_skew = counts_df.agg(
            F.sum(when(is_skewed, 1).otherwise(copies) * col("size")), F.max(is_skewed)
        ).first()
        per_run = ceil(COPIED_BYTES_PER_RUN / row_bytes).alias("per_run")
        return cls(
            (
                materialize(
                    counts_df.filter(is_skewed).select("row_hash", copies, per_run)
                )
                if has_skew
                else None
            ),
            total or 0,
        )

    def fold(self, df: DataFrame) -> DataFrame:
        """Deduplicate the skewed rows, leaving other rows unchanged."""
        if self.heavy is None:
            return df
        return self._replace_heavy(
            df, materialize(self._join(df, "left_semi").distinct())
        )

    def unfold(self, results_df: DataFrame) -> DataFrame:
        """Replicate the results of deduplicated rows to restore one result per original row."""
        if self.heavy is None:
            return results_df
        results_df = materialize(results_df)
        return self._replace_heavy(
            results_df, _explode_copies(self._join(results_df, "inner"))
        )

    def tell_apart(self, df: DataFrame) -> DataFrame:
        """Salt row_hash deterministically so that each copy of a skewed row has its own key."""
        if self.heavy is None:
            return df
        counts_df = (
            self._join(df, "inner")
            .groupBy(*df.columns, "per_run")
            .agg(count("*").alias("copies"))
        )
        copies_df = _explode_copies(materialize(counts_df))
        return self._replace_heavy(
            df, copies_df.withColumn("row_hash", xxhash64("row_hash", "copy"))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        # Duplicates are identical in every column, so salt the join with the input partition id.
        salted_df = df.withColumn("read_in", spark_partition_id())
        return skew_join(
            salted_df, self.heavy, "row_hash", how, spread_by="read_in"
        ).drop("read_in")

    def _replace_heavy(self, df: DataFrame, replacements_df: DataFrame) -> DataFrame:
        return (
            self._join(df, "left_anti")
            .select(*df.columns)
            .union(replacements_df.select(*df.columns))
        )


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``, first spreading size-bounded batches across tasks."""
    batches_df = counts_df.withColumn(
        "run", expr("explode(sequence(0, copies - 1, per_run))")
    )
    partitioned_df = batches_df.repartition(
        get_target_parallelism(counts_df.sparkSession), "row_hash", "run"
    )
    return partitioned_df.withColumn(
        "copy", expr("explode(sequence(run, least(run + per_run, copies) - 1))")
    )
