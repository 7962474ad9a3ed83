"""Deterministic range partitioning.

Spark's built-in range partitioner samples with a seed that changes between runs. This module samples
by row hash instead, so the same rows get the same shards on any cluster and after any retry.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from hourbridge.llm.arrays import slices_by_size
from hourbridge.llm.corpus import MAX_TASKS, ROW_KEY

SAMPLES_PER_SHARD = 16
# Small tables are still split into this many shards, provided each gets at least MIN_SHARD_BYTES.
TARGET_SHARDS = 32
MIN_SHARD_BYTES = 2 * 2**20
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ShardRanges:
    """Contiguous row key ranges, one per shard, each defined by its inclusive upper bound."""

    last_keys: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, size: Column, shard_bytes: int) -> ShardRanges:
        """Compute shards of up to about ``shard_bytes``, exceeding that size only to stay within `MAX_TASKS`."""
        sizes_df = df.select(*ROW_KEY, (size + ROW_OVERHEAD_BYTES).alias("size"))
        total_bytes, max_key = sizes_df.agg(
            F.sum("size"), F.max(struct(*ROW_KEY))
        ).first()
        if max_key is None:
            return cls(((0, 0),))
        target = max(
            min(shard_bytes, max(total_bytes // TARGET_SHARDS, MIN_SHARD_BYTES)),
            total_bytes // MAX_TASKS,
        )
        stride = max(target // SAMPLES_PER_SHARD, 1)
        sample_df = sizes_df.filter(pmod("row_hash", lit(stride)) < col("size"))
        sample = sorted(
            sample_df.groupBy(*ROW_KEY)
            .agg(F.sum(greatest("size", lit(stride))))
            .collect()
        )
        shards = list(slices_by_size(np.array([row[2] for row in sample]), target))
        return cls(
            (*(sample[shard.stop - 1][:2] for shard in shards[:-1]), tuple(max_key))
        )

    def __len__(self) -> int:
        return len(self.last_keys)

    def _bounds(self) -> Column:
        keys_json = json.dumps([dict(zip(ROW_KEY, key)) for key in self.last_keys])
        return from_json(
            lit(keys_json), "array<struct<row_rank: bigint, row_hash: bigint>>"
        )

    def shard(self) -> Column:
        """Find each row's shard index by binary search."""
        bounds, key = self._bounds(), struct(*ROW_KEY)

        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) < key, index + step).otherwise(
                index
            )

        steps = [2**power for power in reversed(range(len(self).bit_length()))]
        return aggregate(lit(steps), lit(0), advance)

    def ends_shard(self, shard: Column) -> Column:
        """Return whether the row is the last in the given shard."""
        return get(self._bounds(), shard) == struct(*ROW_KEY)

    def sort(self, df: DataFrame, *tiebreakers: Column) -> DataFrame:
        """Add a ``shard`` column, repartition to one shard per partition and sort each partition by row key."""
        partitioned_df = df.withColumn("shard", self.shard()).repartitionById(
            len(self), "shard"
        )
        return partitioned_df.sortWithinPartitions(*ROW_KEY, *tiebreakers)
