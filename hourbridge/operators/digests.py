"""Find the key ranges where two large tables differ, without joining them.

Each side is aggregated per key range into a digest: a row count and a sum of row hashes. Sums are
order-independent, so each task pre-aggregates its rows and only the digests are shuffled. Ranges with
mismatched digests are split and aggregated again. The few remaining rows can then be compared with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnull, lit, xxhash64

from hourbridge.sources.storage import create_literal_df

# A level has at most 1.5 times this many ranges, which bounds the size of every collect and broadcast.
RANGES_PER_LEVEL = 2**17
LEAF_ROWS = 16
# Stop refining when at most 1 in N rows is in a splittable range: another scan of both tables would not pay off.
NEGLIGIBLE_ONE_IN = 200


@dataclass(frozen=True)
class KeyRanges:
    """A hierarchical set of ranges over a bigint key.

    Each level lists its selected ranges as ``(lower_bound, shift)``, where ``2**shift`` is the width
    of the range's subranges. The first level is either empty or has one range covering all keys.
    """

    key: str
    levels: Sequence[Sequence[tuple[int, int]]] = ()

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key is in one of the ranges, without a shuffle."""
        return self.placed(df).select(*df.columns)

    def placed(self, df: DataFrame) -> DataFrame:
        """Filter like `keep` and add ``_range``, the lower bound of each row's finest subrange."""
        if not (self.levels and all(self.levels)):
            return df.filter(lit(not self.levels)).withColumn("_range", lit(0))
        [(_, shift)], *finer_levels = self.levels
        df = df.withColumn("_range", expr(f"{self.key} >> {shift} << {shift}"))
        for level in finer_levels:
            level_ranges = broadcast(
                create_literal_df(df.sparkSession, level, "_range bigint, _shift int")
            )
            subrange_start = expr(f"{self.key} >> _shift << _shift")
            df = (
                df.join(level_ranges, "_range")
                .withColumn("_range", subrange_start)
                .drop("_shift")
            )
        return df


def find_differing_ranges(left: DataFrame, right: DataFrame, key: str) -> KeyRanges:
    """Return key ranges covering all differences between two tables with the same columns.

    Rows are compared as multisets. The key must be non-null but need not be unique. A difference
    is missed only on a 64-bit hash collision.
    """
    row_hash = xxhash64(*left.columns, *map(isnull, left.columns)).alias("_hash")
    signed_hashes = left.select(key, row_hash, lit(1).alias("_sign")).union(
        right.select(key, row_hash, lit(-1))
    )
    ranges, total_rows = KeyRanges(key), None
    while True:
        digests = (
            ranges.placed(signed_hashes)
            .groupBy("_range")
            .agg(
                count("*").alias("rows"),
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                # Sum the 32-bit halves separately, since summing full 64-bit hashes would overflow.
                expr(
                    "sum(_sign) | sum(_sign * (_hash >> 32)) | sum(_sign * (_hash << 32 >> 32)) AS difference"
                ),
            )
        )
        differing = digests.filter("difference != 0").collect()
        total_rows = total_rows or sum(digest.rows for digest in differing)
        weights = [
            digest.rows * (digest.rows > 4 * LEAF_ROWS and digest.low < digest.high)
            for digest in differing
        ]
        splittable_rows, next_level = sum(weights), []
        for digest, weight in zip(differing, weights):
            num_subranges = max(
                1,
                min(
                    weight // LEAF_ROWS,
                    RANGES_PER_LEVEL * weight // max(splittable_rows, 1),
                ),
            )
            next_level.append(
                (
                    digest["_range"],
                    min(63, ((digest.high - digest.low) // num_subranges).bit_length()),
                )
            )
        ranges = KeyRanges(key, [*ranges.levels, next_level])
        if (
            splittable_rows * NEGLIGIBLE_ONE_IN <= total_rows
            or len(differing) > RANGES_PER_LEVEL // 4
        ):
            return ranges
