"""Size-based broadcast and repartition decisions. Estimates use file sizes and do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UNKNOWN_BYTES = 2**63 - 1
SMALL_BYTES_PER_CORE = 64 * 2**20
TREE_PATTERNS = "org.apache.spark.sql.catalyst.trees.TreePattern"
ROW_EXPANDING_PATTERNS = ("GENERATE", "INNER_LIKE_JOIN", "OUTER_JOIN", "PYTHON_UDF")


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of ``df``, or at least `UNKNOWN_BYTES` if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def plan_contains_pattern(df: DataFrame, *patterns: str) -> bool:
    """Return whether any node or expression in the analyzed plan matches one of the Catalyst tree patterns."""
    plan = df._jdf.queryExecution().analyzed()
    pattern_enum = getattr(df.sparkSession._jvm, TREE_PATTERNS)
    return any(
        plan.containsPattern(pattern_enum.withName(pattern)) for pattern in patterns
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` fit the broadcast threshold and its plan has no row-expanding operators."""
    return estimate_source_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    ) and not plan_contains_pattern(df, *ROW_EXPANDING_PATTERNS)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input, which has few splits, to parallelize expensive per-row work.

    A large input keeps its existing partitioning to avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_source_bytes(df) < num_cores * SMALL_BYTES_PER_CORE
        else df
    )
