"""Spark session setup for the CLI, per-query settings, and concurrent Spark actions."""

from __future__ import annotations

import gc
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results; the jobs run on any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # State for running totals never expires, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A sync generates a few hundred classes, which replays and streams reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # These pools start a thread per stage up to their limit, which defaults to 1,024 each.
    "spark.sql.shuffleExchange.maxThreadThreshold": "64",
    "spark.sql.resultQueryStage.maxThreadThreshold": "64",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("hourbridge").config(map=merged).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count for an expensive stage. The core count alone is unreliable while executors are starting."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    An executor holds several off-heap copies of each batch, and Spark's default allows 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return an equivalent DataFrame that is planned and executed with the given settings.

    The settings are applied to a copy of the session, so concurrent and later queries are unaffected.
    """
    spark = df.sparkSession
    if all(spark.conf.get(name) == value for name, value in settings.items()):
        return df
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        # Application-wide settings cannot be changed. Keys without the "spark." prefix are file system settings.
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    return bind_to_session(df, new_session)


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return an equivalent DataFrame bound to the given session of the same application."""
    if df.sparkSession is spark:
        return df
    view = f"hourbridge_{uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def release_finished_queries(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark frees the broadcasts and shuffle files of unreferenced queries.

    Spark's ContextCleaner only detects them after a garbage collection, which it requests every 30 minutes.
    Until then, a job that applies many runs in sequence would retain the resources of all of them.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
