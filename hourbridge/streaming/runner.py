"""Lifecycle management for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbridge.sources.storage import (
    Folder,
    resolve_output_folder,
    stage,
    staging_scope,
)
from hourbridge.sources.tables import SCHEMAS, Tables

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger settings for a streaming query.

    ``files_per_batch`` limits the files in a micro-batch; the rest are deferred to later batches. With an
    ``interval`` such as ``"1 minute"`` the job keeps watching for files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerOptions()


class StreamJob:
    """The input, output and checkpoint of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        pace: TriggerOptions,
    ) -> None:
        self.out = resolve_output_folder(spark, out_dir)
        self._spark = spark
        self._data = Folder(spark, data_dir)
        self._pace = pace

    @property
    def tables(self) -> Tables:
        """The current state of the static tables."""
        return Tables(self._spark, self._data.path)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream using its declared schema."""
        reader = self._spark.readStream.schema(SCHEMAS[table])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # By default Spark skips files that are a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file source requires a directory or a glob, so pass a single file as a glob.
        name = f"{table}.parquet"
        return reader.parquet(
            f"{self._data.path}/"
            + (f"{{{name}}}" if (self._data / name).is_file() else name)
        )

    @contextmanager
    def running(
        self, df: DataFrame, on_batch: BatchHandler, mode: str = "append"
    ) -> Iterator[StreamingQuery]:
        """Start a query that passes each micro-batch to ``on_batch``, and stop it when the context exits.

        An interrupted batch is replayed with the same batch id.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope():
                on_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", (self.out / "checkpoint").path
        ).start()
        try:
            yield query
        finally:
            query.stop()

    def run(self, df: DataFrame, on_batch: BatchHandler) -> None:
        """Process micro-batches in append mode until the query terminates."""
        with self.running(df, on_batch) as query:
            query.awaitTermination()

    def run_updates(self, aggregated_df: DataFrame, on_batch: BatchHandler) -> None:
        """Process a streaming aggregation in update mode until the query terminates.

        Evaluating a batch updates the aggregation state, so each batch is staged exactly once.
        """
        with self.running(
            aggregated_df, lambda df, batch_id: on_batch(stage(df), batch_id), "update"
        ) as query:
            query.awaitTermination()
