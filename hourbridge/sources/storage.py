"""Output folders and intermediate tables on any Hadoop-compatible file system.

Existing data is never overwritten. Output is written to a hidden temporary path and renamed on completion,
so any published path is complete and a failed write does not affect readers.
"""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HADOOP_PATH = "org.apache.hadoop.fs.Path"

_staged_in_scope: ContextVar[list[Folder]] = ContextVar("staged_in_scope")


class Folder:
    """A folder of Parquet tables, stored as ``<name>.parquet``, and small JSON metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _location(self) -> Any:
        return getattr(self.spark._jvm, HADOOP_PATH)(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every executor."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def qualified(self) -> Folder:
        """This folder with a fully qualified path, independent of the working directory and default file system."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden and temporary entries."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a temporary location that is renamed to ``name`` if the block exits without an error."""
        target = self / name
        temp = self / f"_draft-{uuid4().hex}"
        if target.exists():
            raise FileExistsError(f"{target.path} exists and is never overwritten")
        yield temp
        if target.exists() or not self._files.rename(temp._location, target._location):
            raise OSError(f"could not publish {target.path}")

    def has_table(self, name: str) -> bool:
        return (self / f"{name}.parquet").exists()

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a new table and return a DataFrame that reads from it."""
        with self.publishing(f"{name}.parquet") as temp:
            rows.write.partitionBy(*partition_by).parquet(temp.path)
        return self.read(name, rows.schema).selectExpr(*rows.columns)

    def load_note(self, name: str) -> Any:
        """Load a JSON metadata file, or return None if it does not exist."""
        metadata_file = self / f"{name}.json"
        if not metadata_file.exists():
            return None
        stream = self._files.open(metadata_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def save_note(self, name: str, value: Any) -> Any:
        with self.publishing(f"{name}.json") as temp:
            stream = self._files.create(temp._location, False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()
        return value


class FolderPublisher:
    """Publishes tables to a folder and tracks them, so that it can only delete tables it wrote."""

    def __init__(self, parent: Folder) -> None:
        self._parent = parent
        self._names: list[str] = []

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        with self._parent.publishing(name) as temp:
            rows.write.partitionBy(*partition_by).parquet(temp.path)
        self._names.append(name)

    def remove(self, superseded: Sequence[str]) -> None:
        """Delete the given tables, skipping any that this instance did not publish."""
        for name in [published for published in self._names if published in superseded]:
            self._parent._files.delete((self._parent / name)._location, True)
            self._names.remove(name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hourbridge-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the job's output folder: ``path`` if given, otherwise a new subfolder of the shared folder."""
    return Folder(spark, path or f"{get_shared_folder(spark)}/output-{uuid4().hex}")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet in the shared folder and return a DataFrame that reads them.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes for later
    joins. The staged table is deleted when its `staging_scope` exits, or otherwise when the application ends.
    """
    spark = rows.sparkSession
    table = Folder(spark, f"{get_shared_folder(spark)}/staged-{uuid4().hex}")
    rows.write.option("maxRecordsPerFile", 0).parquet(table.path)
    table._files.deleteOnExit(table._location)
    _staged_in_scope.get([]).append(table)
    return spark.read.schema(rows.schema).parquet(table.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the tables that `stage` created in the block, so they do not accumulate in long-running jobs."""
    staged_tables: list[Folder] = []
    token = _staged_in_scope.set(staged_tables)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for table in staged_tables:
            table._files.cancelDeleteOnExit(table._location)
            table._files.delete(table._location, True)


def stage_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """`stage` the rows and evaluate aggregates over the staged table.

    An Observation would save a job, but it blocks indefinitely if a busy cluster drops its listener event.
    """
    staged = stage(rows)
    return (
        staged,
        staged.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict(),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so that reading it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
