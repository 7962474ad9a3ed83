"""Shard files written directly by tasks and committed through staging files and a manifest.

Each file is written under a hidden name and renamed once complete. The final name ends in a content
digest, so retried or speculative tasks produce the same file and never overwrite different data.
The manifest table is published last and readers only open the files it lists, so the output of a
failed run is never visible. The folder can be on any file system accessible to both Spark and pyarrow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from hourbridge.llm.corpus import MAX_TASKS, build_arrow_batch, ddl_to_arrow_schema
from hourbridge.sources.storage import Folder

MANIFEST = "manifest"
FILE_COLUMNS = "file string, file_bytes bigint, sha256 string"


class StagingFile:
    """An uncommitted file that a task writes to the folder at ``uri``."""

    def __init__(self, uri: str) -> None:
        self._files, self._folder = FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/_draft-{uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._path, compression=None, buffer_size=2**20
        )
        self._digest, self.size = hashlib.sha256(), 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self, stem: str, suffix: str) -> tuple[str, int, str]:
        """Move the file to its final name and return its `FILE_COLUMNS` values."""
        self._stream.close()
        name = f"{stem}-{self._digest.hexdigest()[:16]}{suffix}"
        if (
            self._files.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._files.move(self._path, f"{self._folder}/{name}")
        else:
            self._files.delete_file(self._path)
        return name, self.size, self._digest.hexdigest()


def get_staging_uri(folder: Folder) -> str:
    """Return the URI that tasks write to, or raise if the folder is already committed (has a manifest)."""
    if folder.has_table(MANIFEST):
        raise FileExistsError(
            f"{folder.path} is already committed and is never overwritten"
        )
    return folder.uri


def read_manifest_files(
    folder: Folder,
    manifest: DataFrame,
    reader: Callable[[pa.NativeFile, dict], Iterator[list[Any]]],
    columns: str,
) -> DataFrame:
    """Read every file listed in the manifest into a DataFrame with the DDL schema ``columns``.

    ``reader`` receives each open file and its manifest entry, and yields a list of columns per batch.
    """
    uri = folder.uri
    schema = ddl_to_arrow_schema(columns)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                if stream.size() != entry["file_bytes"]:
                    raise OSError(
                        f"{entry['file']} does not have the size that its manifest states"
                    )
                yield from (
                    build_arrow_batch(arrays, schema)
                    for arrays in reader(stream, entry)
                )

    return manifest.repartition(min(max(manifest.count(), 1), MAX_TASKS)).mapInArrow(
        read_files, columns
    )
