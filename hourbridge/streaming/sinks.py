"""Exactly-once Parquet sinks, and `read_output` for downstream consumers.

Each batch is committed under its batch id with a single rename. Spark replays a batch with the same id
and the same rows, so batches that are already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourbridge.operators.keyed import delete_rows, latest_per_key
from hourbridge.operators.sizing import estimate_source_bytes
from hourbridge.sources.storage import Folder, FolderPublisher, create_literal_df


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a sink table, such as ``<out_dir>/daily_hours``. The stream need not be running."""
    folder = Folder(spark, path)
    layout = folder.load_note(UpsertTable.LAYOUT)
    return (
        UpsertTable.empty(folder, **layout).read()
        if layout
        else spark.read.parquet(folder.path).drop("batch")
    )


class AppendOnlyTable:
    """An append-only table, partitioned by ``batch=<n>`` and then by ``split_by``.

    To avoid the small files problem for jobs that reread the table in every batch, every ten small batches
    are also compacted into a hidden bundle, and every ten bundles are replaced by a larger one. `read` uses
    bundles in place of their batches; the original partitions are left intact for other readers.
    With ``sort_by`` each file holds one range of that column, which enables data skipping for filters on it.
    """

    PARTS_PER_BUNDLE = 10
    MAX_BUNDLE_BYTES = 256 * 2**20

    def __init__(
        self,
        folder: Folder,
        schema: str,
        split_by: Sequence[str] = (),
        sort_by: str | None = None,
    ) -> None:
        self._folder = folder
        self._sort_by = sort_by
        self._schema = StructType.fromDDL(schema)
        self._split_by = split_by
        self._bundles = folder / "_bundles"
        self._own_bundles = FolderPublisher(self._bundles)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it already exists, and return its stored rows."""
        name = f"batch={batch_id}"
        if not (self._folder / name).exists():
            with self._folder.publishing(name) as temp_folder:
                sorted_df = _sorted(df.select(*self._schema.names), self._sort_by)
                sorted_df.write.partitionBy(*self._split_by).parquet(temp_folder.path)
            self._bundle_before(batch_id + 1)
        return self._folder.spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{name}"
        )

    def read(self, before: float = inf) -> DataFrame:
        """Read all batches, or those with an id below ``before``. Consume the result before the next append."""
        return self._rows(*self._parts(-inf, before))

    def _bundle_before(self, end: int) -> None:
        span = self.PARTS_PER_BUNDLE
        while end > 0 and end % span == 0:
            bundles, batches = self._parts(end - span, end)
            df = self._rows(bundles, batches)
            if estimate_source_bytes(df) > self.MAX_BUNDLE_BYTES:
                return
            compacted_df = _sorted(df, self._sort_by).coalesce(1)
            self._own_bundles.publish(
                f"batch={end - span}-{end}", compacted_df, self._split_by
            )
            self._own_bundles.remove(bundles)
            span *= self.PARTS_PER_BUNDLE

    def _parts(self, start: float, end: float) -> tuple[list[str], list[str]]:
        """Return the fewest bundles and batch partitions that cover the batch ids in ``[start, end)``."""
        spans = {
            range(*map(int, name.removeprefix("batch=").split("-"))): name
            for name in self._bundles.names()
        }
        batch_ids = {int(name.removeprefix("batch=")) for name in self._folder.names()}
        bundles, bundled_ids = [], set()
        for span in sorted(spans, key=len, reverse=True):
            if (
                start <= span.start
                and span.stop <= end
                and span.start not in bundled_ids
            ):
                bundles.append(spans[span])
                bundled_ids.update(span)
        return bundles, [
            f"batch={batch_id}"
            for batch_id in sorted(batch_ids - bundled_ids)
            if start <= batch_id < end
        ]

    def _rows(self, bundles: list[str], batches: list[str]) -> DataFrame:
        spark, scans = self._folder.spark, []
        for folder, names in ((self._bundles, bundles), (self._folder, batches)):
            if names:
                reader = spark.read.schema(
                    f"{self._schema.toDDL()}, batch string"
                ).option("basePath", folder.path)
                scans.append(
                    reader.parquet(*(f"{folder.path}/{name}" for name in names)).select(
                        *self._schema.names
                    )
                )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_literal_df(spark, [], self._schema)
        )


class UpsertTable:
    """A merge-on-read table with one current row per key, seeded from ``initial``.

    A batch writes only its changed rows, as ``<n>-changes``. The first batch writes a full snapshot, as
    ``<n>-whole``, and so does a later one once the deltas are numerous and large enough to justify compaction.
    Folders that this job wrote before the previous snapshot are then removed; the previous snapshot is
    retained for in-flight readers. ``sort_by`` works as in `AppendOnlyTable`.
    """

    LAYOUT = "_layout"
    LEAST_PARTS_TO_REWRITE = 10
    LEAST_SHARE_TO_REWRITE = 0.25

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        initial: DataFrame,
        sort_by: str | None = None,
    ) -> None:
        self._folder = folder
        self._sort_by = sort_by
        self._keys = list(keys)
        self._initial = initial
        self._schema = initial.schema.toNullable()
        self._written = FolderPublisher(folder)

    @classmethod
    def empty(
        cls, folder: Folder, keys: Sequence[str], schema: StructType | str
    ) -> UpsertTable:
        return cls(folder, keys, create_literal_df(folder.spark, [], schema))

    @property
    def batches(self) -> int:
        """The last committed batch id plus one, or 0 if there is none."""
        return max(
            (int(name.partition("-")[0]) + 1 for name in self._folder.names()),
            default=0,
        )

    def upsert(self, df: DataFrame, batch_id: int, remove_if: str = "false") -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``remove_if`` delete their key."""
        if any(
            (self._folder / f"{batch_id:010}-{kind}").exists()
            for kind in ("whole", "changes")
        ):
            return
        parts = self._current_parts(batch_id)
        if not parts and not self._folder.load_note(self.LAYOUT):
            self._folder.save_note(
                self.LAYOUT, {"keys": self._keys, "schema": self._schema.toDDL()}
            )
        changes = df.selectExpr(
            *self._schema.names, f"{remove_if} AS _removed", f"{batch_id}L AS _batch"
        )
        if parts and not self._rewrite_repays(parts):
            self._written.publish(
                f"{batch_id:010}-changes", _sorted(changes, self._sort_by)
            )
            return
        snapshot = self._merge(self.read(batch_id), changes)
        self._written.publish(f"{batch_id:010}-whole", _sorted(snapshot, self._sort_by))
        if parts:
            self._written.remove(
                [name for name in self._folder.names() if name < parts[0]]
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state ``before`` the given batch id."""
        paths = [f"{self._folder.path}/{name}" for name in self._current_parts(before)]
        if not paths:
            return self._initial
        spark = self._folder.spark
        snapshot = spark.read.schema(self._schema).parquet(paths[0])
        if len(paths) == 1:
            return snapshot
        changes = spark.read.schema(
            f"{self._schema.toDDL()}, _removed boolean, _batch bigint"
        ).parquet(*paths[1:])
        return self._merge(snapshot, latest_per_key(changes, self._keys, ["_batch"]))

    def _merge(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        return delete_rows(target, changes, self._keys).union(
            changes.filter("NOT _removed").select(*target.columns)
        )

    def _rewrite_repays(self, parts: list[str]) -> bool:
        if len(parts) % self.LEAST_PARTS_TO_REWRITE:
            return False
        snapshot_size, *delta_sizes = ((self._folder / name).size() for name in parts)
        return sum(delta_sizes) >= self.LEAST_SHARE_TO_REWRITE * snapshot_size

    def _current_parts(self, before: int | None) -> list[str]:
        names = [
            name
            for name in self._folder.names()
            if before is None or int(name.partition("-")[0]) < before
        ]
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith("-whole")),
                default=0,
            ) :
        ]


def _sorted(df: DataFrame, column: str | None) -> DataFrame:
    return df.orderBy(column) if column else df
