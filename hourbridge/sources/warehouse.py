"""Keyed tables stored as partitioned, bucketed Spark tables, with partition-level copy-on-write updates.

Each partition holds a range of keys. Keys increase over time, so nightly changes affect few partitions.
Only those are rewritten, and the table references all other partitions at their existing locations::

    <name>.ranges/keys_from=<k>/    the partitions written for this snapshot of the table
    <name>.ranges.json              the `Layout`, and the location of each partition reused from an earlier snapshot

Partitions are swapped by location rather than overwritten in place, so an interrupted write never loses one,
readers are unaffected, and all earlier snapshots stay readable. Rows within a partition may be bucketed by key,
which lets a join on the key read them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from hourbridge.functions.ranges import range_start
from hourbridge.operators.keyed import apply_row_changes
from hourbridge.session import with_settings
from hourbridge.sources.storage import Folder, create_literal_df

PARTITION = "keys_from"
SAMPLES_PER_RANGE = 32
# A range is split on rewrite once it exceeds this multiple of its target row count.
RANGE_OVERFLOW_FACTOR = 1.5
# With adaptive query execution, the second setting takes precedence over the first when set.
SHUFFLE_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


class Layout(NamedTuple):
    """A table's number of ``buckets`` (None disables bucketing) and approximate row count per file."""

    buckets: int | None
    file_rows: int

    @property
    def range_rows(self) -> int:
        return self.file_rows * (self.buckets or 1)


@dataclass(frozen=True)
class RangedTable:
    """A snapshot of a table whose first column is a unique bigint key. ``partitions`` maps lower bounds to paths."""

    spark: SparkSession
    schema: str
    layout: Layout
    partitions: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def open(cls, folder: Folder, name: str, schema: str) -> RangedTable | None:
        """Load the table from the folder, or return None if it has no range-partitioned table of that name."""
        if not (manifest := folder.load_note(f"{name}.ranges")):
            return None
        table_dir = (folder / f"{name}.ranges").qualified
        written_partitions = {
            int(entry.removeprefix(f"{PARTITION}=")): (table_dir / entry).path
            for entry in table_dir.names()
        }
        return cls(
            folder.spark,
            schema,
            Layout(**manifest["layout"]),
            dict(manifest["kept"]) | written_partitions,
        )

    @property
    def key(self) -> str:
        return self.schema.split()[0]

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, read as plain Parquet files without bucket metadata."""
        if not self.partitions:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.partitions.values())

    @contextmanager
    def bucketed_rows(self) -> Iterator[DataFrame]:
        """Yield all rows with bucket metadata. This requires a temporary catalog entry, which is dropped on exit."""
        if not (self.layout.buckets and self.partitions):
            yield self.rows
            return
        with _temp_table_name(self.spark) as name:
            self.register(name, min(self.partitions.values()).rpartition("/")[0])
            yield self.spark.table(name).drop(PARTITION)

    def aligned(self, joined_df: DataFrame) -> DataFrame:
        """Plan a join against `bucketed_rows` with one shuffle partition per bucket.

        The shuffle that aggregates the other side by key then also co-partitions it with the buckets. With any
        other partition count, Spark would add a second shuffle of whichever side has fewer partitions.
        """
        num_buckets = self.layout.buckets
        config_keys = [
            name for name in SHUFFLE_PARTITION_SETTINGS if self.spark.conf.get(name)
        ]
        return (
            with_settings(joined_df, dict.fromkeys(config_keys, str(num_buckets)))
            if num_buckets
            else joined_df
        )

    def around(self, keys: DataFrame) -> RangedTable:
        """Prune the table to the partitions whose ranges contain the given keys."""
        return self._only(self._ranges_of(keys))

    def apart_from(self, other: RangedTable) -> RangedTable:
        """Exclude partitions shared with another snapshot. Files are immutable, so shared partitions are identical."""
        other_paths = set(other.partitions.values())
        return self._only(
            {
                start
                for start, path in self.partitions.items()
                if path not in other_paths
            }
        )

    def register(self, name: str, location: str) -> None:
        """Point the external catalog table ``name`` at this snapshot, creating it at ``location`` if needed.

        Only the catalog is updated, one partition at a time. If interrupted, call again to complete the update.
        """
        key = self.key
        num_buckets = self.layout.buckets
        sql = self.spark.sql
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name} ({self.schema}, {PARTITION} bigint) USING parquet
            PARTITIONED BY ({PARTITION}) {bucket_clause} LOCATION {_quote_sql_string(location)}"""
        )
        table_info = {
            row.col_name: row.data_type
            for row in sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if (table_info.get("Type"), table_info.get("Num Buckets", "None")) != (
            "EXTERNAL",
            str(num_buckets),
        ):
            raise ValueError(
                f"{name} is in the catalog already, but not as an external table of this layout"
            )

        catalog_starts = {
            int(row.partition.partition("=")[2])
            for row in sql(f"SHOW PARTITIONS {name}").collect()
        }
        specs = {
            start: f"PARTITION ({PARTITION} = '{start}')"
            for start in catalog_starts | self.partitions.keys()
        }
        locations = {
            start: f"LOCATION {_quote_sql_string(path)}"
            for start, path in self.partitions.items()
        }
        catalog_paths = {
            unquote(file).replace(":///", ":/").rpartition("/")[0]
            for file in self.spark.table(name).inputFiles()
        }
        if new_starts := locations.keys() - catalog_starts:
            sql(
                f"ALTER TABLE {name} ADD {' '.join(f'{specs[start]} {locations[start]}' for start in new_starts)}"
            )
        for start in (
            start
            for start in catalog_starts
            if self.partitions.get(start) not in catalog_paths
        ):
            sql(
                f"ALTER TABLE {name} "
                + (
                    f"{specs[start]} SET {locations[start]}"
                    if start in locations
                    else f"DROP {specs[start]}"
                )
            )

    def store_whole(self, df: DataFrame, folder: Folder, name: str) -> None:
        """Write ``df`` to the folder as the table ``name``, using this layout. If interrupted, call again."""
        if not (folder / f"{name}.ranges").exists():
            with folder.publishing(f"{name}.ranges") as temp_dir:
                self._write(df, self._cuts(df, ()), temp_dir, deal=True)
        self._note(folder, name, kept={})

    def store_changed(
        self, changes_df: DataFrame | None, folder: Folder, name: str
    ) -> None:
        """Like `store_whole`, but merge changes with `apply_row_changes` and rewrite only the affected partitions.

        ``changes_df`` is read multiple times.
        """
        affected_starts = set() if changes_df is None else self._ranges_of(changes_df)
        if affected_starts and not (folder / f"{name}.ranges").exists():
            affected_table = self._only(affected_starts)
            num_buckets = self.layout.buckets
            range_starts = affected_starts | self._cuts(
                affected_table.rows.select(self.key).union(changes_df.select(self.key)),
                affected_starts,
            )
            if num_buckets:
                # Force a sort-merge join: with a broadcast, Spark would scan existing rows by file instead of by bucket.
                changes_df = changes_df.repartition(num_buckets, self.key).hint("merge")
            with affected_table.bucketed_rows() as existing_df, folder.publishing(
                f"{name}.ranges"
            ) as temp_dir:
                self._write(
                    apply_row_changes(existing_df, changes_df, self.key),
                    range_starts,
                    temp_dir,
                    deal=not num_buckets,
                )
        self._note(
            folder,
            name,
            self._only(self.partitions.keys() - affected_starts).partitions,
        )

    def _only(self, range_starts: Collection[int]) -> RangedTable:
        return replace(
            self,
            partitions={
                start: path
                for start, path in self.partitions.items()
                if start in range_starts
            },
        )

    def _ranges_of(self, keys: DataFrame) -> set[int]:
        return {
            start
            for (start,) in keys.select(range_start(self.key, self.partitions))
            .distinct()
            .collect()
        }

    def _cuts(self, df: DataFrame, range_starts: Collection[int]) -> set[int]:
        """Return split points for oversized ranges, sampling about `SAMPLES_PER_RANGE` keys per target-size range."""
        sample_interval = max(1, self.layout.range_rows // SAMPLES_PER_RANGE)
        sample_df = df.select(self.key).filter(
            pmod(xxhash64(self.key), lit(sample_interval)) == 0
        )
        keys = np.unique(sample_df.toArrow()[self.key].to_numpy())
        target_samples = self.layout.range_rows // sample_interval
        samples_by_range = np.split(
            keys, np.searchsorted(keys, np.array(sorted(range_starts), np.int64))
        )
        return {
            int(bound)
            for samples in samples_by_range
            if len(samples) > RANGE_OVERFLOW_FACTOR * target_samples
            for bound in samples[target_samples::target_samples]
        }

    def _write(
        self, df: DataFrame, range_starts: Collection[int], target: Folder, deal: bool
    ) -> None:
        """Write sorted files by range and bucket. If ``deal`` is set, first repartition to colocate each file's rows."""
        num_buckets = self.layout.buckets
        output_df = df.withColumn(PARTITION, range_start(self.key, range_starts))
        if deal:
            output_df = output_df.repartition(
                PARTITION, pmod(F.hash(self.key), lit(num_buckets or 1))
            )
        if not num_buckets:
            output_df.sortWithinPartitions(PARTITION, self.key).write.partitionBy(
                PARTITION
            ).parquet(target.path)
            return
        with _temp_table_name(self.spark) as name:
            writer = (
                output_df.write.partitionBy(PARTITION)
                .bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(name, "parquet", path=target.qualified.path)

    def _note(self, folder: Folder, name: str, kept: Mapping[int, str]) -> None:
        folder.save_note(
            f"{name}.ranges",
            {"layout": self.layout._asdict(), "kept": sorted(kept.items())},
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name. On exit, drop its catalog entry but keep its data files."""
    name = f"hourbridge_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
