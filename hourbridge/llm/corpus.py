"""Spark helpers for the corpus operators: row keys, text batching, partitioning and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbridge.llm.arrays import slices_by_size
from hourbridge.llm.texts import TextBatch
from hourbridge.operators.sizing import estimate_source_bytes
from hourbridge.session import get_target_parallelism, limit_arrow_batch_size
from hourbridge.sources.storage import stage

BLOCK_BYTES = 2**20
MAX_TASKS = 50_000
GROUPS_PER_TASK = 8
# Below this many bytes per core, a table is too small to have an input split for every core.
SPLIT_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROW_KEY = ["row_rank", "row_hash"]
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow special characters."""
    return col("`" + name.replace("`", "``") + "`")


def encode_utf8(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(named(name).cast("binary"), lit(b""))


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the `ROW_KEY` columns, which identify and order rows even when IDs are null or duplicated.

    Rows sort by ID (nulls last), then by row hash. Only exact duplicate rows share a key.
    """
    row_id = col(id_column).cast("bigint")
    return [
        coalesce(row_id, lit(2**63 - 1)).alias("row_rank"),
        xxhash64(row_id, *content_columns).alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, the `row_key` columns and the text as binary, ready to pass to Python workers."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("bigint"),
        *row_key("doc_id", "text"),
        encode_utf8("text").alias("text"),
    )


def count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in shared storage and free its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes across all cores. Larger inputs keep their source partitioning."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if SPLIT_BYTES < estimate_source_bytes(df) < cores * SPLIT_BYTES
        else df
    )


def compute_group_count(spark: SparkSession, size: float, group_size: int) -> int:
    """Return the number of groups needed to hold at most ``group_size`` each, or more if cores would be idle."""
    return max(
        1,
        ceil(size / group_size),
        min(spark.sparkContext.defaultParallelism, ceil(16 * size / group_size)),
    )


def group_evenly(df: DataFrame, group_column: str, num_groups: int) -> GroupedData:
    """Group by a column of group IDs below ``num_groups``, distributing the groups evenly across partitions."""
    num_partitions = min(
        num_groups,
        MAX_TASKS,
        max(
            get_target_parallelism(df.sparkSession), ceil(num_groups / GROUPS_PER_TASK)
        ),
    )
    return (
        df.withColumn(group_column, col(group_column).cast("int"))
        .repartitionById(num_partitions, group_column)
        .groupBy(group_column)
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_arrow_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting them to the given schema."""
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        arrays.append(
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into blocks of at most ``block_bytes`` of ``text``; an oversized row gets its own block."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    columns_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    *,
    arguments: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block, returning the ``keep`` and computed ``columns_ddl`` columns for every input row.

    ``func`` receives the block's `TextBatch` and ``arguments`` columns. New columns replace kept ones of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    computed_schema = StructType.fromDDL(columns_ddl)
    passthrough_schema = df.select(
        *(named(name) for name in keep if name.lower() not in computed_schema.names)
    ).schema
    output_schema = StructType([*passthrough_schema, *computed_schema])
    arrow_schema = to_arrow_schema(output_schema)
    num_passthrough = len(passthrough_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            computed = func(
                TextBatch.of(block["text"]), *block.columns[num_passthrough:-1]
            )
            yield build_arrow_batch(
                [*block.columns[:num_passthrough], *computed], arrow_schema
            )

    input_columns = (
        named(name).alias(f"_{index}")
        for index, name in enumerate([*passthrough_schema.names, *arguments])
    )
    return df.select(*input_columns, encode_utf8("text").alias("text")).mapInArrow(
        process_batches, output_schema
    )


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Broadcast ``source``, which must be bounded in size; return a getter that caches ``build(source)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build
