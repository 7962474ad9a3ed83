"""Training triples for embedding models: an anchor, a close row of its label, and a nearly as close row of another.

Every row is stored once with its norm and its angles to a few reference directions; the nearest direction is
its cell. Both searches run in tiles of a bounded block of anchors and a bounded slice of rows, so a label, a
cell or a group of copies may be of any size. Positives are sought only among an anchor's label. For negatives,
an anchor travels only to the cells whose `hourbridge.llm.angular_bounds` overlap one of its windows.

The results are exact. The bounds spare most pairs where vectors form clusters, and few where they are
spread evenly over many dimensions; the work is then the number of anchors times the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbridge.llm.angular_bounds import (
    VectorBounds,
    VectorBatch,
    find_top_k_in_windows,
    compute_norms_and_angles,
    fit_reference_directions,
)
from hourbridge.llm.arrays import build_list_array
from hourbridge.llm.corpus import (
    build_arrow_batch,
    ddl_to_arrow_schema,
    group_evenly,
    materialize,
)

TILE_ROW_BYTES = 32 * 2**20
TILE_ANCHOR_BYTES = 16 * 2**20
LABEL_BUCKETS = 256
# Vectors shorter than this have inner products within SCORE_LIMIT.
NORM_LIMIT = 2**31
SCORE_LIMIT = 2**62
SEARCH_RESULT_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent_band: tuple[int, int] = (50, 95),
    scale: float = 256,
    directions: int = 32,
    sample_rows: int = 4_096,
) -> DataFrame:
    """For each anchor's best ``positives``, the best ``negatives`` that score within ``percent_band`` of them.

    ``embeddings`` has vec_id, ``embedding`` and ``label``. Each component x becomes floor(``scale`` * x), and
    a row's score is its integer inner product with the anchor. Higher scores come first, then smaller ids.
    The band's upper end keeps out rows so close that they are probably mislabelled. Returns anchor_id,
    positive_id, rank, from 1, negative_id, positive_score and negative_score. An anchor or a positive without
    partners has no rows, and neither has an empty table.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Of rows that
    share an id, the least by label and vector stands for it. A shorter vector counts as padded with zeros,
    and one whose scaled norm reaches 2**31 is an error. Other columns are ignored. The reference
    ``directions`` are fitted on at most ``sample_rows`` rows; they change the speed and never the result.
    """
    if (
        min(positives, negatives, directions) < 1
        or not 0 <= percent_band[0] <= percent_band[1] < 200
    ):
        raise ValueError(
            "counts must be positive, and the band must ascend from 0 to below 200"
        )
    index, row_bytes = _build_index(
        embeddings, is_anchor, scale, directions, sample_rows
    )
    rows = index.drop("is_anchor")
    anchors = index.where("is_anchor").drop("is_anchor", "cell")

    of_label = pmod(xxhash64("label"), lit(LABEL_BUCKETS)).cast("int").alias("bucket")
    any_score = (
        array(lit(-SCORE_LIMIT)).alias("floors"),
        array(lit(SCORE_LIMIT)).alias("ceilings"),
    )
    by_label = rows.drop("cell").select("*", of_label)
    closest = materialize(
        _search_top_k(
            anchors.select("*", *any_score, of_label),
            by_label,
            row_bytes,
            positives,
            True,
        )
    )

    travelling = materialize(
        _replicate_to_cells(
            anchors.join(_compute_score_bands(closest, percent_band), "vec_id"),
            _collect_cell_bounds(rows),
        )
    )
    hard = _search_top_k(
        travelling,
        rows.withColumnRenamed("cell", "bucket"),
        row_bytes,
        negatives,
        False,
    )
    pairs = closest.selectExpr(
        "anchor_id",
        "rank - 1L AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return hard.join(pairs, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _build_index(
    embeddings: DataFrame,
    is_anchor: Column,
    scale: float,
    direction_count: int,
    sample_rows: int,
) -> tuple[DataFrame, int]:
    """vec_id, label, is_anchor, the integer vector, norm, angles and cell of each row, and a row's size in a task."""
    finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    usable = embeddings.where(finite & isnotnull("vec_id") & isnotnull("label")).select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1

    def quantised(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = np.floor(scale * _lists_to_matrix(column, np.float64, width))
        if (np.linalg.norm(vectors, axis=1) >= NORM_LIMIT).any():
            raise ValueError("inner products would not fit 64 bits; lower the scale")
        return vectors

    sample = (
        usable.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    directions = fit_reference_directions(
        quantised(sample["embedding"]), direction_count
    )
    once_each = usable.groupBy("vec_id").agg(
        F.min(struct("label", "embedding", "is_anchor")).alias("row")
    )
    once_each = once_each.select(
        "vec_id", "row.label", "row.is_anchor", "row.embedding"
    )
    added = StructType.fromDDL(
        "vector array<int>, norm double, angles array<float>, cell int"
    )
    columns = StructType([*once_each.drop("embedding").schema, *added])
    schema = to_arrow_schema(columns)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = quantised(batch["embedding"])
            norms, angles = compute_norms_and_angles(vectors, directions)
            described = [
                _matrix_to_lists(vectors.astype(np.int32)),
                norms,
                _matrix_to_lists(angles),
                angles.argmin(axis=1),
            ]
            yield build_arrow_batch([*batch.columns[:-1], *described], schema)

    return (
        materialize(once_each.mapInArrow(describe, columns)),
        4 * width + 8 * len(directions) + 64,
    )


def _compute_score_bands(
    closest: DataFrame, percent_band: tuple[int, int]
) -> DataFrame:
    """Per anchor's vec_id, the floors and ceilings of the whole scores in the band of each positive, best first."""
    scores = sort_array(collect_list(col("score").cast("decimal(19,0)")), asc=False)
    per_anchor = closest.groupBy(col("anchor_id").alias("vec_id")).agg(
        scores.alias("scores")
    )
    return per_anchor.selectExpr(
        "vec_id",
        f"transform(scores, score -> bigint(ceil(score * {percent_band[0]} / 100))) AS floors",
        f"transform(scores, score -> bigint(floor(score * {percent_band[1]} / 100))) AS ceilings",
    )


def _collect_cell_bounds(rows: DataFrame) -> dict[int, VectorBounds]:
    """The extent of each cell. Collected are one row for each cell and direction, and one for its norms."""
    measures = rows.selectExpr(
        "cell", "posexplode(concat(array(norm), angles)) AS (measure, value)"
    )
    ends = measures.groupBy("cell", "measure").agg(
        F.min("value").alias("least"), F.max("value").alias("greatest")
    )
    ends = ends.toArrow().sort_by([("cell", "ascending"), ("measure", "ascending")])
    cells = ends["cell"].to_numpy()
    values = np.array([ends["least"].to_numpy(), ends["greatest"].to_numpy()])
    of_cells = {int(cell): values[:, cells == cell] for cell in np.unique(cells)}
    return {
        cell: VectorBounds(both[:, 0], both[:, 1:]) for cell, both in of_cells.items()
    }


def _replicate_to_cells(
    anchors: DataFrame, extents: dict[int, VectorBounds]
) -> DataFrame:
    """A copy of each anchor, with the cell as ``bucket``, for every cell that may hold a score within its windows."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_vector_batch(batch, pc.unique(batch["label"]))
            windows = _get_window_bounds(batch)
            for cell, extent in extents.items():
                near = batch.filter(extent.overlaps(vectors, *windows).any(axis=1))
                yield near.append_column(
                    "bucket", pa.array(np.full(len(near), cell, np.int32))
                )

    return anchors.mapInArrow(
        route, anchors.withColumn("bucket", lit(0)).schema.toNullable()
    )


def _search_top_k(
    anchors: DataFrame, rows: DataFrame, row_bytes: int, count: int, same_label: bool
) -> DataFrame:
    """The best rows, with their ``rank``, in each window of each anchor among the rows of the anchor's buckets."""
    schema = ddl_to_arrow_schema(SEARCH_RESULT_SCHEMA)

    def search_tile(tile: pa.Table) -> pa.Table:
        own = tile.filter(tile["floors"].is_valid())
        others = tile.filter(tile["floors"].is_null())
        if not (len(own) and len(others)):
            return schema.empty_table()
        labels = pc.unique(tile["label"])
        found = find_top_k_in_windows(
            _to_vector_batch(own, labels),
            *_get_window_bounds(own),
            _to_vector_batch(others, labels),
            count,
            same_label,
        )
        return pa.table(build_arrow_batch(list(found), schema))

    tiles, tile_count = _assign_tiles(anchors, rows, row_bytes)
    found = group_evenly(tiles, "tile", tile_count).applyInArrow(
        search_tile, SEARCH_RESULT_SCHEMA
    )
    best_first = Window.partitionBy("anchor_id", "window").orderBy(
        desc("score"), "vec_id"
    )
    return found.withColumn("rank", row_number().over(best_first)).where(
        col("rank") <= count
    )


def _assign_tiles(
    anchors: DataFrame, rows: DataFrame, row_bytes: int
) -> tuple[DataFrame, int]:
    """Both sides in numbered tiles, in exactly one of which an anchor meets a row of its bucket; and how many."""
    sides = anchors.selectExpr("bucket", "true AS is_anchor").union(
        rows.selectExpr("bucket", "false")
    )
    sizes = {
        (bucket, side): size * row_bytes
        for bucket, side, size in sides.groupBy(*sides.columns).count().collect()
    }
    buckets = range(1 + max((bucket for bucket, _ in sizes), default=0))
    blocks = [
        ceil(sizes.get((bucket, True), 0) / TILE_ANCHOR_BYTES) for bucket in buckets
    ]
    slices = [
        ceil(sizes.get((bucket, False), 0) / TILE_ROW_BYTES) for bucket in buckets
    ]
    firsts = list(
        accumulate((across * down for across, down in zip(blocks, slices)), initial=0)
    )
    across, down, first = (
        lit(values)[col("bucket")] for values in (blocks, slices, firsts)
    )

    def dealt(
        side: DataFrame,
        own: Column,
        own_stride: Column | int,
        other: Column,
        stride: Column | int,
    ) -> DataFrame:
        start = first + pmod(F.hash("vec_id"), own) * own_stride
        tiles = transform(
            sequence(lit(0), other - 1), lambda step: start + step * stride
        )
        return (
            side.where(across * down > 0)
            .withColumn("tile", explode(tiles))
            .drop("bucket")
        )

    both = dealt(anchors, across, 1, down, across), dealt(rows, down, across, across, 1)
    return DataFrame.unionByName(*both, allowMissingColumns=True), max(firsts[-1], 1)


def _to_vector_batch(rows: pa.Table | pa.RecordBatch, labels: pa.Array) -> VectorBatch:
    return VectorBatch(
        rows["vec_id"].to_numpy(),
        pc.index_in(rows["label"], labels).to_numpy(),
        _lists_to_matrix(rows["vector"], np.int32),
        rows["norm"].to_numpy(),
        _lists_to_matrix(rows["angles"], np.float64),
    )


def _get_window_bounds(
    anchors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Floors and ceilings, filled up with empty windows where an anchor has fewer than another."""
    return _lists_to_matrix(anchors["floors"], np.int64, padding=1), _lists_to_matrix(
        anchors["ceilings"], np.int64
    )


def _lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type, width: int = 0, padding: int = 0
) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=width)), padding, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())
