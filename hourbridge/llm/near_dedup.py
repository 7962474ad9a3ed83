"""Near-duplicate document clustering with a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each tree node
picks a few MinHash functions and routes its documents to child nodes by their MinHash values. Similar sets
are likely to reach the same node, and independent trees make that almost certain. Small nodes are compared
exhaustively on the full sets. Large nodes are split again after removing the documents that match the pivot,
which further splitting would not separate. Documents near the match threshold (boundary candidates) are
compared with those on the other side until they join the pivot's component or all pairs have been checked.

Pages built from one template also collide on most branches without matching. Before splitting, they are
therefore blocked on the shingles that distinguish them from the pivot, of which matching sets must share one
(prefix filtering; Xiao et al., WWW 2008). Small blocks are compared directly; only oversized ones split further.

Each task emits only enough edges to connect its groups, so the row count is linear in group size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from hourbridge.llm.arrays import (
    alone,
    changes,
    build_list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
)
from hourbridge.llm.corpus import (
    build_arrow_batch,
    ddl_to_arrow_schema,
    select_keyed_texts,
    map_texts,
    repartition_if_small,
    materialize,
)
from hourbridge.llm.repeated_rows import SkewedDuplicates
from hourbridge.llm.texts import TextBatch, build_shingle_sets
from hourbridge.operators.components import connected_components
from hourbridge.operators.joins import skew_join

# Maximum shingles in a leaf node. Each document counts as at least MIN_WEIGHT, which also caps documents per leaf.
LEAF_WEIGHT = 2**19
MIN_WEIGHT = 256
SHINGLE_BYTES = 8
MATRIX_CELLS = 2**22
MEMBER_KEY = ["doc_id", "row_hash"]


@dataclass(frozen=True)
class ForestConfig:
    """Tree parameters for a similarity threshold given as a percentage."""

    percent: int
    shingle_words: int
    tokens_per_step: int
    branches: int
    trees: int

    @classmethod
    def reaching(cls, recall: float, percent: int, shingle_words: int) -> ForestConfig:
        """Size the forest to find a pair exactly at the threshold with probability ``recall``, at any tree depth."""
        if not (0 < percent <= 100 and 0 < recall < 1):
            raise ValueError(
                "percent must be from 1 to 100, and recall between 0 and 1"
            )
        tokens = max(1, round(-1 / log(min(percent, 95) / 100)))
        collision_prob = (percent / 100) ** tokens
        branches = ceil(1.5 / collision_prob)
        survival_prob = 1.0
        for _ in range(100):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** branches
        trees = ceil(
            log(1 - recall) / log(max(1 - collision_prob * survival_prob, 1e-9))
        )
        return cls(percent, shingle_words, tokens, branches, trees)

    def children(
        self, shingles: np.ndarray, sizes: np.ndarray, parents: np.ndarray, fanout: int
    ) -> pa.ListArray:
        """Return the ``fanout`` child nodes each set is routed to from its parent. Empty sets get none."""
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        parents = parents.view(np.uint64)
        tokens = mix64(shingles ^ np.repeat(parents, sizes)).astype(np.uint32)
        multipliers = (
            mix64(
                np.arange(1, fanout * self.tokens_per_step + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(tokens * multiplier, starts)
                for multiplier in multipliers
            ],
            np.uint64,
        )
        nodes = mix64(
            parents[sizes > 0] + np.arange(1, fanout + 1, dtype=np.uint64)[:, None]
        )
        for minhash in minhashes.reshape(self.tokens_per_step, fanout, len(starts)):
            nodes = mix64(nodes + minhash)
        return build_list_array((sizes > 0) * fanout, nodes.T.ravel().view(np.int64))


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, recall: float = 0.999
) -> DataFrame:
    """Group documents into connected components of matches: pairs with Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct word shingles, split on ASCII whitespace with A-Z
    lowercased; a text shorter than a shingle counts as one. There are no false positives, and each true match
    is found with probability at least ``recall``. Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest id in the group) and ``kept`` (true for the document with that id).

    Null or wordless texts match nothing. Neither do rows with a null id, which are kept with a null
    component_id. Rows that share an id are treated as one document with all their matches. Other columns
    are ignored. Texts are never truncated, and empty input gives empty output.
    """
    forest = ForestConfig.reaching(recall, percent, shingle_words)
    corpus = select_keyed_texts(docs)
    profiles = materialize(_build_profiles(repartition_if_small(corpus), forest))
    weight = greatest("n_shingles", lit(MIN_WEIGHT))
    skewed_duplicates = SkewedDuplicates.of(profiles, weight * SHINGLE_BYTES)

    sets = skewed_duplicates.fold(profiles).filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    )
    digest_cols = ["digest_low", "digest_high"]
    id_ranges = sets.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    sets = skew_join(
        sets,
        materialize(id_ranges.filter("first < last")),
        digest_cols,
        "left",
        spread_by="doc_id",
    )
    exact_edges = sets.filter("first IS NOT NULL").selectExpr(
        "doc_id AS a", "first AS b"
    )
    members = sets.filter("first IS NULL OR first = doc_id").select(
        *MEMBER_KEY, weight.alias("weight"), explode("roots").alias("node")
    )

    components = _find_connected_components(
        skewed_duplicates.fold(corpus), members, exact_edges, forest
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    groups = skew_join(components, min_ids, "component", spread_by="node").selectExpr(
        "node AS doc_id", "smallest"
    )
    sizes = profiles.select("doc_id", "n_shingles")
    rows_with_id = sizes.filter("doc_id IS NOT NULL").join(groups, "doc_id", "left")
    return rows_with_id.unionByName(
        sizes.filter("doc_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(smallest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, recall: float = 0.999
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all their columns and one row per non-null id."""
    groups = near_duplicate_groups(docs, percent, shingle_words, recall).filter(
        "doc_id IS NOT NULL"
    )
    id_status = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    id_status = materialize(id_status.filter("NOT kept OR rows > 1"))
    unique_rows = docs.join(id_status.select("doc_id"), "doc_id", "left_anti").to(
        docs.schema
    )
    if id_status.filter("kept").isEmpty():
        return unique_rows
    duplicate_id_rows = docs.join(
        id_status.filter("kept").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias("row")
    )
    return unique_rows.unionByName(deduplicated.select("row.*"))


def _build_profiles(corpus: DataFrame, forest: ForestConfig) -> DataFrame:
    def profile_batch(texts: TextBatch) -> list:
        shingles, sizes = build_shingle_sets(texts, forest.shingle_words)
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, sizes > 0] = np.add.reduceat(
            [shingles, mix64(shingles)],
            counts_to_offsets(sizes)[:-1][sizes > 0],
            axis=1,
        )
        return [
            sizes,
            *digests.view(np.int64),
            forest.children(shingles, sizes, np.zeros_like(sizes), forest.trees),
        ]

    columns = (
        "n_shingles bigint, digest_low bigint, digest_high bigint, roots array<bigint>"
    )
    return map_texts(corpus, profile_batch, columns, MEMBER_KEY)


def _find_connected_components(
    corpus: DataFrame, members: DataFrame, exact_edges: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each matched document, traversing all trees together level by level."""
    assigned = _assign_pivots_and_cells(members, forest.trees)
    texts = materialize(
        corpus.select(*MEMBER_KEY, "text").join(
            assigned.select(*MEMBER_KEY).distinct(), MEMBER_KEY, "left_semi"
        )
    )
    cells, levels, max_paths = [], [], forest.trees
    while True:
        cells.append(assigned.filter("cell IS NOT NULL").select(*MEMBER_KEY, "cell"))
        oversized = assigned.filter("cell IS NULL")
        if oversized.isEmpty():
            break
        levels.append(materialize(_compare_to_pivots(oversized, texts, forest)))
        blocks = _block_by_distinctive_shingles(levels[-1])
        cells.append(blocks.filter("cell IS NOT NULL").select(*MEMBER_KEY, "cell"))
        if (oversized_blocks := blocks.filter("cell IS NULL")).isEmpty():
            break
        to_split = levels[-1].join(
            oversized_blocks, [*MEMBER_KEY, "pivot"], "left_semi"
        )
        max_paths = max_paths * forest.branches
        assigned = _assign_pivots_and_cells(
            to_split.selectExpr(*MEMBER_KEY, "weight", "explode(children) AS node"),
            max_paths,
        )

    def build_components(edges: DataFrame, *cells: DataFrame) -> DataFrame:
        return materialize(
            connected_components(
                edges.union(
                    _links_within(reduce(DataFrame.union, cells), texts, forest)
                )
            )
        )

    if not levels:
        return build_components(exact_edges, *cells)
    comparisons = reduce(DataFrame.union, levels).drop(
        "children", "telling", "most_telling"
    )
    pivot_edges = comparisons.filter("linked").select("doc_id", "pivot_id")
    boundary = _find_boundary_candidates(comparisons, forest)
    components = build_components(
        exact_edges.union(pivot_edges),
        *cells,
        _assign_boundary_cells(boundary, exhaustive=False),
    )

    # If either side is a single block, all its pairs have already been compared.
    multi_block = boundary.filter("own_blocks > 1 AND other_blocks > 1").select(
        *comparisons.columns
    )
    if (
        multi_block.isEmpty()
        or (
            boundary := _find_boundary_candidates(
                _filter_unresolved(multi_block, components), forest
            )
        ).isEmpty()
    ):
        return components
    return build_components(
        components.selectExpr("node AS a", "component AS b"),
        _assign_boundary_cells(boundary, exhaustive=True),
    )


def _links_within(
    cells: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect the matching documents within each cell."""
    cells_per_document = cells.groupBy(*MEMBER_KEY).agg(
        collect_set("cell").alias("cells")
    )
    cell_texts = texts.join(cells_per_document, MEMBER_KEY).selectExpr(
        "explode(cells) AS cell", "doc_id", "text"
    )
    schema = ddl_to_arrow_schema("a bigint, b bigint")

    def find_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        labels = cluster_shingle_sets(
            *build_shingle_sets(TextBatch.of(cell["text"]), forest.shingle_words),
            forest.percent,
        )
        ids = cell["doc_id"].to_numpy()
        is_duplicate = labels != np.arange(len(cell))
        return pa.table(
            build_arrow_batch([ids[is_duplicate], ids[labels[is_duplicate]]], schema)
        )

    return cell_texts.groupBy("cell").applyInArrow(find_edges, "a bigint, b bigint")


def _assign_pivots_and_cells(members: DataFrame, max_paths: int) -> DataFrame:
    """Return members of non-singleton nodes with the node's ``pivot`` and, for small nodes, a comparison ``cell``.

    The same few documents tend to collide in most trees, so small nodes with the same pivot share a cell, and
    a text is shuffled once instead of once per tree. A pivot appears in at most ``max_paths`` nodes, which
    are spread over enough cells that each holds at most about two full leaves.
    """
    nodes = members.groupBy("node").agg(
        count("*").alias("size"),
        F.sum("weight").alias("total"),
        F.min("row_hash").alias("pivot"),
    )
    cell = f"xxhash64(pivot, {max_paths}, pmod(node, ceil(total * {max_paths / (2 * LEAF_WEIGHT):e})))"
    shared = nodes.filter("size > 1").selectExpr(
        "node", "pivot", f"IF(total <= {LEAF_WEIGHT}, {cell}, NULL) AS cell"
    )
    return materialize(
        skew_join(members, materialize(shared), "node", spread_by="doc_id")
    )


def _compare_to_pivots(
    members: DataFrame, texts: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Compute the Jaccard ``distance`` of each (member, pivot) pair and whether they match (``linked``).

    Unmatched members also get their ``children`` and prefix shingles (``telling``). The prefix orders the pivot's
    shingles last and is long enough that any matching set must share one of its shingles. A matching set of equal
    or greater size must share one of the first ``most_telling``.
    """

    def compare_batch(
        batch: TextBatch, pivot_texts: pa.Array, nodes: pa.ListArray
    ) -> list:
        pivots = pivot_texts.dictionary_encode()
        pivot_sets = _split_shingles(
            *build_shingle_sets(TextBatch.of(pivots.dictionary), forest.shingle_words)
        )
        sets = _split_shingles(*build_shingle_sets(batch, forest.shingle_words))
        pairs = list(
            zip(sets, (pivot_sets[index] for index in pivots.indices.to_numpy()))
        )
        intersection = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )
        union = (
            np.array([len(left) + len(right) for left, right in pairs]) - intersection
        )
        is_match = 100 * intersection >= forest.percent * union
        children = [[]] * len(batch)
        prefixes = [[]] * len(batch)
        set_sizes = np.array(list(map(len, sets)))
        for row in np.flatnonzero(~is_match):
            order = np.argsort(np.isin(*pairs[row], assume_unique=True), kind="stable")
            prefixes[row] = sets[row][
                order[: set_sizes[row] * (100 - forest.percent) // 100 + 1]
            ].view(np.int64)
            parents = nodes[row].values.to_numpy()
            tiled_shingles = np.tile(sets[row], len(parents))
            sizes = np.full(len(parents), len(sets[row]))
            children[row] = forest.children(
                tiled_shingles, sizes, parents, forest.branches
            ).values.to_numpy()
        index_prefix_lengths = (
            set_sizes * (100 - forest.percent) // (100 + forest.percent) + 1
        )
        return [
            1 - intersection / union,
            is_match,
            children,
            prefixes,
            index_prefix_lengths,
        ]

    pivots = texts.selectExpr(
        "row_hash AS pivot", "doc_id AS pivot_id", "text AS pivot_text"
    )
    pivots = materialize(
        pivots.join(members.select("pivot").distinct(), "pivot", "left_semi").distinct()
    )
    pairs = members.groupBy(*MEMBER_KEY, "weight", "pivot").agg(
        collect_set("node").alias("nodes")
    )
    joined = skew_join(
        pairs.join(texts, MEMBER_KEY),
        pivots,
        "pivot",
        spread_by="doc_id",
        keys_from=members,
    )
    columns = "distance double, linked boolean, children array<bigint>, telling array<bigint>, most_telling bigint"
    return map_texts(
        joined,
        compare_batch,
        columns,
        [*MEMBER_KEY, "weight", "pivot", "pivot_id"],
        arguments=["pivot_text", "nodes"],
    )


def _block_by_distinctive_shingles(comparisons: DataFrame) -> DataFrame:
    """Return each candidate ``cell`` per member and pivot, or null where a shingle's block is oversized.

    Members that cannot match any document remaining under that pivot are omitted. As in
    `_assign_pivots_and_cells`, small blocks with the same first member share cells.
    """
    postings = comparisons.selectExpr(
        "*", "size(telling) AS paths", "posexplode(telling) AS (place, shingle)"
    ).selectExpr(
        *MEMBER_KEY,
        "pivot",
        "weight",
        "paths",
        "xxhash64(pivot, shingle) AS block",
        "place < most_telling AS decisive",
    )
    agg_exprs = (
        "count(*) AS size",
        "sum(weight) AS total",
        "min(row_hash) AS first",
        "max(paths) AS paths",
    )
    blocks = postings.groupBy("block").agg(
        bool_or("decisive").alias("decisive"), *map(expr, agg_exprs)
    )
    cell = f"xxhash64(first, pmod(block, ceil(total * paths / {LEAF_WEIGHT})))"
    shared = blocks.filter("size > 1 AND decisive").selectExpr(
        "block", f"IF(total <= {LEAF_WEIGHT}, {cell}, NULL) cell"
    )
    assigned = skew_join(
        postings.select(*MEMBER_KEY, "pivot", "block"),
        materialize(shared),
        "block",
        spread_by="doc_id",
    )
    return materialize(assigned.drop("block").distinct())


def _split_shingles(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(shingles, np.cumsum(sizes)[:-1])


def _find_boundary_candidates(
    comparisons: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return the members that could match a document on the other side of their pivot's match threshold.

    By the triangle inequality, two documents can only match if their Jaccard distances to the pivot differ by
    at most the maximum match distance. Members too far from every document on the other side are pruned.
    A member's side is split into ``own_blocks`` leaf-sized blocks, and the other side into ``other_blocks``.
    """
    max_distance = 1 - forest.percent / 100 + 1e-9
    bounds = comparisons.groupBy("pivot").agg(
        expr(f"max(distance) FILTER (WHERE linked) + {max_distance} AS farthest"),
        expr(f"min(distance) FILTER (WHERE NOT linked) - {max_distance} AS nearest"),
    )
    boundary = skew_join(comparisons, bounds, "pivot", spread_by="doc_id").filter(
        "distance BETWEEN nearest AND farthest"
    )
    block_counts = boundary.groupBy("pivot").agg(
        expr(f"ceil(sum(weight) FILTER (WHERE linked) / {LEAF_WEIGHT}) AS leaving"),
        expr(f"ceil(sum(weight) FILTER (WHERE NOT linked) / {LEAF_WEIGHT}) AS staying"),
    )
    candidates = skew_join(
        boundary, block_counts, "pivot", spread_by="doc_id", keys_from=comparisons
    ).selectExpr(
        *comparisons.columns,
        "IF(linked, leaving, staying) AS own_blocks",
        "IF(linked, staying, leaving) AS other_blocks",
    )
    return materialize(candidates)


def _assign_boundary_cells(boundary: DataFrame, *, exhaustive: bool) -> DataFrame:
    """Assign cells pairing one block from each side: all pairs if ``exhaustive``, else enough to cover every block."""
    all_blocks = "sequence(0, other_blocks - 1)"
    round_robin = "transform(sequence(own, greatest(own_blocks, other_blocks) - 1, own_blocks), at -> at % other_blocks)"
    bucketed = boundary.withColumn("own", pmod("row_hash", "own_blocks"))
    paired = bucketed.withColumn(
        "other", explode(expr(all_blocks if exhaustive else round_robin))
    )
    return paired.selectExpr(
        *MEMBER_KEY,
        "xxhash64(pivot, IF(linked, own, other), IF(linked, other, own)) AS cell",
    )


def _filter_unresolved(boundary: DataFrame, components: DataFrame) -> DataFrame:
    """Drop candidates that do not match their pivot but are already in its component, as more edges add nothing."""
    with_component = skew_join(
        boundary,
        components.selectExpr("node AS doc_id", "component"),
        "doc_id",
        "left",
        spread_by="pivot",
    )
    pivot_components = components.selectExpr(
        "node AS pivot_id", "component AS of_pivot"
    )
    joined = skew_join(
        with_component,
        pivot_components,
        "pivot_id",
        "left",
        spread_by="doc_id",
        keys_from=boundary,
    )
    return materialize(
        joined.filter("linked OR (component = of_pivot) IS NOT TRUE").select(
            *boundary.columns
        )
    )


def cluster_shingle_sets(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Compare all pairs of sets and label each set with the lowest index in its connected component."""
    order = np.argsort(shingles)
    is_group_start = changes(shingles[order])
    is_shared = ~alone(is_group_start)
    set_ids = parent_indices(sizes)[order[is_shared]]
    tokens = np.cumsum(is_group_start[is_shared])
    is_candidate = 100 * np.bincount(set_ids, minlength=len(sizes)) >= percent * sizes
    labels = np.arange(len(sizes))
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) < 2:
        return labels

    mask = is_candidate[set_ids]
    intersections = _intersection_sizes(
        (np.cumsum(is_candidate) - 1)[set_ids[mask]], tokens[mask], len(candidates)
    )
    sizes = sizes[candidates]
    unvisited = np.ones(len(candidates), bool)
    for root in range(len(candidates)):
        frontier, unvisited[root] = [root] if unvisited[root] else [], False
        while frontier:
            row = frontier.pop()
            overlap = intersections[row].astype(np.int64)
            neighbors = np.flatnonzero(
                unvisited & (100 * overlap >= percent * (sizes[row] + sizes - overlap))
            )
            labels[candidates[neighbors]], unvisited[neighbors] = (
                candidates[root],
                False,
            )
            frontier.extend(neighbors)
    return labels


def _intersection_sizes(
    set_ids: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Multiply the sets' incidence matrix by its transpose. Tokens in the same sets share one weighted column."""
    starts = np.flatnonzero(changes(tokens))
    posting_counts = np.diff(starts, append=len(tokens))
    posting_hashes = np.add.reduceat(mix64(set_ids.view(np.uint64) + 1), starts)
    _, columns, weights = np.unique(
        posting_hashes, return_inverse=True, return_counts=True
    )
    columns = np.repeat(columns, posting_counts)
    exact_dtype = np.float32 if len(starts) < 2**24 else np.float64
    intersections = np.zeros((num_sets, num_sets), exact_dtype)
    width = max(1, MATRIX_CELLS // num_sets)
    for col in range(0, len(weights), width):
        in_chunk = (col <= columns) & (columns < col + width)
        chunk_weights = weights[col : col + width].astype(exact_dtype)
        incidence = np.zeros((num_sets, len(chunk_weights)), exact_dtype)
        incidence[set_ids[in_chunk], columns[in_chunk] - col] = 1
        for row in range(0, num_sets, width):
            intersections[row : row + width] += (
                incidence[row : row + width] * chunk_weights
            ) @ incidence.T
    return intersections
