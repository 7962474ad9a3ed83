"""Compute roots, depths and subtree totals for hierarchies of any depth that may contain cycles.

Uses pointer jumping: in each iteration, every node adds its running total to the ancestor it
points to and then adopts that ancestor's pointer, doubling the distance covered. A depth of ``d``
takes about ``log2(d)`` iterations with one row per node, whereas a transitive closure would take
``d`` iterations and up to ``d`` rows per node. Finished nodes are excluded from later iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import stage, stage_with_metrics


def rollup_hierarchy(nodes: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Return each ``node`` with its ``root``, its ``depth`` and the subtree sum of each non-null measure.

    A node is a root if its ``parent`` is null or does not exist. Root and depth are null if the parent
    chain leads into a cycle. A subtree is the node and all its descendants, each counted once.
    """
    initial_state = active = stage(_init_ancestor_pointers(nodes, measures))
    finished_dfs = []
    while True:
        state, counts = stage_with_metrics(
            _double_pointers(active, measures),
            climbing=expr("count_if(NOT rooted)"),
            learning=count_if("learned"),
        )
        if not (counts["climbing"] and counts["learning"]):
            break
        finished_dfs.append(state.filter("rooted AND NOT pointed_at"))
        active = state.filter("pointed_at OR NOT rooted")

    rooted = reduce(DataFrame.union, finished_dfs, state.filter("rooted")).selectExpr(
        "node", "top AS root", "depth", *measures
    )
    if not counts["climbing"]:
        return rooted
    return rooted.unionByName(
        _compute_cycle_totals(state.filter("NOT rooted"), initial_state, measures),
        allowMissingColumns=True,
    )


def _init_ancestor_pointers(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Initialize ``top``, the ancestor ``depth`` steps up, and ``lowest``, the minimum node ID visited so far."""
    with_parent = skew_join(
        nodes,
        nodes.selectExpr("node AS parent", "node AS above"),
        "parent",
        "left",
        spread_by="node",
    )
    return with_parent.selectExpr(
        "node",
        "ifnull(above, node) AS top",
        "IF(above IS NULL, 0L, 1L) AS depth",
        "above IS NULL AS rooted",
        "node AS lowest",
        "true AS pointed_at",
        *measures,
    )


def _double_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    unrooted = state.filter("NOT rooted")
    ancestors = state.selectExpr(
        "node AS top", "struct(top, depth, rooted, lowest) AS up"
    )
    with_ancestor = skew_join(unrooted, ancestors, "top", spread_by="node")
    descendant_totals = unrooted.groupBy(col("top").alias("node")).agg(
        count("*").alias("pointers"),
        *(expr(f"sum({name}) AS handed_{name}") for name in measures),
    )
    return (
        with_ancestor.unionByName(state.filter("rooted"), allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "ifnull(up.top, top) AS top",
            "depth + ifnull(up.depth, 0) AS depth",
            "ifnull(up.rooted, true) AS rooted",
            "least(lowest, up.lowest) AS lowest",
            "up.lowest AS loop",
            "pointers IS NOT NULL AS pointed_at",
            "up.rooted OR up.lowest < lowest OR (pointed_at AND pointers IS NULL) AS learned",
            *(f"{name} + ifnull(handed_{name}, 0) AS {name}" for name in measures),
        )
    )


def _compute_cycle_totals(
    state: DataFrame, initial_state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals for nodes that never reach a root.

    At convergence, every pointer targets a node on a cycle, ``loop`` is that cycle's minimum node ID,
    and ``pointed_at`` is true exactly for nodes on a cycle. Their running totals are overcounted,
    so they are replaced with the sum over the cycle and all its descendants.
    """
    if not measures:
        return state.select("node")
    node_measures = state.select("node", "loop").join(initial_state, "node")
    cycle_totals = node_measures.groupBy("loop").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    cycle_nodes = skew_join(
        state.filter("pointed_at").select("node", "loop"),
        cycle_totals,
        "loop",
        spread_by="node",
    )
    return (
        state.filter("NOT pointed_at")
        .select("node", *measures)
        .union(cycle_nodes.select("node", *measures))
    )
