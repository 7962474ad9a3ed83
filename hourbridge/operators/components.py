"""Connected components by iterative graph contraction.

In each iteration, every node finds its minimum-hash neighbour and merges into the minimum-hash
node among that neighbour and its neighbours. Edges are then remapped to the merge targets. A star
contracts in one iteration, and any graph shrinks by a constant fraction in expectation, so even a
long chain needs a logarithmic number of iterations. Fully contracted components are excluded from
later iterations. This is a two-hop variant of Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourbridge.operators.joins import skew_join
from hourbridge.sources.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for the undirected edges ``a`` - ``b``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.
    """
    merge_mappings = []
    while True:
        edges = stage(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        merge_mappings.append(
            stage(_find_merge_targets(edges, seed=len(merge_mappings)))
        )
        contracted = edges
        for endpoint in ("a", "b"):
            targets = merge_mappings[-1].selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            contracted = skew_join(
                contracted, targets, endpoint, spread_by=["a", "b"], keys_from=edges
            )
        edges = contracted.selectExpr("new_a AS a", "new_b AS b")

    labels = (
        merge_mappings.pop()
        if merge_mappings
        else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(merge_mappings):
        final_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = skew_join(mapping, final_labels, "component", "left", spread_by="node")
        labels = joined.selectExpr(
            "node", "ifnull(merged_into, component) AS component"
        )
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS via")
    )
    min_hash_node_expr = (
        f"IF(xxhash64(node, {seed}) < xxhash64(via, {seed}), node, via)"
    )
    targets = min_neighbours.selectExpr(
        f"{min_hash_node_expr} AS component", "node AS via"
    )
    return skew_join(min_neighbours, targets, "via", spread_by="node").drop("via")
