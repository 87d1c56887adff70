"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and a chain of n nodes converges in about log n steps rather than n.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import get_hot_key_threshold, find_hot_keys, salted_join
from wardhouse.sources.scratch import materialize


class _GraphProperties(NamedTuple):
    """Whether any node is both child and parent, has multiple parents, or has a degree above the hot key threshold."""

    has_chains: bool
    has_forks: bool
    has_hubs: bool


def _inspect_graph(edges: DataFrame) -> _GraphProperties:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = summarize(
        endpoints,
        ["node"],
        parents="count_if(is_child)",
        children="count_if(NOT is_child)",
    )
    predicates = (
        "parents > 0 AND children > 0",
        "parents > 1",
        f"parents + children > {get_hot_key_threshold(edges.sparkSession)}",
    )
    return _GraphProperties(
        *degrees.selectExpr(
            *(f"count_if({predicate}) > 0" for predicate in predicates)
        ).first()
    )


def _with_min_parent(edges: DataFrame, endpoint_col: str, has_hubs: bool) -> DataFrame:
    """Add the minimum parent of the node in `endpoint_col` to each edge."""
    min_parents = summarize(
        edges, ["node"], least_parent="min(parent)"
    ).withColumnRenamed("node", endpoint_col)
    return salted_join(
        edges,
        min_parents,
        [endpoint_col],
        "left",
        find_hot_keys(edges, [endpoint_col]) if has_hubs else None,
    )


def _large_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if any. No node's parent count increases."""
    return _with_min_parent(edges, "parent", has_hubs).selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    )


def _small_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Keep only each node's minimum parent and attach the node's other parents to that parent."""
    return _with_min_parent(edges, "node", has_hubs).selectExpr(
        "IF(parent = least_parent, node, parent) AS node", "least_parent AS parent"
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, component) rows, where component is the minimum node in the connected component.

    Isolated nodes and the minimum node of each component are omitted.
    """
    edges = input_edges.where(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    while True:
        edges = materialize(edges.distinct())
        properties = _inspect_graph(edges)
        if not properties.has_chains and not properties.has_forks:
            return edges.withColumnRenamed("parent", "component")
        if properties.has_chains:
            edges = _large_star(edges, properties.has_hubs)
        if properties.has_forks:
            edges = _small_star(
                materialize(edges) if properties.has_chains else edges,
                properties.has_hubs,
            )
