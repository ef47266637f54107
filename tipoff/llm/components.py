"""Connected components: in memory for a few thousand nodes in one task, or distributed."""

import numpy as np
from pyspark.sql import DataFrame

from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.core.workspace import Workspace


class UnionFind:
    """Disjoint sets of zero-based node ids. `roots` maps each node to the minimum id in its set."""

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, node: int, neighbours: np.ndarray) -> None:
        """Merge the sets containing `node` and each of `neighbours`."""
        roots_to_merge = np.append(self.roots[neighbours], self.roots[node])
        if roots_to_merge.min() != roots_to_merge.max():
            merge_mask = np.zeros(len(self.roots), bool)
            merge_mask[roots_to_merge] = True
            self.roots[merge_mask[self.roots]] = roots_to_merge.min()


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = aggregate(edges, ["node"], "min(parent) AS smallest")
    return allow_skew_join(min_parents.withColumnRenamed("node", join_key))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_parents(edges, "node"), "node")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    degrees = aggregate(
        endpoints, ["id"], "max(is_child) AS has_parent", "count(1) AS n_edges"
    )
    return degrees.where("has_parent = 1 AND n_edges > 1").count() == 0


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute connected components from an edge list with two id columns.

    Returns each `node` with its `component_id`, the minimum id in its component. The minimum nodes
    themselves are omitted. The number of iterations is logarithmic in the longest path length
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Minima are computed by
    aggregation and skewed join partitions can be split, so nodes of any degree are supported.
    """
    non_loop_edges = edge_list.toDF("a", "b").where("a != b")
    edges = workspace.store(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)).distinct())
        workspace.discard(previous_edges)
    return edges.withColumnRenamed("parent", "component_id")
