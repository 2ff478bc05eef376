"""Connected components of a graph with integer node ids, by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

In each iteration every node merges into the neighbour with the lowest random rank, which shrinks any graph, including
long chains, by a constant factor. Iteration stops once the remaining edges fit in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from lodework.operators.lookups import salted_join
from lodework.workspace import stage_as_parquet

EDGE_SCHEMA = "a bigint, b bigint"
LINKS_PER_TASK = 500_000


class UnionFind:
    """Vectorised union-find over ``range(size)``. The root of each set is its smallest element."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self._parents
        while not np.array_equal(parent_ids := parents[nodes], nodes):
            parents[nodes] = parents[parent_ids]
            nodes = parents[nodes]
        return nodes

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            disjoint = a != b
            a, b = np.maximum(a[disjoint], b[disjoint]), np.minimum(
                a[disjoint], b[disjoint]
            )
            np.minimum.at(self._parents, a, b)

    def unite_marked(self, a: np.ndarray, b: np.ndarray, adjacency: np.ndarray) -> None:
        """Union ``a[i]`` with ``b[j]`` wherever ``adjacency[i, j]`` is true.

        Merging one pair per row and column first makes most of the remaining pairs redundant.
        """
        if adjacency.any():
            for sources, targets, mask in ((a, b, adjacency), (b, a, adjacency.T)):
                has_edge = mask.any(axis=1)
                self.unite(sources[has_edge], targets[mask.argmax(axis=1)[has_edge]])
            rows, columns = nonzero_indices(
                adjacency & (self.roots(a)[:, None] != self.roots(b))
            )
            self.unite(a[rows], b[columns])

    def all_roots(self) -> np.ndarray:
        return self.roots(np.arange(len(self._parents)))


def nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a matrix's true entries, several times faster than ``numpy.nonzero``."""
    return np.divmod(np.flatnonzero(matrix), matrix.shape[1])


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its component. Self-loops are ignored."""
    return _contract_graph(links, 0)


def assign_component_ids(members_df: DataFrame, id_col: str) -> DataFrame:
    """Add a ``component_id`` column holding the minimum ``id_col`` among the rows with the same ``root``."""
    members_df = stage_as_parquet(members_df)
    return salted_join(
        members_df,
        members_df.groupBy("root").agg(F.min(id_col).alias("component_id")),
        "root",
    )


def _contract_graph(links: DataFrame, depth: int) -> DataFrame:
    links = stage_as_parquet(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if links.count() <= LINKS_PER_TASK:
        return links.groupBy(lit("all")).applyInArrow(
            _local_components, "node bigint, root bigint"
        )

    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(depth), node_col).alias("rank"), col(node_col).alias("node")
        )

    endpoints_df = links.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("lower"),
    )
    leaders_df = stage_as_parquet(
        endpoints_df.groupBy("node").agg(F.min("lower").node.alias("leader"))
    )
    for endpoint in ("a", "b"):
        links = (
            salted_join(links, leaders_df.toDF(endpoint, "leader"), endpoint)
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    roots_df = _contract_graph(links, depth + 1).toDF("leader", "root")
    return stage_as_parquet(
        salted_join(leaders_df, roots_df, "leader", "left").selectExpr(
            "node", "coalesce(root, leader) AS root"
        )
    )


def _local_components(links: pa.Table) -> pa.Table:
    nodes, node_indices = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.unite(*np.split(node_indices, 2))
    return pa.table({"node": nodes, "root": nodes[union_find.all_roots()]})
