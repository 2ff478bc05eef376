"""Entropy-based binary decision trees over sparse indicator features, trained level by level with grouped counts.

MLlib's tree merges sibling leaves with the same prediction and stores a dense feature array for every row. This
implementation keeps every split with positive information gain, and its cost scales with the number of active
indicators rather than the total number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_contains, coalesce, col, expr, get, lit

from lodework.functions.literals import nested_literal
from lodework.functions.statistics import total_entropy_bits
from lodework.workspace import checkpoint

MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Node:
    """A tree node. Node k routes rows with its ``indicator`` to 2k + 1 and the rest to 2k. Leaves have no indicator."""

    tree_no: int
    node_no: int
    rows: int
    positives: int
    indicator: str | None = None
    gain: float | None = None

    @property
    def depth(self) -> int:
        return self.node_no.bit_length() - 1

    @property
    def majority(self) -> int:
        return int(2 * self.positives > self.rows)


def fit_trees(examples: DataFrame, max_depth: int) -> list[Node]:
    """Fit one tree per ``tree_no``, sharing aggregations across trees, and return their nodes.

    ``examples`` is pre-aggregated: each row represents ``rows`` training rows with the same ``indicators``, of which
    ``positives`` have a positive label. Only the best split of each node is collected to the driver.
    """
    examples = checkpoint(examples.select("tree_no", "indicators", "rows", "positives"))
    totals = examples.groupBy("tree_no").sum("rows", "positives").collect()
    nodes = {
        (tree_no, 1): Node(tree_no, 1, rows, positives)
        for tree_no, rows, positives in totals
    }
    gain = _information_gain()
    for _ in range(max_depth):
        splits = _find_best_splits(examples, list(nodes.values()), gain)
        if not splits:
            break
        for tree_no, node_no, split in splits:
            parent = nodes[tree_no, node_no]
            for node in (
                replace(parent, indicator=split.indicator, gain=split.gain),
                Node(
                    tree_no,
                    2 * node_no,
                    parent.rows - split.rows,
                    parent.positives - split.positives,
                ),
                Node(tree_no, 2 * node_no + 1, split.rows, split.positives),
            ):
                nodes[tree_no, node.node_no] = node
    return [nodes[node_key] for node_key in sorted(nodes)]


def predict(df: DataFrame, nodes: Sequence[Node]) -> DataFrame:
    """Add a 0/1 ``prediction`` column based on ``tree_no`` and ``indicators``. A tree with no nodes predicts 0."""
    prediction = coalesce(_lookup_node_field(nodes, "majority", "int"), lit(0))
    return (
        _route_to_leaves(df, nodes).withColumn("prediction", prediction).drop("node_no")
    )


def _lookup_node_field(nodes: Sequence[Node], field: str, sql_type: str) -> Column:
    """Look up a node field in a nested array literal, indexed by the row's ``tree_no`` and ``node_no``."""
    num_trees, num_slots = (
        max((getattr(node, attr) for node in nodes), default=0) + 1
        for attr in ("tree_no", "node_no")
    )
    lookup_table = [[None] * num_slots for _ in range(num_trees)]
    for node in nodes:
        lookup_table[node.tree_no][node.node_no] = getattr(node, field)
    return get(
        get(nested_literal(lookup_table, f"array<array<{sql_type}>>"), "tree_no"),
        "node_no",
    )


def _route_to_leaves(df: DataFrame, nodes: Sequence[Node]) -> DataFrame:
    """Add the ``node_no`` of the leaf that each row reaches."""
    child_offset = array_contains(
        "indicators", _lookup_node_field(nodes, "indicator", "string")
    ).cast("int")
    next_node_no = coalesce(expr("2 * node_no") + child_offset, "node_no")
    df = df.withColumn("node_no", lit(1))
    for _ in range(max((node.depth for node in nodes), default=0)):
        df = df.withColumn("node_no", next_node_no)
    return df


def _information_gain() -> Column:
    """Return the information gain, in bits per row, of a split where one child has ``rows`` and ``positives``."""
    rows, positives, node_rows, node_positives = map(
        col, ("rows", "positives", "node_rows", "node_positives")
    )
    child_entropy = total_entropy_bits(rows, positives) + total_entropy_bits(
        node_rows - rows, node_positives - positives
    )
    return (total_entropy_bits(node_rows, node_positives) - child_entropy) / node_rows


def _find_best_splits(
    examples: DataFrame, nodes: Sequence[Node], gain: Column
) -> list[Row]:
    """Return the highest-gain split for each splittable leaf, breaking ties by indicator name."""
    return (
        _route_to_leaves(examples, nodes)
        .selectExpr("*", "explode(indicators) AS indicator")
        .groupBy("tree_no", "node_no", "indicator")
        .agg(expr("sum(rows) AS rows"), expr("sum(positives) AS positives"))
        .withColumns(
            {
                f"node_{field}": _lookup_node_field(nodes, field, "bigint")
                for field in ("rows", "positives")
            }
        )
        .withColumn("gain", gain)
        .groupBy("tree_no", "node_no")
        .agg(expr("min(struct(-gain, indicator, gain, rows, positives)) AS split"))
        .filter(f"split.gain > {MIN_GAIN}")
        .collect()
    )
