import random

import numpy as np
import pytest

from lodework.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    assign_component_ids,
)
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import compute_reference_components


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("lodework.llm.components.LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(-200, 0)]
    star_edges = [(5000, node) for node in range(1000, 1600)]
    random_edges = [tuple(rng.sample(range(6000, 6100), 2)) for _ in range(50)]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges]
    roots_df = connected_components(
        create_dataframe(spark, [*edges, (9, 9), (None, 1)], EDGE_SCHEMA)
    )
    actual = dict(
        assign_component_ids(roots_df, "node").select("node", "component_id").collect()
    )
    assert actual == compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("density", [0, 0.01, 0.03, 0.5])
def test_union_by_adjacency_matrix_matches_pairwise_unions(density):
    left_nodes = np.arange(60)
    right_nodes = np.arange(40, 110)
    union_find = UnionFind(110)
    adjacency = (
        np.random.default_rng(1).random((len(left_nodes), len(right_nodes))) < density
    )
    union_find.unite_marked(left_nodes, right_nodes, adjacency)
    edges = [
        (left_nodes[row], right_nodes[column]) for row, column in np.argwhere(adjacency)
    ]
    assert dict(enumerate(union_find.all_roots())) == compute_reference_components(
        range(110), edges
    )


def test_empty_input_returns_no_components(spark):
    assert (
        connected_components(create_dataframe(spark, [], EDGE_SCHEMA)).collect() == []
    )
