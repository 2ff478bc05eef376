from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth

from lodework.operators.clustering import assign_clusters, fit_centroids
from lodework.operators.encoding import prefixed_values
from lodework.operators.itemsets import (
    generate_association_rules,
    mine_frequent_itemsets,
    mine_itemsets_from_arrays,
)
from lodework.operators.trees import fit_trees, predict
from lodework.plans.baskets import run_basket_mining
from lodework.sources.readers import create_dataframe
from tests.support import to_sorted_rows

POINTS_SCHEMA = "x double, y double"


def test_rules_support_multi_item_antecedents_and_consequents(spark):
    baskets_df = create_dataframe(
        spark,
        [("a", "b", "c"), ("a", "b", "c"), ("d", None, None)],
        "x string, y string, z string",
    )
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets_df, ["x", "y", "z"], 0.5), 0.6, 1.5
    ).collect()
    assert len(rules) == 12
    assert sum(len(rule.consequent) == 2 for rule in rules) == 3
    assert {rule.lift for rule in rules} == {1.5}


def test_itemsets_match_fp_growth(spark):
    columns = ["a", "b", "c", "d"]
    baskets_df = spark.range(999).selectExpr(
        *(f"string(nullif(hash(id, '{c}') % 3, 2)) AS {c}" for c in columns)
    )
    expected_df = (
        FPGrowth(minSupport=0.01)
        .fit(baskets_df.select(prefixed_values(columns, "=").alias("items")))
        .freqItemsets
    )
    actual_df = mine_frequent_itemsets(baskets_df, columns, 0.01).select(
        "items", "baskets"
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        expected_df.selectExpr("array_sort(items)", "freq")
    )


def test_each_tree_recovers_its_ground_truth_rule(spark):
    rules = [
        lambda a, b: a == 1 and b == 2,
        lambda a, b: a == 0 or b == 3,
        lambda a, b: False,
    ]
    rows = [
        (tree_no, [f"a_{a}", f"b_{b}"], 10, 10 * rule(a, b))
        for tree_no, rule in enumerate(rules)
        for a in range(4)
        for b in range(5)
    ]
    examples_df = create_dataframe(
        spark,
        rows,
        "tree_no int, indicators array<string>, rows bigint, positives bigint",
    )
    nodes = fit_trees(examples_df, max_depth=5)
    assert (
        predict(examples_df, nodes).filter("prediction * rows != positives").isEmpty()
    )
    assert list(np.bincount([node.tree_no for node in nodes])) == [5, 5, 1]
    assert max(node.depth for node in fit_trees(examples_df, max_depth=1)) == 1


def test_kmeans_recovers_separate_blobs_in_ascending_order(spark):
    rng = np.random.default_rng(1)
    blobs = [
        rng.normal(centre, 0.3, (size, 2)).round(1)
        for centre, size in ((0, 600), (10, 80), (30, 20))
    ]
    points_df = create_dataframe(
        spark, [*np.concatenate(blobs).tolist(), (None, 99.0)], POINTS_SCHEMA
    )
    assert np.allclose(
        fit_centroids(points_df, ["x", "y"], 3, 50, seed=1),
        [blob.mean(axis=0) for blob in blobs],
    )


@pytest.mark.parametrize(
    "distinct", [[], [(1, 1)], [(0, 0), (1, 0)], [(0, 0), (0, 0.01), (90, 0)]]
)
def test_kmeans_with_at_most_k_distinct_points(spark, distinct):
    points_df = create_dataframe(spark, distinct[:1] * 500 + distinct, POINTS_SCHEMA)
    assert fit_centroids(points_df, ["x", "y"], 3, 50, seed=1) == distinct


def test_assign_clusters_breaks_ties_by_lowest_index_and_propagates_nulls(spark):
    points_df = create_dataframe(
        spark, [(1.0, 0.0), (2.0, 1.0), (None, 0.0)], POINTS_SCHEMA
    )
    assigned_df = assign_clusters(points_df, ["x", "y"], [(0, 0), (2, 0)]).select(
        "cluster_no", "squared_distance"
    )
    assert to_sorted_rows(assigned_df) == [(None, None), (0, 1.0), (1, 1.0)]


def test_kmeans_raises_on_empty_cluster(spark, monkeypatch):
    mock_kmeans = Mock()
    mock_kmeans.return_value.fit.return_value.summary.clusterSizes = [4, 0]
    monkeypatch.setattr("lodework.operators.clustering.KMeans", mock_kmeans)
    with pytest.raises(ArithmeticError, match="empty"):
        fit_centroids(
            spark.range(4).selectExpr("double(id) AS x"), ["x"], 2, 50, seed=1
        )


def test_itemsets_from_variable_length_arrays_match_fp_growth(spark):
    items = "filter(sequence(1, if(id = 0, 5000, 12)), item -> pmod(hash(id, item), 100) < 240 / (item + 2))"
    baskets_df = spark.range(500).selectExpr(f"{items} AS items")
    expected_df = (
        FPGrowth(minSupport=0.03)
        .fit(baskets_df)
        .freqItemsets.selectExpr("array_sort(items)", "freq")
    )
    actual = to_sorted_rows(
        mine_itemsets_from_arrays(baskets_df, "items", 0.03).select("items", "baskets")
    )
    assert (
        actual == to_sorted_rows(expected_df)
        and max(len(items) for items, _ in actual) >= 4
    )


def test_basket_mining_handles_edge_case_baskets_and_overwrites_outputs(
    spark, tmp_path
):
    baskets = [["a", "b", "a", None], ["b", "a"], ["a"], [], None]
    create_dataframe(
        spark, zip(baskets), "bought array<string>"
    ).createOrReplaceTempView("purchases")
    for min_confidence in (0.1, 1):
        result_df = run_basket_mining(
            spark, "table:purchases", "bought", str(tmp_path), 0.4, 2, min_confidence
        )
    assert [row[:5] for row in to_sorted_rows(result_df)] == [
        ("a", "", 1, 3, 0.6),
        ("a | b", "", 2, 2, 0.4),
        ("a | b", "a", 2, 2, 0.4),
        ("b", "", 1, 2, 0.4),
    ]
