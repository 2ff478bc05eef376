from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from lodework.llm import embedding_dedup, queries, sql
from lodework.llm.embedding_dedup import group_similar_vectors
from lodework.llm.multi_index import fit_codebooks
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import compute_reference_components, add_conflicting_columns
from tests.support import to_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_groups_from_pairs(ids, pairs) -> list[tuple]:
    degrees = Counter(node for pair in pairs for node in pair)
    components = compute_reference_components(ids, pairs)
    return [
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id in sorted(ids)
    ]


def compute_actual_and_expected_groups(spark, matrix: np.ndarray, **options):
    groups_df, recall = group_similar_vectors(
        create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA), **options
    )
    pairs = np.argwhere(
        np.triu(normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95, 1)
    ).tolist()
    return (
        to_sorted_rows(groups_df),
        build_groups_from_pairs(range(len(matrix)), pairs),
        recall,
    )


def test_traverse_returns_cells_within_margin_ordered_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 9)))
    codebooks = fit_codebooks(unit_vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    for margin in (0, 0.3, 10):
        rows, cells = map(
            np.concatenate, zip(*codebooks.locate(unit_vectors).traverse(margin))
        )
        for row, row_distances in enumerate(distances):
            assert cells[rows == row].tolist() == [
                cell
                for cell in row_distances.argsort()
                if row_distances[cell] <= row_distances.min() + margin
            ]


def test_recall_near_threshold_meets_target_and_matches_measured_recall(
    spark, monkeypatch
):
    monkeypatch.setattr("lodework.llm.embedding_dedup.CELL_VECTORS", 16)
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1500, 32))
    matrix = np.concatenate(
        [originals, originals + 0.3 * rng.standard_normal(originals.shape)]
    )
    for target_recall, max_recall in ((0.7, 0.9), (0.99, 1)):
        actual, expected, measured_recall = compute_actual_and_expected_groups(
            spark, matrix, target_recall=target_recall
        )
        assert all(
            row[1] <= expected_row[1]
            for row, expected_row in zip(actual, expected, strict=True)
        )
        recall = sum(row[1] for row in actual) / sum(row[1] for row in expected)
        assert (
            target_recall - 0.01 <= recall <= max_recall
            and abs(measured_recall - recall) < 0.05
        )


@pytest.mark.parametrize(
    "min_panel_members", [3, 10_000], ids=["as a clique", "in tiles"]
)
def test_dense_cluster_edges_are_counted_once(spark, monkeypatch, min_panel_members):
    monkeypatch.setattr(
        "lodework.llm.embedding_dedup.MIN_PANEL_MEMBERS", min_panel_members
    )
    monkeypatch.setattr("lodework.llm.embedding_dedup.CELL_VECTORS", 64)
    monkeypatch.setattr("lodework.llm.embedding_dedup.TILE_VECTORS", 40)
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((400, 32))
    dense_cluster = random_vectors[0] + 0.05 * rng.standard_normal((300, 32))
    actual, expected, _ = compute_actual_and_expected_groups(
        spark,
        np.concatenate(
            [
                random_vectors,
                dense_cluster,
                [dense_cluster[0]] * 400,
                3 * random_vectors[:20],
            ]
        ),
    )
    assert actual == expected


def test_only_boundary_vectors_are_compared_with_dense_cluster_members(
    spark, monkeypatch
):
    monkeypatch.setattr(
        embedding_dedup, "cut_into_tiles", Mock(wraps=embedding_dedup.cut_into_tiles)
    )
    rng = np.random.default_rng(3)
    random_vectors = rng.standard_normal((1000, 32))
    noise_scales = np.concatenate([np.full(2000, 0.05), np.linspace(0.1, 0.5, 40)])
    matrix = np.concatenate(
        [
            random_vectors,
            random_vectors[0]
            + noise_scales[:, None] * rng.standard_normal((len(noise_scales), 32)),
        ]
    )
    actual, expected, _ = compute_actual_and_expected_groups(
        spark, matrix, target_recall=1
    )
    assert actual == expected
    cell_counts = (
        embedding_dedup.cut_into_tiles.call_args.args[0]
        .toPandas()
        .groupby("cell")[["seeker", "filed"]]
        .sum()
    )
    assert cell_counts.seeker[cell_counts.filed.idxmax()] <= 40


def test_mutual_excess_is_consistent_across_both_cells_of_a_pair():
    unit_vectors = normalize_rows(np.random.default_rng(4).standard_normal((300, 33)))
    codebooks = fit_codebooks(unit_vectors, 3)
    cell_distances = codebooks.locate(unit_vectors)
    nearest_cells = cell_distances.homes
    excess_by_direction = np.empty((2, len(unit_vectors), len(unit_vectors)))
    for cell in np.unique(nearest_cells):
        for excess_matrix, cell_excess in zip(
            excess_by_direction,
            codebooks.mutual_excess(
                unit_vectors, nearest_cells, unit_vectors[nearest_cells == cell], cell
            ),
        ):
            excess_matrix[:, nearest_cells == cell] = cell_excess
    assert np.array_equal(excess_by_direction[0], excess_by_direction[1].T)
    expected_excess = cell_distances.excess(
        np.arange(len(unit_vectors))[:, None], nearest_cells
    )
    assert np.allclose(
        excess_by_direction[0] / excess_by_direction[0].max(),
        expected_excess / expected_excess.max(),
        atol=1e-5,
    )


def test_pairs_with_equal_excess_in_both_directions_are_counted_once(spark):
    grid_points = np.array(list(product([-3.0, -2.0, 2.0, 3.0], repeat=4)))
    actual, expected, _ = compute_actual_and_expected_groups(
        spark, grid_points, target_recall=1
    )
    assert actual == expected


def test_random_vectors_probe_few_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 4)
    monkeypatch.setattr(
        embedding_dedup, "cut_into_tiles", Mock(wraps=embedding_dedup.cut_into_tiles)
    )
    matrix = np.random.default_rng(5).standard_normal((3600, 64))
    group_similar_vectors(
        create_dataframe(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    assert embedding_dedup.cut_into_tiles.call_args.args[0].count() < 12 * len(matrix)


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
    ]
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-320, 1e-320]),
        (23, [-1.0, -1.0]),
    ]
    rows += [
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0]),
        (26, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = add_conflicting_columns(
        create_dataframe(spark, rows, VECTORS_SCHEMA),
        "kept",
        "cell",
        "copies",
        "first_id",
    )
    assert to_sorted_rows(group_similar_vectors(embeddings_df).groups) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)),
        (23, 0, 23, True),
        (24, 0, 24, True),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]


def test_empty_input_returns_no_groups(spark):
    groups_df, recall = group_similar_vectors(
        create_dataframe(spark, [], VECTORS_SCHEMA)
    )
    assert groups_df.collect() == [] and recall is None


def test_query_matches_reference_sql(spark, data, tmp_path):
    embeddings_df = spark.read.parquet(f"{data}/embeddings.parquet")
    shifted_df = embeddings_df.selectExpr(
        "-1 - vec_id", "transform(embedding, number -> float(number + 0.02))", "label"
    )
    embeddings_df.union(shifted_df).write.parquet(str(tmp_path / "embeddings.parquet"))
    groups = to_sorted_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path)).drop("measured_recall")
    )
    pairs = to_sorted_rows(run_sql(str(tmp_path), sql.EXACT_EMBEDDING_LINKS))
    assert pairs and groups == build_groups_from_pairs(
        [row[0] for row in groups], pairs
    )
