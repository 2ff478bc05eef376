import re
from itertools import count

import numpy as np
import pytest
from xxhash import xxh64

from lodework.llm import queries
from lodework.llm.components import UnionFind
from lodework.llm.simhash import drop_near_duplicates, group_near_duplicates
from lodework.llm.vantage_trees import (
    NodeMembers,
    find_close_pairs,
    partition_into_shards,
    fit_routing_tree,
    link_fingerprints,
    route_to_shards,
    build_tree_views,
)
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    generate_text,
    compute_reference_components,
    add_conflicting_columns,
)
from tests.support import read_pandas


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*bit_strings)),
        2,
    )


def brute_force_close_pairs(points: np.ndarray, radius: int) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            ).tolist(),
        )
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints, neighbours within Hamming distance 6, and one dense cluster."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 500, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), replace=False))
        for _ in range(1500)
    ]
    dense_cluster = centres[0] ^ (
        rng.integers(0, 2**64, 600, np.uint64) & 0x0101_0101_0101_1111
    )
    return np.unique(
        np.concatenate(
            [
                centres,
                np.tile(centres, 3) ^ np.array(flip_masks, np.uint64),
                dense_cluster,
            ]
        )
    )


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr("lodework.llm.vantage_trees.SHARD_RESIDENTS", 128)
    monkeypatch.setattr("lodework.llm.vantage_trees.LEAF_PAIRS", 500)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 6])
def test_tree_search_matches_brute_force(small_shards, radius):
    points = make_clustered_fingerprints()
    rng = np.random.default_rng(2)
    actual_pairs = set()
    for views in build_tree_views(radius):
        for _, members in route_to_shards(
            fit_routing_tree(points[::5], views, rng, count()), points
        ):
            for a, b in find_close_pairs(points, members, views, rng):
                actual_pairs.update(
                    zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())
                )
    assert actual_pairs == brute_force_close_pairs(points, radius)


def test_shards_are_balanced_with_low_overlap():
    rng = np.random.default_rng(1)
    uniform_points, cluster_points = rng.integers(0, 2**64, (2, 100_000), np.uint64)
    points = rng.permutation(
        np.unique(np.concatenate([uniform_points, cluster_points[:50_000] & 0xFFFFF]))
    )
    for views in build_tree_views(4):
        shards = [
            members
            for _, members in route_to_shards(
                fit_routing_tree(points[:2000], views, rng, count()), points
            )
        ]
        assert (
            len(shards) > 60
            and max(len(members.residents) for members in shards) < len(points) / 25
        )
        assert sum(len(members.visitors) for members in shards) < len(
            shards
        ) / 12 * len(points)


def test_dense_cluster_is_connected_without_enumerating_all_pairs(small_shards):
    points = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 4000, np.uint64))
    members = NodeMembers(np.arange(len(points)), np.arange(0))
    union_find = UnionFind(len(points))
    num_pairs = 0
    for a, b in find_close_pairs(
        points, members, build_tree_views(4)[-1], np.random.default_rng(2), union_find
    ):
        union_find.unite(a, b)
        num_pairs += len(a)
    assert (
        not union_find.all_roots().any()
        and num_pairs < len(brute_force_close_pairs(points, 4)) / 20
    )


def test_skewed_shard_splits_visitors_into_buckets(spark, small_shards, monkeypatch):
    monkeypatch.setattr("lodework.llm.vantage_trees.VISITORS_PER_RESIDENT", 2)
    assignments = partition_into_shards(
        spark.range(4096).toDF("fingerprint"), build_tree_views(4), 0
    ).toPandas()
    visitors = assignments[~assignments.resident]
    assert not visitors.duplicated(["tree", "shard", "fingerprint"]).any()
    assert visitors.groupby(["tree", "shard"]).size().max() > 1500
    assert visitors.groupby(["tree", "shard", "lot"]).size().max() < 400


@pytest.mark.parametrize(
    "visitors_per_resident", [1, 16], ids=["in several lots", "in one lot"]
)
def test_cross_shard_edges_match_brute_force_components(
    spark, small_shards, monkeypatch, visitors_per_resident
):
    monkeypatch.setattr(
        "lodework.llm.vantage_trees.VISITORS_PER_RESIDENT", visitors_per_resident
    )
    points = make_clustered_fingerprints()
    signed_points = points.view(np.int64).tolist()
    edges = link_fingerprints(
        create_dataframe(spark, zip(signed_points), "fingerprint bigint"), 4
    ).collect()
    pairs = [
        (signed_points[a], signed_points[b])
        for a, b in brute_force_close_pairs(points, 4)
    ]
    assert compute_reference_components(
        signed_points, edges
    ) == compute_reference_components(signed_points, pairs)
    assert len(edges) < len(pairs) / 3


def test_near_duplicate_query_matches_brute_force(spark, small_data, tmp_path):
    long_text = generate_text(70_000, 1)
    make_documents_df(
        spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} and more"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (small_data, str(tmp_path)):
        documents = read_pandas(data_dir, "documents")
        ids, points = documents.doc_id.tolist(), np.array(
            list(map(plain_fingerprint, documents.text)), np.uint64
        )
        components = compute_reference_components(
            ids, [(ids[a], ids[b]) for a, b in brute_force_close_pairs(points, 4)]
        )
        expected = [
            (doc_id, f"{point:016x}", components[doc_id])
            for doc_id, point in zip(ids, points)
        ]
        assert sorted(
            queries.near_duplicate_documents(spark, data_dir).collect()
        ) == sorted(expected)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(3000, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, f"{a} more"),
        (5, b),
        (None, c),
        (None, c),
        (7, d),
        (3, None),
        (4, ""),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "fingerprint", "component_id", "row"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(5, a), (5, b), (None, c), (7, d), (3, None)]
    assert sorted(map(repr, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(repr, expected)
    )
    groups = (
        group_near_duplicates(documents_df).select("doc_id", "component_id").collect()
    )
    assert len(groups) == len(rows) and {
        (None, 5),
        (None, None),
        (9, 5),
        (4, 3),
    } <= set(map(tuple, groups))


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
