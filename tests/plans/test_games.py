"""Test the randomized and model-based game queries against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from lodework.plans.games import queries, sql
from lodework.plans.games.combinations import count_attribute_combinations
from lodework.plans.games.listings import ATTRIBUTES, REGIONS
from lodework.plans.games.recognition import select_top_targets
from lodework.plans.games.studies import (
    EXPLORATION_DIGEST,
    run_exploration_study,
    run_mining_study,
    run_tier_assignment,
)
from lodework.sources.readers import create_dataframe, load
from lodework.sources.schemas import GAME_SALES
from tests.support import assert_same_rows, read_pandas, run_sql


@pytest.fixture(params=["data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_games(data_dir: str) -> pd.DataFrame:
    return (
        read_pandas(data_dir, "game_sales")
        .fillna({"publisher": ""})
        .set_index("sales_rank")
    )


def compute_entropy(row_count, positive_count):
    probabilities = np.array([positive_count, row_count - positive_count]) / np.maximum(
        row_count, 1
    )
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=0)


def compute_squared_distances(
    points: pd.DataFrame, centroids: np.ndarray
) -> np.ndarray:
    return ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)


def test_random_sample(spark, data_dir):
    sample = queries.games_random_sample(spark, data_dir)
    ranks = sample.toPandas().sales_rank
    assert len(ranks) == ranks.nunique() == 20
    assert ranks.min() < np.median(read_games(data_dir).index) < ranks.max()
    assert sample.exceptAll(load(spark, data_dir, GAME_SALES)).isEmpty()


def test_undersample(spark, data_dir):
    games = read_games(data_dir)
    sampled = (
        queries.games_undersample(spark, data_dir).toPandas().set_index("sales_rank")
    )
    is_action = games.genre == "Action"
    assert (
        sampled.index.is_unique
        and list(sampled.target.value_counts()) == [is_action.sum()] * 2
    )
    assert sampled[list(ATTRIBUTES)].equals(games.loc[sampled.index, list(ATTRIBUTES)])
    assert (sampled.target == is_action[sampled.index]).all()
    from_lower_half = sampled.index[sampled.target == 0] < np.median(
        games.index[~is_action]
    )
    assert abs(from_lower_half.mean() - 0.5) < 2 / math.sqrt(is_action.sum())


def test_train_test_split(spark, data_dir):
    split = (
        queries.games_train_test_split(spark, data_dir)
        .toPandas()
        .sort_values("sales_rank")
    )
    is_test = split.split.to_numpy() == "test"
    row_count = len(read_games(data_dir))
    assert (len(is_test), is_test.sum()) == (row_count, math.ceil(3 * row_count / 10))
    assert abs(is_test[: row_count // 2].mean() - 0.3) < 3 / math.sqrt(row_count)


def test_tree_splits_maximize_information_gain(spark, data_dir):
    games = read_games(data_dir)
    nodes = {
        row.node_no: row for row in queries.genre_tree_nodes(spark, data_dir).collect()
    }

    def check_subtree(
        node_no: int, depth: int, indicators: pd.DataFrame, is_positive: pd.Series
    ) -> None:
        node = nodes.pop(node_no)
        row_count = len(is_positive)
        positive_count = is_positive.sum()
        assert (node.depth, node.games, node.positives) == (
            depth,
            row_count,
            positive_count,
        )
        branch_sizes = indicators.sum()
        branch_positives = indicators[is_positive].sum()
        child_entropy = branch_sizes * compute_entropy(
            branch_sizes.values, branch_positives.values
        )
        child_entropy += (row_count - branch_sizes) * compute_entropy(
            row_count - branch_sizes.values, positive_count - branch_positives.values
        )
        gains = compute_entropy(row_count, positive_count) - child_entropy / row_count
        if depth == 5 or gains.max() <= 1e-9:
            assert (node.indicator, node.gain) == (None, None)
            return
        assert (node.gain, gains[node.indicator]) == pytest.approx(
            (gains.max(), gains.max()), abs=1e-9
        )
        for branch in (0, 1):
            in_branch = indicators[node.indicator] == branch
            check_subtree(
                2 * node_no + branch,
                depth + 1,
                indicators[in_branch],
                is_positive[in_branch],
            )

    check_subtree(
        1, 0, pd.get_dummies(games[["platform", "publisher"]]), games.genre == "Action"
    )
    assert not nodes


def test_tree_predictions(spark, data):
    games = read_games(data)
    predictions = (
        queries.genre_tree_predictions(spark, data)
        .toPandas()
        .join(games, on="sales_rank")
    )
    assert (
        list(predictions.target.value_counts()) == [(games.genre == "Action").sum()] * 2
    )
    assert (predictions.split == "test").sum() == math.ceil(3 * len(predictions) / 10)
    assert (
        predictions.groupby(["platform", "publisher"], dropna=False)
        .prediction.nunique()
        .max()
        == 1
    )
    correct_by_split = (predictions.prediction == predictions.target).groupby(
        predictions.split
    )
    assert correct_by_split.mean().min() > 0.55
    genre_metrics = (
        queries.tree_target_comparison(spark, data).where("attribute = 'genre'").first()
    )
    assert genre_metrics.correct == correct_by_split.sum().test


def test_tree_comparison_shows_target_leakage_from_sibling_features(spark, data):
    games = read_games(data)
    rows = queries.tree_sibling_leakage(spark, data).collect()
    accuracy = {(row.attribute, row.with_siblings): row.accuracy for row in rows}
    for row in rows:
        counts = games[row.attribute].value_counts()
        assert row.target_value == (
            "Action" if row.attribute == "genre" else counts.idxmax()
        )
        assert (
            row.balanced_rows
            == 2 * counts[row.target_value]
            == row.train_rows + row.test_rows
        )
        assert row.test_rows == math.ceil(3 * row.balanced_rows / 10)
        assert 0.5 < row.accuracy == row.correct / row.test_rows < 1
    assert (
        len(accuracy) == 6 and accuracy["genre", True] > accuracy["genre", False] + 0.1
    )


def test_top_targets_rank_by_game_count_not_combination_count(spark):
    rows = [("Puzzle", "Wii", "Zeta")] * 3 + [
        ("Sports", "DS", "Alpha"),
        ("Racing", "DS", "Alpha"),
    ]
    rows += [("Racing", None, "Alpha")] + [(None, None, None)] * 4
    games = create_dataframe(
        spark, rows, "genre string, platform string, publisher string"
    )
    assert [
        target.value
        for target in select_top_targets(count_attribute_combinations(games))
    ] == ["Action", "Wii", "Alpha"]
    assert [
        target.value
        for target in select_top_targets(count_attribute_combinations(games.limit(0)))
    ] == ["Action", None, None]


def test_kmeans_centroids_converge(spark, data_dir):
    points = read_games(data_dir)[list(REGIONS)].dropna()
    clusters = (
        queries.games_kmeans_centres(spark, data_dir)
        .toPandas()
        .sort_values("cluster_no")
    )
    centroids = clusters.filter(like="_centre").to_numpy()
    distances = compute_squared_distances(points, centroids)
    assignments = distances.argmin(axis=1)
    assert (
        list(clusters.cluster_no) == [0, 1, 2]
        and (np.diff(centroids.sum(axis=1)) >= 0).all()
    )
    assert list(clusters.games) == list(np.bincount(assignments))
    assert np.allclose(
        clusters.squared_error, np.bincount(assignments, distances.min(axis=1))
    )
    within_cluster_sse = (
        ((points - points.groupby(assignments).transform("mean")) ** 2).to_numpy().sum()
    )
    assert within_cluster_sse >= 0.999 * clusters.squared_error.sum()


def test_kmeans_labels_match_nearest_cluster_mean(spark, data_dir):
    games = read_games(data_dir)
    labels = (
        queries.games_kmeans_labels(spark, data_dir)
        .toPandas()
        .set_index("sales_rank")
        .loc[games.index]
    )
    points = games[list(REGIONS)].dropna()
    assignments = labels.cluster_no.dropna()
    assert labels[list(ATTRIBUTES)].equals(
        games[list(ATTRIBUTES)]
    ) and assignments.index.equals(points.index)
    means = points.groupby(assignments).mean().to_numpy()
    assert (
        compute_squared_distances(points, means).argmin(axis=1) == assignments
    ).mean() >= 0.995


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    by_platform = read_games(data_dir).groupby("platform")
    estimates = (
        queries.approx_games_distinct_counts(spark, data_dir)
        .toPandas()
        .set_index("platform")
        .sort_index()
    )
    assert estimates.games.to_dict() == by_platform.size().to_dict()
    assert np.allclose(
        estimates.titles, by_platform.game_name.nunique(), rtol=0.05, atol=0
    )
    assert np.allclose(
        estimates.publishers, by_platform.publisher.nunique(), rtol=0.05, atol=0
    )


def test_exploration_study_from_csv_overwrites_previous_output(
    spark, small_data, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "study")
    csv_path = str(tmp_path / "games.csv")
    run_exploration_study(spark, f"{small_data}/game_sales.parquet", output_dir)
    read_pandas(awkward_data, "game_sales").rename(columns=GAME_SALES.headers).to_csv(
        csv_path, index=False, na_rep="N/A"
    )

    assert_same_rows(
        run_exploration_study(spark, csv_path, output_dir),
        run_sql(awkward_data, sql.GAMES_EXPLORATION_STUDY),
    )
    for report in (*EXPLORATION_DIGEST, "games_clean", "regional_pair_density"):
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{report}"),
            run_sql(awkward_data, getattr(sql, report.upper())),
        )


def test_mining_study_summary_matches_written_outputs(
    spark, small_data, awkward_data, tmp_path
):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    run_mining_study(
        spark, f"{awkward_data}/game_sales.parquet", str(tmp_path), drop_duplicates=True
    )
    assert read_output("games_kmeans_labels").count() == len(
        run_sql(awkward_data, sql.GAMES_DROP_DUPLICATES)
    )

    summary = run_mining_study(
        spark, f"{small_data}/game_sales.parquet", str(tmp_path), seed=5
    ).toPandas()
    cluster_sizes = {
        int(row.subject): row.figure
        for row in summary[summary.measure == "games"].itertuples()
    }
    rules = run_sql(small_data, sql.GAMES_ASSOCIATION_RULES)
    assert summary.section.value_counts().to_dict() == {
        "tree": 9,
        "cluster": 15,
        "rule": 3 * len(rules),
    }
    assert (
        read_output("games_kmeans_labels")
        .toPandas()
        .cluster_no.value_counts()
        .to_dict()
        == cluster_sizes
    )
    assert (
        dict(
            read_output("cluster_sales_profile").select("cluster_no", "games").collect()
        )
        == cluster_sizes
    )
    publishers = read_output("cluster_category_profile").where(
        "attribute = 'publisher'"
    )
    assert (
        dict(publishers.groupBy("cluster_no").sum("games").collect()) == cluster_sizes
    )
    assert_same_rows(read_output("games_association_rules"), rules)
    assert_same_rows(
        read_output("games_frequent_itemsets"),
        run_sql(small_data, sql.GAMES_FREQUENT_ITEMSETS),
    )

    centroids_path = str(tmp_path / "games_kmeans_centres")
    assignments = run_tier_assignment(
        spark, f"{small_data}/game_sales.parquet", str(tmp_path), centroids_path
    )
    assert_same_rows(
        assignments, read_output("games_kmeans_labels").select(assignments.columns)
    )
    assert_same_rows(read_output("tier_sizes"), read_output("games_kmeans_centres"))


def test_concentration_reports_exclude_null_publishers(spark, awkward_data):
    games = read_pandas(awkward_data, "game_sales")
    genre_focus = queries.publisher_genre_focus(spark, awkward_data).toPandas()
    publisher_reliance = queries.platform_publisher_reliance(
        spark, awkward_data
    ).toPandas()
    assert games.publisher.isna().any() and set(genre_focus.publisher) == set(
        games.publisher.dropna()
    )
    assert publisher_reliance.games.sum() == len(
        games.dropna(subset=["platform", "publisher"])
    )
