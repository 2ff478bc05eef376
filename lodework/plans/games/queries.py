"""Queries over the ``game_sales`` table in a data directory. Duplicate games are counted separately."""

from pyspark.sql import DataFrame, SparkSession

from lodework.operators.cleaning import deduplicate_with_counts, count_duplicates
from lodework.operators.encoding import one_hot_encode
from lodework.operators.profiling import numeric_summary
from lodework.operators.sampling import sample_rows, train_test_split, undersample
from lodework.plans.games import combinations, profile, recognition, tiers
from lodework.plans.games.listings import (
    ATTRIBUTES,
    KEY_COLUMN,
    clean_games,
    fill_missing_publisher,
)
from lodework.plans.games.studies import (
    DEFAULT_SEED,
    run_exploration_study,
    run_mining_study,
    run_tier_assignment,
)
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import GAME_SALES
from lodework.workspace import generate_folder_path


def _load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_publisher(load(spark, data_dir, GAME_SALES))


def games_exploration_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploration study and write its output to the shared directory."""
    return run_exploration_study(
        spark,
        get_table_path(data_dir, GAME_SALES),
        generate_folder_path(spark, "exploration-study"),
    )


def games_mining_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full mining study and write its output to the shared directory."""
    return run_mining_study(
        spark,
        get_table_path(data_dir, GAME_SALES),
        generate_folder_path(spark, "mining-study"),
    )


def games_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop titles, impute null years with the mean, and fill null publishers with an empty string."""
    return clean_games(load(spark, data_dir, GAME_SALES))


def games_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's dimensions and each column's null count before and after cleaning."""
    raw_df = load(spark, data_dir, GAME_SALES)
    return profile.count_missing_values(raw_df, clean_games(raw_df))


def games_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, ignoring rank and title."""
    return count_duplicates(games_clean(spark, data_dir), KEY_COLUMN)


def games_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all columns except rank and title, keeping the best-ranked row."""
    return deduplicate_with_counts(games_clean(spark, data_dir), KEY_COLUMN)


def games_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and range of each numeric column after cleaning."""
    return numeric_summary(games_clean(spark, data_dir).drop(KEY_COLUMN))


def games_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per genre, platform and publisher, ranked by descending frequency."""
    return profile.count_attribute_values(_load_games(spark, data_dir))


def games_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 publishers and top 22 platforms by game count."""
    return profile.get_top_values(
        _load_games(spark, data_dir), publisher=30, platform=22
    )


def games_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 15 and last 26 rows of the raw table."""
    return profile.get_head_and_tail(
        load(spark, data_dir, GAME_SALES), head=15, tail=26
    )


def regional_covariance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of sales across the four regions."""
    return profile.compute_regional_covariance(load(spark, data_dir, GAME_SALES))


def games_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games in four equal-width bins of release year."""
    return profile.compute_year_histogram(games_clean(spark, data_dir))


def regional_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each region's sales."""
    return profile.compute_regional_boxplot_stats(load(spark, data_dir, GAME_SALES))


def regional_outlier_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose sales in a region fall outside that region's IQR fences."""
    return profile.find_regional_outliers(load(spark, data_dir, GAME_SALES))


def regional_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D sales histogram for each of the six region pairs, as an alternative to scatter plots."""
    return profile.compute_regional_density(load(spark, data_dir, GAME_SALES))


def regional_sales_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts and regional unit sales by calendar decade."""
    return profile.aggregate_sales_by_decade(games_clean(spark, data_dir))


def approx_games_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles and publishers per platform, as a cheap proxy for third-party support."""
    return profile.estimate_platform_distinct_counts(_load_games(spark, data_dir))


def games_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each game's genre, platform and publisher in sparse form."""
    return one_hot_encode(_load_games(spark, data_dir), ATTRIBUTES).select(
        KEY_COLUMN, "positions", "indicator_names", "width"
    )


def games_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 raw rows for spot checks."""
    return sample_rows(load(spark, data_dir, GAME_SALES), 20, KEY_COLUMN, DEFAULT_SEED)


def games_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample to equal numbers of Action and non-Action games."""
    is_action = recognition.ACTION_TARGET.holds()
    balanced_df = undersample(
        _load_games(spark, data_dir), is_action, KEY_COLUMN, DEFAULT_SEED
    )
    return balanced_df.select(
        KEY_COLUMN, is_action.cast("int").alias("target"), *ATTRIBUTES
    )


def games_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign games to an exact 70/30 train/test split."""
    return train_test_split(
        load(spark, data_dir, GAME_SALES).select(KEY_COLUMN),
        recognition.TEST_FRACTION,
        KEY_COLUMN,
        DEFAULT_SEED,
    )


def genre_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the Action genre from platform and publisher with a decision tree on a class-balanced sample."""
    return recognition.fit_and_predict_balanced(
        _load_games(spark, data_dir), recognition.ACTION_TARGET, DEFAULT_SEED
    )


def genre_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision tree's nodes, showing which platforms and publishers best predict the Action genre."""
    return recognition.build_tree_node_table(
        _load_games(spark, data_dir), recognition.ACTION_TARGET
    )


def tree_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree accuracy at predicting the top genre, platform and publisher from the other two attributes."""
    games_df = _load_games(spark, data_dir)
    targets = recognition.select_top_targets(
        combinations.count_attribute_combinations(games_df)
    )
    return recognition.compare_targets(games_df, targets, DEFAULT_SEED).drop(
        "with_siblings"
    )


def tree_sibling_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by running ``tree_target_comparison`` with and without the target's sibling indicators."""
    games_df = _load_games(spark, data_dir)
    baseline_targets = recognition.select_top_targets(
        combinations.count_attribute_combinations(games_df)
    )
    leaky_targets = [target._replace(with_siblings=True) for target in baseline_targets]
    return recognition.compare_targets(
        games_df, baseline_targets + leaky_targets, DEFAULT_SEED
    )


def games_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three sales tiers with k-means and return their centroids and sizes."""
    games_df = load(spark, data_dir, GAME_SALES)
    centres = tiers.fit_tier_centres(games_df, DEFAULT_SEED)
    return tiers.summarize_tiers(tiers.assign_tiers(games_df, centres), centres)


def games_kmeans_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's fitted tier along with its genre, platform and publisher."""
    games_df = _load_games(spark, data_dir)
    return tiers.assign_tiers(
        games_df, tiers.fit_tier_centres(games_df, DEFAULT_SEED)
    ).select(KEY_COLUMN, "cluster_no", *ATTRIBUTES)


def games_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game to a reference tier and write the assignments and tier sizes to the shared directory."""
    return run_tier_assignment(
        spark,
        get_table_path(data_dir, GAME_SALES),
        generate_folder_path(spark, "tier-assignment"),
    )


def cluster_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each region's sales per reference tier."""
    return tiers.profile_sales_by_tier(
        tiers.assign_tiers(load(spark, data_dir, GAME_SALES))
    )


def cluster_regional_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's sales variance explained by the reference tiers."""
    return tiers.compute_regional_explained_variance(
        tiers.assign_tiers(load(spark, data_dir, GAME_SALES))
    )


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per genre, platform and publisher in each reference tier, including zero counts."""
    return tiers.profile_categories_by_tier(
        tiers.assign_tiers(_load_games(spark, data_dir))
    )


def leading_games_publisher_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top 300 games by publisher and reference tier."""
    return tiers.summarize_top_publishers(
        tiers.assign_tiers(_load_games(spark, data_dir))
    )


def games_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of genre, platform and publisher with a minimum support of 0.06%."""
    return combinations.build_itemset_report(
        combinations.mine_itemsets(
            combinations.count_attribute_combinations(_load_games(spark, data_dir))
        )
    )


def games_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over genre, platform and publisher, e.g. publishers that specialize in one genre."""
    return combinations.build_rule_report(
        combinations.mine_itemsets(
            combinations.count_attribute_combinations(_load_games(spark, data_dir))
        )
    )


def top_seller_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-seller rate and lift of each frequent itemset of genre, platform and publisher."""
    return combinations.compute_itemset_hit_lift(
        tiers.assign_tiers(_load_games(spark, data_dir))
    )


def publisher_genre_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each publisher's games are in a single genre."""
    return combinations.compute_concentration(
        load(spark, data_dir, GAME_SALES), "publisher", "genre"
    )


def platform_publisher_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each platform's reliance on a single publisher, a sign of weak third-party support."""
    return combinations.compute_concentration(
        load(spark, data_dir, GAME_SALES), "platform", "publisher"
    )
