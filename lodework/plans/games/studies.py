"""Jobs for the game sales dataset: exploration, data mining and assignment to existing tiers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodework.operators.cleaning import deduplicate_with_counts, count_duplicates
from lodework.operators.profiling import numeric_summary
from lodework.plans.figures import DigestSection, digest
from lodework.plans.games import combinations, profile, recognition, tiers
from lodework.plans.games.listings import (
    ATTRIBUTES,
    KEY_COLUMN,
    REGIONS,
    clean_games,
    fill_missing_publisher,
)
from lodework.session import run_concurrently
from lodework.sources.readers import read_input, read_table
from lodework.sources.schemas import GAME_SALES
from lodework.sources.writers import write_table, write_tables
from lodework.workspace import checkpoint, stage_as_parquet

logger = logging.getLogger(__name__)

DEFAULT_SEED = 1

# Maps each report to the key expression and metric columns it contributes to the exploration digest.
EXPLORATION_DIGEST = {
    "games_null_counts": ("column_name", ["nulls_before", "nulls_after"]),
    "games_duplicate_count": ("'all'", ["rows_before", "duplicate_rows", "rows_after"]),
    "games_numeric_summary": ("column_name", ["mean", "std_dev", "minimum", "maximum"]),
    "games_value_counts": ("attribute || '|' || attribute_value", ["games"]),
    "regional_covariance_correlation": (
        "region_a || '|' || region_b",
        ["covariance", "correlation"],
    ),
    "games_year_histogram": ("bin_no", ["games"]),
    "regional_box_stats": (
        "region",
        ["q1", "q2", "q3", "low_whisker", "high_whisker", "outliers"],
    ),
}


def run_exploration_study(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Clean a game sales dataset and write its statistical profile.

    Writes the cleaned table, the reports in ``EXPLORATION_DIGEST`` and the regional pair densities under ``output``.
    Returns a digest of the reports' metrics.
    """
    raw_df = read_input(spark, games, GAME_SALES)
    cleaned_df = write_table(clean_games(raw_df), output, "games_clean")
    reports = write_tables(
        spark,
        output,
        {
            "games_null_counts": lambda: profile.count_missing_values(
                raw_df, cleaned_df
            ),
            "games_duplicate_count": lambda: count_duplicates(cleaned_df, KEY_COLUMN),
            "games_numeric_summary": lambda: numeric_summary(
                cleaned_df.drop(KEY_COLUMN)
            ),
            "games_value_counts": lambda: profile.count_attribute_values(cleaned_df),
            "regional_covariance_correlation": lambda: profile.compute_regional_covariance(
                cleaned_df
            ),
            "games_year_histogram": lambda: profile.compute_year_histogram(cleaned_df),
            "regional_box_stats": lambda: profile.compute_regional_boxplot_stats(
                cleaned_df
            ),
            "regional_pair_density": lambda: profile.compute_regional_density(
                cleaned_df
            ),
        },
    )
    shape = reports["games_null_counts"].first()
    logger.info(
        "%s has %d rows and %d columns", games, shape.total_rows, shape.total_columns
    )
    return digest(
        (
            DigestSection(name, reports[name], *spec)
            for name, spec in EXPLORATION_DIGEST.items()
        ),
        "report",
    )


def run_mining_study(
    spark: SparkSession,
    games: str,
    output: str,
    seed: int = DEFAULT_SEED,
    drop_duplicates: bool = False,
) -> DataFrame:
    """Mine a game sales dataset with decision trees, k-means sales tiers and association rules.

    Writes tree accuracies, tier centroids, assignments and profiles, and the itemsets and rules under ``output``.
    Returns a digest of the tree, tier and rule metrics. Duplicate games are kept unless ``drop_duplicates`` is set.
    """
    raw_df = read_input(spark, games, GAME_SALES)
    cleaned_df = (
        stage_as_parquet(deduplicate_with_counts(clean_games(raw_df), KEY_COLUMN))
        if drop_duplicates
        else fill_missing_publisher(raw_df)
    )
    combination_counts_df = checkpoint(
        combinations.count_attribute_combinations(cleaned_df)
    )
    sections = run_concurrently(
        spark,
        {
            "trees": lambda: _run_tree_comparison(
                cleaned_df, combination_counts_df, output, seed
            ),
            "tiers": lambda: _run_tier_clustering(cleaned_df, output, seed),
            "rules": lambda: _run_rule_mining(combination_counts_df, output),
        },
    )
    return digest(sections.values(), "section")


def run_tier_assignment(
    spark: SparkSession, games: str, output: str, centres: str | None = None
) -> DataFrame:
    """Assign games to existing sales tiers without refitting.

    Uses the reference centroids unless ``centres`` gives the path to a mining study's ``games_kmeans_centres`` table.
    Writes and returns ``game_tiers``. Tier sizes are logged and written to ``tier_sizes``.
    """
    tier_centres = (
        tiers.collect_centres(read_table(spark, centres))
        if centres
        else tiers.REFERENCE_CENTRES
    )
    tiered_df = tiers.assign_tiers(read_input(spark, games, GAME_SALES), tier_centres)
    assignments_df = write_table(
        tiered_df.select(KEY_COLUMN, "cluster_no", "squared_distance"),
        output,
        "game_tiers",
    )
    for tier in sorted(
        write_table(
            tiers.summarize_tiers(assignments_df, tier_centres), output, "tier_sizes"
        ).collect()
    ):
        logger.info("tier %d holds %d games", tier.cluster_no, tier.games)
    return assignments_df


def _run_tree_comparison(
    cleaned_df: DataFrame, combination_counts_df: DataFrame, output: str, seed: int
) -> DigestSection:
    comparison_df = recognition.compare_targets(
        cleaned_df, recognition.select_top_targets(combination_counts_df), seed
    )
    report_df = write_table(
        comparison_df.drop("with_siblings"), output, "tree_target_comparison"
    )
    return DigestSection(
        "tree", report_df, "attribute", ["train_rows", "test_rows", "accuracy"]
    )


def _run_tier_clustering(
    cleaned_df: DataFrame, output: str, seed: int
) -> DigestSection:
    centres = tiers.fit_tier_centres(cleaned_df, seed)
    tiered_df = tiers.assign_tiers(
        cleaned_df.select(KEY_COLUMN, *ATTRIBUTES, *REGIONS), centres
    )
    tiered_df = write_table(tiered_df, output, "games_kmeans_labels")
    reports = write_tables(
        cleaned_df.sparkSession,
        output,
        {
            "games_kmeans_centres": lambda: tiers.summarize_tiers(tiered_df, centres),
            "cluster_sales_profile": lambda: tiers.profile_sales_by_tier(tiered_df),
            "cluster_category_profile": lambda: tiers.profile_categories_by_tier(
                tiered_df
            ),
            "leading_games_publisher_clusters": lambda: tiers.summarize_top_publishers(
                tiered_df
            ),
        },
    )
    return DigestSection(
        "cluster",
        reports["games_kmeans_centres"],
        "cluster_no",
        ["games", *tiers.CENTRE_COLUMNS],
    )


def _run_rule_mining(combination_counts_df: DataFrame, output: str) -> DigestSection:
    itemsets = combinations.mine_itemsets(combination_counts_df)
    write_table(
        combinations.build_itemset_report(itemsets), output, "games_frequent_itemsets"
    )
    rules_df = write_table(
        combinations.build_rule_report(itemsets), output, "games_association_rules"
    )
    return DigestSection(
        "rule",
        rules_df,
        "antecedent || ' => ' || consequent",
        ["support", "confidence", "lift"],
    )
