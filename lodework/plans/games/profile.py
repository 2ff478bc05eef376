"""Data profiling for the game sales table: summary statistics for reports and charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, when

from lodework.functions.numbers import floor_bucket
from lodework.functions.statistics import approx_distinct_count
from lodework.operators import profiling
from lodework.operators.lookups import lookup_join
from lodework.operators.moments import covariance_matrix
from lodework.operators.quantiles import (
    QUARTILES,
    box_statistics,
    exceeded_fence,
    summarize_groups,
)
from lodework.operators.ranking import (
    first_rows_by_key,
    with_group_row_number,
    top_n_per_group,
)
from lodework.plans.games.listings import (
    ATTRIBUTES,
    FILLED_COLUMNS,
    KEY_COLUMN,
    REGIONS,
    unpivot_regional_sales,
)
from lodework.workspace import checkpoint

YEAR_BINS = 4
DENSITY_BINS = 50
# Sales have two decimal places and often fall exactly on an IQR fence; these values must not count as outliers.
FENCE_TOLERANCE = 1e-9

_COLUMN_RENAMES = {"column_a": "region_a", "column_b": "region_b", "count": "games"}


def count_missing_values(raw_games: DataFrame, cleaned_games: DataFrame) -> DataFrame:
    """Return each data column's null count before and after cleaning, with the raw table's row and column counts."""
    nulls_before = profiling.null_counts(
        raw_games, cleaned_games.drop(KEY_COLUMN).columns
    )
    nulls_after = profiling.null_counts(cleaned_games, FILLED_COLUMNS).selectExpr(
        "column_name", "nulls AS nulls_left"
    )
    return nulls_before.join(nulls_after, "column_name", "left").selectExpr(
        "column_name",
        "total_rows",
        f"{len(raw_games.columns)} AS total_columns",
        "nulls AS nulls_before",
        "coalesce(nulls_left, nulls) AS nulls_after",
    )


def count_attribute_values(games: DataFrame) -> DataFrame:
    """Count the ``games`` for each genre, platform and publisher, ranked within each attribute as ``place``."""
    counts = profiling.value_counts(games, ATTRIBUTES)
    ranked_df = with_group_row_number(
        counts, ["attribute"], [desc("count"), "attribute_value"]
    )
    return ranked_df.selectExpr(
        "attribute", "attribute_value", "count AS games", "int(row_in_group) AS place"
    )


def get_top_values(games: DataFrame, **limits: int) -> DataFrame:
    """Return the top N values of each attribute by game count. Keyword arguments map attribute names to N."""
    counts = profiling.value_counts(games, list(limits))
    ranked_df = top_n_per_group(
        counts, ["attribute"], [desc("count"), "attribute_value"], max(limits.values())
    )
    max_rank = coalesce(
        *(
            when(col("attribute") == attribute, limit)
            for attribute, limit in limits.items()
        )
    )
    top_df = ranked_df.filter(col("place") <= max_rank)
    return top_df.selectExpr("attribute", "place", "attribute_value", "count AS games")


def get_head_and_tail(games: DataFrame, head: int, tail: int) -> DataFrame:
    """Return the first ``head`` and last ``tail`` rows by sales rank, numbered by ``place`` within each ``side``."""
    head_df = first_rows_by_key(games, KEY_COLUMN, asc(KEY_COLUMN), head).withColumn(
        "side", lit("head")
    )
    tail_df = first_rows_by_key(games, KEY_COLUMN, desc(KEY_COLUMN), tail).withColumn(
        "side", lit("tail")
    )
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(KEY_COLUMN))
    return head_df.union(tail_df).select(
        "side", row_number.alias("place"), *games.columns
    )


def compute_regional_covariance(games: DataFrame) -> DataFrame:
    """Compute the covariance and correlation of sales for every ordered pair of regions."""
    return covariance_matrix(games, REGIONS).withColumnsRenamed(_COLUMN_RENAMES)


def compute_regional_density(games: DataFrame) -> DataFrame:
    """Compute a 2D histogram of sales for each pair of regions."""
    return profiling.pairwise_histogram(
        games, REGIONS, DENSITY_BINS
    ).withColumnsRenamed(_COLUMN_RENAMES)


def compute_year_histogram(cleaned_games: DataFrame) -> DataFrame:
    """Count games in equal-width bins of release year."""
    return profiling.histogram(
        cleaned_games, "release_year", YEAR_BINS
    ).withColumnsRenamed(_COLUMN_RENAMES)


def compute_regional_boxplot_stats(games: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each region's sales."""
    boxplot_stats = box_statistics(
        unpivot_regional_sales(games), ["region"], "amount", FENCE_TOLERANCE
    )
    return boxplot_stats.selectExpr(
        "region",
        "count AS games",
        *QUARTILES,
        "low_whisker",
        "high_whisker",
        "outliers",
    )


def find_regional_outliers(games: DataFrame) -> DataFrame:
    """Return each game and region whose ``amount`` falls beyond one of the region's IQR fences, with that ``fence``."""
    sales = unpivot_regional_sales(games, KEY_COLUMN, "game_name")
    quartiles = checkpoint(
        summarize_groups(sales, ["region"], "amount", QUARTILES).select(
            "region", "q1", "q3"
        )
    )
    flagged_df = lookup_join(sales, quartiles, "region").withColumn(
        "fence", exceeded_fence(col("amount"), FENCE_TOLERANCE)
    )
    return flagged_df.filter("fence IS NOT NULL").select(
        KEY_COLUMN, "region", "game_name", "amount", "fence"
    )


def aggregate_sales_by_decade(cleaned_games: DataFrame) -> DataFrame:
    """Compute the game count and the regional and global sales totals for each calendar decade."""
    totals = (
        coalesce(F.sum(sales_column), lit(0.0)).alias(
            sales_column.replace("_sales", "_total")
        )
        for sales_column in (*REGIONS, "global_sales")
    )
    games_with_year = cleaned_games.filter("release_year IS NOT NULL")
    decade = floor_bucket(col("release_year"), 10).alias("decade")
    return games_with_year.groupBy(decade).agg(count("*").alias("games"), *totals)


def estimate_platform_distinct_counts(games: DataFrame) -> DataFrame:
    """Count each platform's games and estimate its distinct ``titles`` and ``publishers`` using mergeable sketches."""
    by_platform = games.filter("platform IS NOT NULL").groupBy("platform")
    return by_platform.agg(
        count("*").alias("games"),
        approx_distinct_count(col("game_name")).alias("titles"),
        approx_distinct_count(col("publisher")).alias("publishers"),
    )
