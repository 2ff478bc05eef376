"""Sales tiers: games clustered by their sales in the four regions, numbered from lowest to highest sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lodework.functions.literals import nested_literal
from lodework.operators.clustering import (
    Centroids,
    assign_clusters,
    fit_centroids,
    aggregate_by_cluster,
)
from lodework.operators.profiling import value_counts
from lodework.operators.quantiles import summarize_groups
from lodework.plans.games.listings import (
    ATTRIBUTES,
    KEY_COLUMN,
    REGIONS,
    unpivot_regional_sales,
)

NUM_TIERS = 3
MAX_ITERATIONS = 50
NUM_TOP_GAMES = 300
CENTRE_COLUMNS = tuple(region.replace("_sales", "_centre") for region in REGIONS)

# Agreed centroids for moderate, high and very high sales, in millions of copies per region. Fixed centroids keep
# reports comparable across datasets.
REFERENCE_CENTRES = (
    (0.2, 0.1, 0.1, 0.05),
    (3.0, 1.5, 0.5, 0.5),
    (15.0, 9.0, 3.0, 2.75),
)


def fit_tier_centres(games_df: DataFrame, seed: int) -> Centroids:
    """Fit k-means centroids on the unscaled regional sales."""
    return fit_centroids(games_df, REGIONS, NUM_TIERS, MAX_ITERATIONS, seed)


def assign_tiers(
    games_df: DataFrame, centres: Centroids = REFERENCE_CENTRES
) -> DataFrame:
    """Add the nearest centroid's ``cluster_no`` and ``squared_distance``; both are null if any region's sales are."""
    return assign_clusters(games_df, REGIONS, centres)


def summarize_tiers(tiered_df: DataFrame, centres: Centroids) -> DataFrame:
    """Return the centroid, ``games`` count and total ``squared_error`` of each non-empty tier."""
    centre = nested_literal(list(centres), "array<array<double>>")[col("cluster_no")]
    coordinates = (
        centre[index].alias(name) for index, name in enumerate(CENTRE_COLUMNS)
    )
    return (
        tiered_df.groupBy("cluster_no")
        .agg(
            count("squared_distance").alias("games"),
            F.sum("squared_distance").alias("squared_error"),
        )
        .filter("games > 0")
        .select("cluster_no", *coordinates, "games", "squared_error")
    )


def collect_centres(summary_df: DataFrame) -> Centroids:
    """Collect the centroids from the output of ``summarize_tiers`` to the driver."""
    rows = summary_df.orderBy("cluster_no").select(*CENTRE_COLUMNS).take(NUM_TIERS + 1)
    if not 0 < len(rows) <= NUM_TIERS:
        raise ValueError(f"a table of centres needs between 1 and {NUM_TIERS} rows")
    return [tuple(row) for row in rows]


def profile_sales_by_tier(tiered_df: DataFrame) -> DataFrame:
    """Compute summary statistics of each region's sales per tier."""
    return summarize_groups(
        unpivot_regional_sales(_filter_tiered_rows(tiered_df), "cluster_no"),
        ["cluster_no", "region"],
        "amount",
    ).selectExpr(
        "cluster_no",
        "region",
        "count AS games",
        "minimum AS min_sales",
        "median AS median_sales",
        "mean AS mean_sales",
        "maximum AS max_sales",
    )


def compute_regional_explained_variance(tiered_df: DataFrame) -> DataFrame:
    """Compute ``explained_share``, the between-tier share of each region's sales variance; null for zero variance."""
    sales_df = unpivot_regional_sales(_filter_tiered_rows(tiered_df), "cluster_no")
    sum_squares_df = sales_df.groupingSets(
        [("region", "cluster_no"), ("region",)], "region", "cluster_no"
    ).agg(
        expr("count(*) AS games"),
        expr("if(min(amount) < max(amount), var_pop(amount), 0) * count(*) AS squares"),
    )
    ss_within, ss_total = (
        f"sum(squares) FILTER (WHERE cluster_no IS {null_check})"
        for null_check in ("NOT NULL", "NULL")
    )
    return sum_squares_df.groupBy("region").agg(
        expr("max(games) AS games"),
        expr(f"1 - try_divide({ss_within}, {ss_total}) AS explained_share"),
    )


def profile_categories_by_tier(tiered_df: DataFrame) -> DataFrame:
    """Count ``games`` per genre, platform and publisher in each tier, including zero counts."""
    counts_df = value_counts(
        _filter_tiered_rows(tiered_df), ATTRIBUTES, by=["cluster_no"]
    )
    return aggregate_by_cluster(
        counts_df, ["attribute", "attribute_value"], NUM_TIERS, games=F.sum("count")
    ).fillna({"games": 0})


def summarize_top_publishers(
    tiered_df: DataFrame, top_n: int = NUM_TOP_GAMES
) -> DataFrame:
    """Return the ``games`` count and ``best_rank`` per publisher and tier among the ``top_n`` best-ranked games."""
    top_games_df = _filter_tiered_rows(tiered_df.orderBy(KEY_COLUMN).limit(top_n))
    return aggregate_by_cluster(
        top_games_df,
        ["publisher"],
        NUM_TIERS,
        games=count("*"),
        best_rank=F.min(KEY_COLUMN),
    ).fillna({"games": 0})


def _filter_tiered_rows(tiered_df: DataFrame) -> DataFrame:
    # Filter on the sales columns instead of cluster_no so the predicate can be pushed down to the scan.
    return tiered_df.filter(" AND ".join(f"{region} IS NOT NULL" for region in REGIONS))
