"""K-means clustering and per-cluster aggregation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from lodework.functions.literals import quote_identifier
from lodework.workspace import checkpoint

Centroids = Sequence[Sequence[float]]

MAX_INITIALIZATIONS = 5


def fit_centroids(
    df: DataFrame,
    columns: Sequence[str],
    num_clusters: int,
    max_iterations: int,
    seed: int,
) -> Centroids:
    """Fit k-means on complete rows. Centroids are sorted by ascending coordinate sum, so cluster numbers act as tiers.

    Points are deduplicated and weighted by their count, which gives the same means with less work per iteration.
    """
    points_df = checkpoint(
        df.select(*columns).dropna().groupBy(*columns).agg(count("*").alias("_weight"))
    )
    centroids = [
        tuple(point) for point in points_df.select(*columns).take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        features_df = points_df.select(
            array_to_vector(array(*columns)).alias("features"), "_weight"
        )
        # An initialization can leave a cluster empty, which MLlib does not repair, so retry with a new seed.
        for attempt in range(MAX_INITIALIZATIONS):
            model = KMeans(
                k=num_clusters,
                maxIter=max_iterations,
                seed=seed + attempt,
                weightCol="_weight",
            ).fit(features_df)
            if all(model.summary.clusterSizes):
                break
        else:
            raise ArithmeticError(
                f"all {MAX_INITIALIZATIONS} starts left one of the {num_clusters} clusters empty"
            )
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))


def assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid and the ``squared_distance`` to it. Ties go to the lower number.

    Both are null if any of the input columns is null.
    """

    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = [
            f"({quote_identifier(column)} - {float(coord)!r}D)"
            for column, coord in zip(columns, centroid, strict=True)
        ]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return (
        df.withColumn(
            "_distances", array(*map(squared_distance, centroids)).cast("array<double>")
        )
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn(
            "cluster_no",
            F.expr("int(array_position(_distances, squared_distance)) - 1"),
        )
        .drop("_distances")
    )


def aggregate_by_cluster(
    df: DataFrame,
    group_columns: Sequence[str],
    num_clusters: int,
    **aggregations: Column,
) -> DataFrame:
    """Aggregate by group and ``cluster_no``, returning a row for every cluster in every group.

    Aggregates are null for clusters with no rows in a group. Every input row must have a cluster.
    """
    aggregated_df = df.groupBy(*group_columns, "cluster_no").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    # Each group has at most one row per cluster, which bounds the size of the map.
    by_cluster = map_from_entries(
        collect_list(struct("cluster_no", struct(*aggregations)))
    )
    return (
        aggregated_df.groupBy(*group_columns)
        .agg(by_cluster.alias("_cells"))
        .withColumn("cluster_no", explode(lit(list(range(num_clusters)))))
        .withColumn("_cell", try_element_at("_cells", "cluster_no"))
        .select(*group_columns, "cluster_no", "_cell.*")
    )
