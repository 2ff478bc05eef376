"""Heavy-hitter detection using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from lodework.functions.literals import quote_identifier

# A frequent-items sketch that tracks m items overcounts by at most _ERROR_FACTOR * rows / m.
_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 64


def heavy_hitters(
    df: DataFrame, column: str, min_support: float, error: float
) -> DataFrame:
    """Return every value with a relative frequency of at least ``min_support``, and none below ``min_support - error``.

    ``estimated_count`` is off by at most ``error`` times the exact ``total``. Each task emits one sketch, and the
    sketches are merged in a two-level aggregation.
    """
    max_items_tracked = math.ceil(_ERROR_FACTOR / (error / 2))
    threshold = min_support - error / 2
    return (
        df.select(column, (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"))
        .groupBy("_merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate({quote_identifier(column)}, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("total"),
        )
        # Merging zero sketches raises an error, so group by a constant key, which yields no groups on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (min_support - error))}))",
            "total",
        )
        .filter(col("count") >= col("total") * threshold)
        .toDF(column, "estimated_count", "total")
    )
