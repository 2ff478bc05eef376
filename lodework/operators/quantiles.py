"""Exact quantiles and box-plot statistics for groups of any size.

Rows are first aggregated to one per group and value. Spark's ``percentile`` holds a group's distinct values in memory,
so for high-cardinality groups, each value range that contains no target rank is first collapsed into a single row.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    percentile,
    spark_partition_id,
    struct,
    when,
)

from lodework.operators.lookups import join_group_aggregates
from lodework.workspace import checkpoint

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
VALUES_PER_STRETCH = 250_000


def summarize_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Return ``count``, ``mean``, ``minimum``, ``maximum`` and the named quantiles of each group's non-null values.

    The quantile for probability p is linearly interpolated at position p * (n - 1) of the n sorted values.
    """
    return _summarize_frequencies(
        _count_values(df, group_cols, value_col), group_cols, quantiles
    )


def median_bounds(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``count``, ``lower`` and ``upper`` medians, and the number of ``rows_below`` the lower."""
    frequencies = _count_values(df, group_cols, value_col)
    medians = _summarize_frequencies(frequencies, group_cols, MEDIAN).select(
        *group_cols, "count", "median"
    )
    grouped = join_group_aggregates(frequencies, medians, group_cols).groupBy(
        medians.columns
    )
    median_neighbors = grouped.agg(
        expr("sum(if(_value < median, _rows, 0)) AS below"),
        expr("sum(if(_value <= median, _rows, 0)) AS up_to"),
        expr("max(struct(_value, _rows)) FILTER (WHERE _value < median) AS previous"),
        expr("min(_value) FILTER (WHERE _value > median) AS next"),
    )
    return median_neighbors.selectExpr(
        *group_cols,
        "count",
        "if((count + 1) DIV 2 <= below, previous._value, median) AS lower",
        "if(count DIV 2 + 1 > up_to, next, median) AS upper",
        "below - if((count + 1) DIV 2 <= below, previous._rows, 0) AS rows_below",
    )


def box_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, slack: float
) -> DataFrame:
    """Like ``summarize_groups`` with quartiles, plus ``outliers``, ``low_whisker``, ``high_whisker`` and ``inlier_mean``.

    The input is read once. See ``exceeded_fence`` for the definition of an outlier.
    """
    frequencies = _count_values(df, group_cols, value_col)
    summary = _summarize_frequencies(frequencies, group_cols, QUARTILES)
    inlier = when(exceeded_fence(col("_value"), slack).isNull(), col("_value"))
    return (
        join_group_aggregates(frequencies, summary, group_cols)
        .withColumn("_inlier", inlier)
        .groupBy(*summary.columns)
        .agg(
            expr("sum(if(_inlier IS NULL, _rows, 0)) AS outliers"),
            expr("min(_inlier) AS low_whisker"),
            expr("max(_inlier) AS high_whisker"),
            expr(
                "try_divide(sum(_inlier * _rows), sum(if(_inlier IS NULL, 0, _rows))) AS inlier_mean"
            ),
        )
    )


def exceeded_fence(value: Column, slack: float) -> Column:
    """Return the Tukey fence that ``value`` lies more than ``slack`` outside, or null. Requires columns q1 and q3."""
    q1, q3 = col("q1"), col("q3")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    lower_fence = q1 - fence_offset
    upper_fence = q3 + fence_offset
    return when(value < lower_fence - slack, lower_fence).when(
        value > upper_fence + slack, upper_fence
    )


def _count_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    values = df.select(
        *group_cols, col(value_col).cast("double").alias("_value")
    ).filter("_value IS NOT NULL")
    return checkpoint(
        values.groupBy(*group_cols, "_value").agg(count("*").alias("_rows"))
    )


def _summarize_frequencies(
    frequencies: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    value_ranges = frequencies.selectExpr(
        "*", "_value AS _highest", "_value * _rows AS _total"
    )
    num_partitions = math.ceil(frequencies.count() / VALUES_PER_STRETCH)
    if (
        num_partitions > 1
        and not frequencies.groupBy(*group_cols)
        .count()
        .filter(f"count > {VALUES_PER_STRETCH}")
        .isEmpty()
    ):
        value_ranges = _merge_non_quantile_ranges(
            value_ranges, group_cols, quantiles.values(), num_partitions
        )
    summary = value_ranges.groupBy(*group_cols).agg(
        expr("sum(_rows) AS count"),
        expr("sum(_total) / sum(_rows) AS mean"),
        expr("min(_value) AS minimum"),
        expr("max(_highest) AS maximum"),
        percentile("_value", list(quantiles.values()), col("_rows")).alias(
            "_quantiles"
        ),
    )
    quantile_cols = {
        name: col("_quantiles")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("_quantiles")


def _merge_non_quantile_ranges(
    value_ranges: DataFrame,
    group_cols: Sequence[str],
    probabilities: Collection[float],
    num_partitions: int,
) -> DataFrame:
    """Range-partition the values and collapse each group's ranges to one row each, unless they contain a target rank."""
    partitioned = checkpoint(
        value_ranges.repartitionByRange(
            num_partitions, *group_cols, "_value"
        ).withColumns({"_stretch": spark_partition_id(), "_group": struct(*group_cols)})
    )
    merged = partitioned.groupBy("_group", "_stretch").agg(
        F.min("_value").alias("_value"),
        F.sum("_rows").alias("_rows"),
        F.max("_highest").alias("_highest"),
        F.sum("_total").alias("_total"),
    )
    group_window = Window.partitionBy("_group")
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_stretch"))
    max_rank = F.sum("_rows").over(group_window) - 1
    contains_rank = lit(False)
    for probability in probabilities:
        rank = max_rank * probability
        contains_rank |= (ceil(rank) >= cumulative_rows - col("_rows")) & (
            floor(rank) < cumulative_rows
        )
    merged = checkpoint(merged.withColumn("_holds_rank", contains_rank))
    exact_values = partitioned.join(
        merged.filter("_holds_rank"), ["_group", "_stretch"], "semi"
    )
    collapsed_ranges = merged.filter("NOT _holds_rank").select("*", "_group.*")
    return exact_values.select(value_ranges.columns).unionByName(
        collapsed_ranges.select(value_ranges.columns)
    )
