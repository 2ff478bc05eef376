"""Consecutive row numbering that avoids shuffling a whole table, or its largest group, into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from lodework.functions.literals import nested_literal
from lodework.operators.lookups import join_group_aggregates
from lodework.workspace import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Add a global row number ordered by ``order_by``; tied rows get consecutive numbers.

    The sort range-partitions the rows. A row's number is its index within its partition plus the row counts of the
    preceding partitions, so only one count per partition is collected to the driver.
    """
    # Using the source partition ID as the last sort key lets a long run of tied rows span multiple partitions.
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    partition_id = shiftright("_position", _ROW_BITS).cast("int")
    local_index = col("_position").bitwiseAND((1 << _ROW_BITS) - 1)

    preceding_partitions = range(indexed_df.rdd.getNumPartitions() - 1)
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in preceding_partitions), initial=start
        )
    )
    return indexed_df.withColumn(
        output_col, nested_literal(offsets, "array<bigint>")[partition_id] + local_index
    ).drop("_position")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer column; ``order_by`` must have no ties. Scales like ``with_row_number``."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_stretch", spark_partition_id())
    )
    preceding_partitions = range(partitioned_df.rdd.getNumPartitions() - 1)
    partition_sums = (
        dict(partitioned_df.groupBy("_stretch").sum(value_col).collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        accumulate((partition_sums.get(i, 0) for i in preceding_partitions), initial=0)
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("_stretch").orderBy(*order_by)
    ) - col(value_col)
    prefix_sum = (
        nested_literal(offsets, "array<bigint>")[col("_stretch")] + local_prefix_sum
    )
    return partitioned_df.withColumn(output_col, prefix_sum).drop("_stretch")


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number rows by group, then by ``order_by``. Handles heavily skewed groups.

    Adds the global ``row_no`` and the per-group ``row_in_group``, both starting at 1, and the group size ``group_rows``.
    """
    numbered_df = with_row_number(df, [*group_cols, *order_by])
    group_stats = numbered_df.groupBy(*group_cols).agg(
        F.min("row_no").alias("_first"), count("*").alias("group_rows")
    )
    joined_df = join_group_aggregates(numbered_df, group_stats, group_cols)
    return joined_df.withColumn("row_in_group", expr("row_no - _first + 1")).drop(
        "_first"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number as ``place``.

    For ``n`` up to 1,000, Spark applies the group limit in each task before the shuffle, so skew does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_rows_by_key(df: DataFrame, key: str, order_by: Column, n: int) -> DataFrame:
    """Return the first ``n`` rows of a wide table; ``n`` should be small and ``order_by`` must use only the unique ``key``.

    The keys are selected by scanning only that column. Other columns are then read only from matching row groups.
    """
    keys = [row[key] for row in df.select(key).orderBy(order_by, key).take(n)]
    return df.filter(col(key).isin(keys))
