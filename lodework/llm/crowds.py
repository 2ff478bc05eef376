"""Data skew handling: number the rows of hot keys so that they can be split across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct

from lodework.operators.lookups import lookup_join
from lodework.operators.ranking import with_group_row_number
from lodework.workspace import checkpoint

HOT_KEY_THRESHOLD = 256


def number_hot_key_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add an ``ordinal`` column for splitting hot keys, which are those with more than ``threshold`` rows.

    Rows of a hot key are numbered from 0 in ``order_by`` order; all other rows get 0. Null is treated as a regular key.
    Only the keys are shuffled to detect hot keys, and only hot-key rows are sorted.
    """
    keyed_df = df.withColumn("_key", struct(key))
    hot_keys_df = checkpoint(
        keyed_df.groupBy("_key")
        .agg(count("*").alias("_crowd"))
        .filter(col("_crowd") > threshold)
    )
    if hot_keys_df.isEmpty():
        return df.selectExpr("*", "0L AS ordinal")
    flagged_df = lookup_join(keyed_df, hot_keys_df, "_key", "left")
    hot_rows_df = with_group_row_number(
        flagged_df.filter("_crowd IS NOT NULL"), ["_key"], order_by
    )
    regular_rows_df = flagged_df.filter("_crowd IS NULL").select(
        *df.columns, expr("0L AS ordinal")
    )
    return regular_rows_df.union(
        hot_rows_df.select(*df.columns, expr("row_in_group - 1"))
    )
