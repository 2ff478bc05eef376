"""Start offsets of numbered parts, computed with a distributed prefix sum."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

PARTS_PER_BLOCK = 1 << 16


def with_start_offsets(parts: DataFrame, index_col: str, size_col: str) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over all parts with a lower index. Indices must be unique and zero-based.

    Running sums are computed per block of parts, so only the block totals go through a single partition.
    """
    blocks = parts.withColumn("_block", expr(f"{index_col} DIV {PARTS_PER_BLOCK}"))
    block_totals = blocks.groupBy("_block").agg(F.sum(size_col).alias("_total"))
    block_offsets = block_totals.selectExpr(
        "_block", "sum(_total) OVER (ORDER BY _block) - _total AS _before"
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_block").orderBy(index_col)
    ) - col(size_col)
    return (
        blocks.join(block_offsets, "_block")
        .withColumn("start", col("_before") + local_offset)
        .drop("_block", "_before")
    )
