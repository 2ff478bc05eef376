"""Null imputation and row deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit


def fill_with_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with the unrounded column mean. All-null columns stay null."""
    means = df.agg(*(avg(column) for column in columns)).first()
    return df.withColumns(
        {
            column: coalesce(column, lit(mean).cast("double"))
            for column, mean in zip(columns, means)
        }
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key and adding the row count as ``copies``."""
    dedup_columns = [column for column in df.columns if column != key]
    return (
        df.groupBy(dedup_columns)
        .agg(F.min(key).alias(key), count("*").alias("copies"))
        .select(*df.columns, "copies")
    )


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``rows_before``, ``duplicate_rows`` and ``rows_after`` for ``deduplicate_with_counts``."""
    return deduplicate_with_counts(df, key).selectExpr(
        "coalesce(sum(copies), 0) AS rows_before",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        "count(*) AS rows_after",
    )
