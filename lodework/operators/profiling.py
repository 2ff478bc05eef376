"""Table profiling. Each summary covers all its columns in one aggregation instead of one scan per column."""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    stack,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

# Keeps a value that lies on a bin's lower edge in that bin despite rounding errors.
_BIN_EDGE_TOLERANCE = 1e-9


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the table's ``total_rows`` and the number of ``nulls`` for each ``column_name``."""
    row_count = count("*")
    return _profile_columns(
        df,
        columns,
        lambda name: {"total_rows": row_count, "nulls": row_count - count(name)},
    )


def numeric_summary(df: DataFrame) -> DataFrame:
    """Return ``non_null``, ``mean``, sample ``std_dev``, ``minimum`` and ``maximum`` per numeric ``column_name``."""
    return _profile_columns(
        df,
        numeric_columns(df),
        lambda name: _column_statistics(name, numeric=True, extremes_as="double"),
    )


def describe(df: DataFrame) -> DataFrame:
    """Like ``numeric_summary``, for columns of any type: min and max are strings, and only numeric columns have a mean."""
    numeric_cols = numeric_columns(df)
    return _profile_columns(
        df,
        df.columns,
        lambda name: _column_statistics(
            name, numeric=name in numeric_cols, extremes_as="string"
        ),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each non-null ``attribute_value`` per ``attribute``, optionally grouped by ``by``."""
    unpivoted = df.unpivot(
        list(by), list(columns), "attribute", "attribute_value"
    ).filter("attribute_value IS NOT NULL")
    return unpivoted.groupBy("attribute", "attribute_value", *by).count()


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return the ``count`` per equal-width bin between the column's min and max, or no rows if it has no values.

    Each bin includes its ``lower_edge``, and the last also includes its ``upper_edge``. Empty bins are included.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return df.sparkSession.createDataFrame(
            [], "bin_no int, lower_edge double, upper_edge double, count bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * (high - low) / num_bins for i in range(num_bins)] + [float(high)]
    value = col(column)
    bin_structs = [
        struct(
            lit(i).alias("bin_no"),
            lit(lower).alias("lower_edge"),
            lit(upper).alias("upper_edge"),
            count_if(
                (value >= lower)
                & (value < upper if i < num_bins - 1 else value <= upper)
            ).alias("count"),
        )
        for i, (lower, upper) in enumerate(pairwise(edges))
    ]
    return df.agg(array(bin_structs).alias("bins")).select(inline("bins"))


def pairwise_histogram(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the row ``count`` of each non-empty 2D bin (``bin_a``, ``bin_b``) per pair ``column_a``, ``column_b``.

    Each column has equal-width bins between its own min and max; a constant column is assigned to the middle bin.
    """
    ranges = df.agg(
        *(array(F.min(column), F.max(column)) for column in columns)
    ).first()

    def assign_bin(value: Column, low: float | None, high: float | None) -> Column:
        if low == high:
            return when(value.isNotNull(), num_bins // 2)
        bin_index = floor(
            (value - low) * num_bins / (high - low) + _BIN_EDGE_TOLERANCE
        ).cast("int")
        return when(value.isNotNull(), least(bin_index, lit(num_bins - 1)))

    binned = df.select(
        *(
            assign_bin(col(column), *bounds).alias(column)
            for column, bounds in zip(columns, ranges)
        )
    )
    pairs = list(combinations(columns, 2))
    stack_args = (
        field for a, b in pairs for field in (lit(a), lit(b), binned[a], binned[b])
    )
    stacked = binned.select(stack(lit(len(pairs)), *stack_args)).toDF(
        "column_a", "column_b", "bin_a", "bin_b"
    )
    return stacked.dropna().groupBy(stacked.columns).count()


def _column_statistics(
    column: str, numeric: bool, extremes_as: str
) -> dict[str, Column]:
    null_double = lit(None).cast("double")
    return {
        "non_null": count(column),
        "mean": avg(column) if numeric else null_double,
        "std_dev": stddev_samp(column) if numeric else null_double,
        "minimum": F.min(column).cast(extremes_as),
        "maximum": F.max(column).cast(extremes_as),
    }


def _profile_columns(
    df: DataFrame, columns: Sequence[str], stats_fn: Callable[[str], dict[str, Column]]
) -> DataFrame:
    profiles = [
        struct(
            lit(column).alias("column_name"),
            *(stat.alias(name) for name, stat in stats_fn(column).items())
        )
        for column in columns
    ]
    return df.agg(array(profiles).alias("columns")).select(inline("columns"))
