"""Sparse one-hot encoding of categorical columns. Each row stores only its non-zero indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
)

from lodework.operators.lookups import lookup_join
from lodework.operators.ranking import with_row_number


def prefixed_values(columns: Sequence[str], separator: str = "_") -> Column:
    """Return the row's non-null values prefixed with their column names, e.g. ``['genre_Action', 'platform_DS']``."""
    return _drop_nulls(
        [concat(lit(column + separator), column) for column in columns], filler=""
    )


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``positions`` and ``indicator_names`` of the row's non-zero indicators, and the encoding's ``width``.

    Each distinct value of the string columns gets an indicator. Positions are zero-based, ordered by column then value.
    """
    categories = (
        df.select(posexplode(array(*columns)).alias("column_no", "value"))
        .dropna()
        .distinct()
    )
    indicators = with_row_number(
        categories, ["column_no", "value"], "position", start=0
    )
    position_cols = [f"_{column}_position" for column in columns]
    for column_index, (column, position_col) in enumerate(zip(columns, position_cols)):
        lookup_df = indicators.filter(col("column_no") == column_index).selectExpr(
            "value", "int(position)"
        )
        df = lookup_join(df, lookup_df.toDF(column, position_col), column, "left")
    encoded_cols = {
        "positions": _drop_nulls(position_cols, filler=-1),
        "indicator_names": prefixed_values(columns),
        "width": lit(indicators.count()),
    }
    return df.withColumns(encoded_cols).drop(*position_cols)


def _drop_nulls(values: Sequence[Column | str], filler: str | int) -> Column:
    """Return an array of the non-null values, which must not equal ``filler``. Supports codegen, unlike ``array_compact``."""
    return array_remove(
        array(*(coalesce(value, lit(filler)) for value in values)), filler
    )
