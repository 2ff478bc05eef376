"""Schema-agnostic helpers for adding an operator's results to a DataFrame while preserving its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from lodework.functions.literals import quote_identifier


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names.

    The fields come from a generator expression, so that a downstream filter on them does not re-evaluate the struct.
    """
    inlined = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(inlined).columns}
    return df.select(
        *(
            quote_identifier(name)
            for name in df.columns
            if name.lower() not in field_names
        ),
        inlined
    )


def filter_documents(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], keep_col: str
) -> DataFrame:
    """Run ``classify`` on ``text`` and keep the rows where its ``keep_col`` is true, with all columns unchanged."""
    return (
        classify(docs.select(struct("*").alias("row"), "text"))
        .filter(keep_col)
        .select("row.*")
    )
