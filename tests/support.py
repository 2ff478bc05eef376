"""Shared test helpers."""

import importlib
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from lodework.sources.readers import create_dataframe


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL from the sibling `sql` module, or None if it has none."""
    module = importlib.import_module(query.__module__.removesuffix("queries") + "sql")
    return getattr(module, query.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted so that floating-point error does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def to_sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(
        rows, key=lambda row: [to_sort_key(row[index]) for index in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    sql_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_dataframe(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(function(df.value)).collect()]


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")
