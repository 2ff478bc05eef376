"""In-memory size estimates for rows and DataFrames, computed on the executors."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# The maximum size of a numeric value, and the fixed overhead of any other value.
_SLOT_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes."""
    return _estimate_value_bytes(struct("*"), df.schema)


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size in bytes. Only these two numbers are collected to the driver."""
    num_rows, num_bytes = (
        df.select(estimate_row_bytes(df).alias("size"))
        .agg(count("*"), F.sum("size"))
        .first()
    )
    return num_rows, num_bytes or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (StringType, BinaryType)):
        sizes = [octet_length(value)]
    elif isinstance(dtype, StructType):
        sizes = [
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        ]
    elif isinstance(dtype, ArrayType):
        sizes = [_estimate_array_bytes(value, dtype.elementType)]
    elif isinstance(dtype, MapType):
        sizes = [
            _estimate_array_bytes(map_keys(value), dtype.keyType),
            _estimate_array_bytes(map_values(value), dtype.valueType),
        ]
    else:
        sizes = []
    return reduce(
        add, (coalesce(size, lit(0)) for size in sizes), lit(_SLOT_BYTES).cast("bigint")
    )


def _estimate_array_bytes(values: Column, element_type: DataType) -> Column:
    if isinstance(element_type, NumericType):
        return array_size(values).cast("bigint") * _SLOT_BYTES
    return aggregate(
        values,
        lit(0).cast("bigint"),
        lambda acc, x: acc + _estimate_value_bytes(x, element_type),
    )
