"""Helpers for operators that do matrix arithmetic on Arrow batches inside tasks."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Summary = TypeVar("Summary")

# Maximum number of partition summaries merged by a single process.
FAN_IN = 64
MAX_COLLECTED_BYTES = 512 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Parsing needs a SparkSession, so pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows to keep a task's intermediate matrices small."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length numeric lists to the rows of a matrix, mapping null elements to NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    widths = np.unique(vectors.value_lengths().fill_null(-1))
    if len(widths) > 1 or (widths < 0).any():
        raise ValueError("vectors must be present and equally wide")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), widths.max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value, which Spark transfers several times faster than a numeric array."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_binary`` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )


def deterministic_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights.T`` so that a row's result is independent of its batch, which BLAS does not ensure."""
    return np.einsum(
        "nd,kd->nk", np.ascontiguousarray(rows), np.ascontiguousarray(weights)
    )


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    summary_bytes: int,
) -> Summary | None:
    """Merge the summaries that ``summarize`` yields for each partition. Return None if there are none.

    Summaries are plain Python and NumPy values of about ``summary_bytes`` each, regardless of row count. They are
    tree-reduced on the executors until few enough remain to collect on the driver.
    """
    max_collected = min(FAN_IN, MAX_COLLECTED_BYTES // summary_bytes)
    if not max_collected:
        raise ValueError(
            f"a summary of {summary_bytes:,} bytes is too large to collect; use fewer columns"
        )

    def merge_all(summaries: Iterable[Summary]) -> Iterator[Summary]:
        summaries = iter(summaries)
        for first in summaries:
            yield reduce(merge, summaries, first)

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"summary": [pickle.dumps(summary)]})
            for summary in merge_all(summaries)
        )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        return (
            pickle.loads(value)
            for batch in batches
            for value in batch["summary"].to_pylist()
        )

    num_partitions = df.rdd.getNumPartitions()
    summary_df = df.mapInArrow(
        lambda batches: merge_and_serialize(summarize(batches)), "summary binary"
    )
    while num_partitions > max_collected:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        summary_df = summary_df.repartition(num_partitions).mapInArrow(
            lambda b: merge_and_serialize(deserialize(b)), "summary binary"
        )
    return next(
        merge_all(pickle.loads(row.summary) for row in summary_df.collect()), None
    )
