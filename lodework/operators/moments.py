"""Single-pass means, variances and covariances of many columns, with pairwise deletion of nulls."""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from lodework.functions.literals import quote_identifier
from lodework.operators.batches import reduce_partitions, to_matrix
from lodework.sources.readers import create_dataframe

_BYTES_PER_PAIR = 48


class Moments(NamedTuple):
    """The number of ``rows``, and matrices whose entry [i, j] describes column i over rows where i and j are non-null.

    ``squares`` is the sum of squared deviations from ``mean``, and ``products`` is the sum of cross-products of the
    deviations of columns i and j.
    """

    rows: int
    pairs: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def feature_array(columns: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(f'double({quote_identifier(column)})' for column in columns)})"
    )


def empty_moments(num_features: int) -> Moments:
    """Return the moments of an empty dataset."""
    return _compute_moments(np.empty((0, num_features)))


def merge_moments(a: Moments, b: Moments) -> Moments:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    pair_counts = a.pairs + b.pairs
    delta = b.mean - a.mean
    weight_b = b.pairs / np.maximum(pair_counts, 1)
    return Moments(
        a.rows + b.rows,
        pair_counts,
        a.mean + delta * weight_b,
        a.squares + b.squares + delta * delta * a.pairs * weight_b,
        a.products + b.products + delta * delta.T * a.pairs * weight_b,
        np.minimum(a.lowest, b.lowest),
        np.maximum(a.highest, b.highest),
    )


def moments_by_group(
    df: DataFrame,
    features: Column,
    num_features: int,
    group_id: Column,
    num_groups: int,
) -> list[Moments]:
    """Compute the moments of the ``features`` array for each zero-based ``group_id``, such as a fold number."""
    if not num_features:
        raise ValueError("moments need at least one column")

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            values, group_ids = to_matrix(batch["values"]), batch["part"].to_numpy()
            yield [
                tuple(_compute_moments(values[group_ids == i]))
                for i in range(num_groups)
            ]

    def merge_partials(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [
            tuple(merge_moments(Moments(*a), Moments(*b))) for a, b in zip(left, right)
        ]

    features_df = df.select(features.alias("values"), group_id.alias("part"))
    merged = reduce_partitions(
        features_df,
        summarize_batches,
        merge_partials,
        num_groups * num_features * num_features * _BYTES_PER_PAIR,
    )
    return (
        [empty_moments(num_features)] * num_groups
        if merged is None
        else [Moments(*moments) for moments in merged]
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    return moments_by_group(df, feature_array(columns), len(columns), lit(0), 1)[0]


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the complete ``pairs`` count, sample ``covariance`` and ``correlation`` per ``column_a`` and ``column_b``.

    Both statistics are null with fewer than two pairs. Correlation is also null if either column is constant over them.
    """
    moments = column_moments(df, columns)
    norms = np.sqrt(np.where(moments.lowest < moments.highest, moments.squares, 0))

    def compute_pair_stats(i: int, j: int) -> tuple:
        count = int(moments.pairs[i, j])
        comoment = moments.products[i, j]
        scale = norms[i, j] * norms[j, i]
        return (
            count,
            comoment / (count - 1) if count > 1 else None,
            np.clip(comoment / scale, -1, 1) if scale else None,
        )

    rows = [
        (a, b, *compute_pair_stats(min(i, j), max(i, j)))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    schema = "column_a string, column_b string, pairs bigint, covariance double, correlation double"
    return create_dataframe(df.sparkSession, rows, schema)


def _compute_moments(values: np.ndarray) -> Moments:
    """Compute the moments of a matrix in which NaN represents null."""
    num_features = values.shape[1]
    is_valid = ~np.isnan(values)
    # Shift each column by its first non-null value so that a large offset does not cause loss of precision.
    shift = (
        np.nan_to_num(values[is_valid.argmax(axis=0), np.arange(num_features)])
        if len(values)
        else np.zeros(num_features)
    )
    shifted = np.where(is_valid, values - shift, 0)
    indicators = is_valid.astype(float)
    pair_counts = indicators.T @ indicators
    sums = shifted.T @ indicators
    mean = sums / np.maximum(pair_counts, 1)

    is_complete = is_valid.all(axis=1)
    incomplete_rows = values[~is_complete]
    incomplete_valid = is_valid[~is_complete]

    def compute_extrema(ufunc: np.ufunc, initial: float) -> np.ndarray:
        by_column = [
            ufunc.reduce(
                incomplete_rows[incomplete_valid[:, j]], axis=0, initial=initial
            )
            for j in range(num_features)
        ]
        return ufunc(
            np.column_stack(by_column),
            ufunc.reduce(values[is_complete], axis=0, initial=initial)[:, None],
        )

    return Moments(
        len(values),
        pair_counts,
        np.where(pair_counts > 0, mean + shift[:, None], 0),
        np.maximum((shifted * shifted).T @ indicators - sums * mean, 0),
        shifted.T @ shifted - sums * mean.T,
        compute_extrema(np.fmin, np.inf),
        compute_extrema(np.fmax, -np.inf),
    )
