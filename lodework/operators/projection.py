"""Standardisation and principal component analysis (PCA), both fitted from the same single-pass moments.

Unlike in MLlib, the scaler uses the population standard deviation and accepts nulls, and the number of components is
chosen from an explained variance threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lodework.functions.literals import quote_identifier
from lodework.operators.batches import deterministic_matmul, to_list_array, to_matrix
from lodework.operators.moments import Moments, column_moments, feature_array

# Loadings, and differences between loadings, below this threshold are treated as rounding errors.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted scaler and the leading principal components of the scaled features.

    Constant features have a standard deviation of 0 and always scale to 0, as do nulls. ``loadings`` has one unit-norm
    row per component, sorted by descending ``variances``.
    """

    features: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def standardized(self) -> Column:
        """Return the standardised features as an array column."""
        scaled_exprs = (
            (
                f"coalesce(({quote_identifier(name)} - {mean!r}D) / {std_dev!r}D, 0D)"
                if std_dev
                else "0D"
            )
            for name, mean, std_dev in zip(
                self.features, self.means.tolist(), self.deviations.tolist()
            )
        )
        return expr(f"array({', '.join(scaled_exprs)})")

    def scores(self) -> Column:
        """Return the principal component scores as an array column."""

        @arrow_udf("array<double>")
        def project(values: pa.Array) -> pa.Array:
            return to_list_array(self.project(to_matrix(values)))

        return project(feature_array(self.features))

    def project(self, values: np.ndarray) -> np.ndarray:
        """Compute the principal component scores for a matrix of raw features in which NaN represents null."""
        scaled = (values - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )
        return deterministic_matmul(
            np.where(np.isnan(scaled), 0, scaled), self.loadings
        )


def fit_projection(
    df: DataFrame, features: Sequence[str], variance_threshold: float
) -> Projection:
    """Fit the scaler and the fewest components whose cumulative explained variance ratio exceeds the threshold."""
    return fit_projection_from_moments(
        column_moments(df, features), features, variance_threshold
    )


def fit_projection_from_moments(
    moments: Moments, features: Sequence[str], variance_threshold: float
) -> Projection:
    """Like ``fit_projection``, using precomputed moments."""
    means = moments.mean.diagonal()
    has_variance = moments.lowest.diagonal() < moments.highest.diagonal()
    std_devs = np.where(
        has_variance,
        np.sqrt(moments.squares.diagonal() / np.maximum(moments.pairs.diagonal(), 1)),
        0,
    )

    # Nulls scale to 0, so only complete pairs contribute to a covariance, but centred on the overall column means.
    mean_offsets = moments.mean - means[:, None]
    scale = np.where(std_devs > 0, std_devs, np.inf)
    cross_products = moments.products + moments.pairs * mean_offsets * mean_offsets.T
    covariance = cross_products / np.outer(scale, scale) / max(moments.rows - 1, 1)

    variances, components = np.linalg.eigh(covariance)
    variances = variances[::-1]
    components = components.T[::-1]
    total_variance = float(covariance.trace())
    k = (
        int((variances.cumsum() <= variance_threshold * total_variance).sum()) + 1
        if total_variance > 0
        else 0
    )
    return Projection(
        tuple(features),
        means,
        std_devs,
        _normalize_signs(components[:k]),
        variances[:k],
        total_variance,
    )


def _normalize_signs(components: np.ndarray) -> np.ndarray:
    """Flip signs so that each component's first largest-magnitude loading is positive, and zero out rounding noise."""
    magnitudes = np.abs(components)
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _NOISE_TOLERANCE
    ).argmax(axis=1, keepdims=True)
    return np.where(
        magnitudes < _NOISE_TOLERANCE,
        0,
        components * np.sign(np.take_along_axis(components, max_indices, axis=1)),
    )
