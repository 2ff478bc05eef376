"""Single-scan ridge regression on categorical factors.

With one-hot encoded factors, the Gram matrix of the normal equations contains only value counts and co-occurrence
counts. Spark aggregates these, and the conjugate gradient method solves the sparse system to full precision. Only
vectors with one entry per distinct value need to fit in a single process.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from lodework.operators.batches import reduce_partitions
from lodework.operators.lookups import collect_if_small, lookup_join
from lodework.operators.ranking import with_row_number
from lodework.workspace import checkpoint

MAX_VALUES = 4_000_000
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-12


def fit_effects(
    aggregates: DataFrame, factors: Sequence[str], l2_penalty: float = 1.0
) -> DataFrame:
    """Fit an outcome as an intercept plus one ``effect`` per ``factor`` and ``factor_value``.

    ``aggregates`` is a materialised table with the factors as strings and, for each combination, the row count ``rows``
    and outcome sum ``total``; the result includes both per value. The fit minimises the sum of squared errors plus
    ``l2_penalty`` times the sum of squared effects. The intercept is not penalised.
    """
    keys = [
        struct(lit(name).alias("factor"), col(name).alias("factor_value"))
        for name in factors
    ]
    exploded = aggregates.select(explode(array(*keys)).alias("key"), "rows", "total")
    level_sums = exploded.groupBy("key").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total")
    )
    levels = with_row_number(level_sums, ["key"], "value_no", start=0)
    collected_levels = (
        levels.select("value_no", "rows", "total")
        .filter(col("value_no") <= MAX_VALUES)
        .toArrow()
    )
    if len(collected_levels) > MAX_VALUES:
        raise ValueError(
            f"the factors have more than {MAX_VALUES:,} values; merge the rare ones"
        )
    level_ids, counts, totals = (
        column.to_numpy() for column in collected_levels.sort_by("value_no")
    )

    key_pairs = [struct(a.alias("a"), b.alias("b")) for a, b in combinations(keys, 2)]
    pair_counts = (
        aggregates.select(inline(array(*key_pairs)), "rows")
        .groupBy("a", "b")
        .agg(F.sum("rows").alias("rows"))
    )
    for side in ("a", "b"):
        pair_counts = lookup_join(
            pair_counts,
            levels.selectExpr(f"key AS {side}", f"value_no AS {side}_no"),
            side,
        ).drop(side)
    pair_matvec = _make_matvec(checkpoint(pair_counts))

    # Eliminating the intercept first centres both sides of the normal equations.
    proportions = counts * len(factors) / max(counts.sum(), 1)
    effects = _solve_conjugate_gradient(
        lambda x: pair_matvec(x)
        + (counts + l2_penalty) * x
        - counts * (proportions @ x),
        totals - proportions * totals.sum() / len(factors),
        counts + l2_penalty,
    )
    effects_df = aggregates.sparkSession.createDataFrame(
        pa.table({"value_no": level_ids, "effect": effects})
    )
    return levels.join(effects_df, "value_no").select(
        "key.*", "rows", "total", "effect"
    )


def _make_matvec(pair_counts: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies by the symmetric pair-count matrix, on the driver if small, else on executors."""
    collected = collect_if_small(pair_counts)

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (_sparse_matvec(batch, vector) for batch in batches)

        return reduce_partitions(pair_counts, multiply_batches, np.add, vector.nbytes)

    return (
        distributed_matvec
        if collected is None
        else lambda vector: _sparse_matvec(collected, vector)
    )


def _sparse_matvec(
    pair_counts: pa.Table | pa.RecordBatch, vector: np.ndarray
) -> np.ndarray:
    a, b, counts = (pair_counts[name].to_numpy() for name in ("a_no", "b_no", "rows"))
    return np.bincount(a, counts * vector[b], len(vector)) + np.bincount(
        b, counts * vector[a], len(vector)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve by conjugate gradients (Hestenes and Stiefel, 1952), preconditioned with an approximate ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if error <= TOLERANCE**2 * initial_error:
            return solution
        matvec_result = matvec(direction)
        step_size = error / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError(f"the fit did not settle in {MAX_ITERATIONS:,} iterations")
