"""Statistical expressions that return null, rather than an error or NaN, where they are undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_samp,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log2,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)


def pair_statistics(x: Column, y: Column) -> Column:
    """Aggregate to a struct of ``pairs``, sample ``covariance`` and Pearson ``correlation`` over complete pairs."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    covariance = covar_samp(x, y)
    # Merging partial aggregates can give a constant column a tiny nonzero stddev, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_vary, try_divide(covariance, stddev_samp(x) * stddev_samp(y))
    )
    return struct(
        F.count(x).alias("pairs"),
        covariance.alias("covariance"),
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def approx_distinct_count(value: Column, register_bits: int = 14) -> Column:
    """Estimate the distinct non-null count with HyperLogLog: near exact for small sets, else about 0.8% error."""
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_estimate(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), register_bits)
    )


def total_entropy_bits(num_rows: Column, num_positives: Column) -> Column:
    """Return the binary entropy of a set of rows multiplied by the row count; 0 for an empty or pure set."""

    def n_log2_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    return (
        n_log2_n(num_rows)
        - n_log2_n(num_positives)
        - n_log2_n(num_rows - num_positives)
    )
