"""Exact-size random sampling and splitting.

Each row gets a seeded 64-bit hash of its unique key, so samples do not depend on input order, partitioning or task
retries. A sample of size m consists of the m rows with the smallest hashes. The hash threshold is found from a few
small histograms, after which sampling is a plain filter that shuffles no rows.
"""

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    when,
    xxhash64,
)

from lodework.operators.ranking import first_rows_by_key, with_row_number

Pool = TypeVar("Pool", bound=Hashable)

HISTOGRAM_BITS = 13


def draw(key: str, seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of ``key``. Different salts give independent hashes for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def sample_rows(df: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Return a small uniform random sample. Use ``exact_sample_conditions`` for large samples."""
    return first_rows_by_key(df, key, draw(key, seed, "sample"), size)


def exact_sample_conditions(
    df: DataFrame,
    pools: Mapping[Pool, Column],
    get_sample_sizes: Callable[[dict[Pool, int]], Mapping[Pool, int]],
    row_hash: Column,
) -> dict[Pool, Column]:
    """Return a filter condition per pool that selects a random sample of exactly the requested size.

    ``pools`` are defined by filter conditions and may overlap; they all share the same scans. ``get_sample_sizes``
    maps the pools' row counts to sample sizes. Each scan resolves ``HISTOGRAM_BITS`` more bits of the hash threshold,
    so sixty million rows take two scans and half a trillion take three.
    """
    shift = 64 - HISTOGRAM_BITS
    histograms = _compute_hash_histograms(df, pools, row_hash, shift)
    counts = {
        pool: sum(count for _, count in histogram)
        for pool, histogram in histograms.items()
    }
    remaining = dict(get_sample_sizes(counts))
    conditions = {
        pool: pools[pool] & lit(remaining[pool] > 0)
        for pool in pools
        if not 0 < remaining[pool] < counts[pool]
    }
    while len(conditions) < len(pools):
        prefix = shiftright(row_hash, shift)
        unresolved, max_bucket_size = {}, 0
        for pool in pools.keys() - conditions.keys():
            for bucket, bucket_size in histograms[pool]:
                if bucket_size >= remaining[pool]:
                    break
                remaining[pool] -= bucket_size
            if bucket_size == remaining[pool]:
                conditions[pool] = pools[pool] & (prefix <= bucket)
            elif shift == 0:
                raise ValueError(
                    "rows share a key, so a sample of the exact size cannot be drawn"
                )
            else:
                unresolved[pool], max_bucket_size = pools[pool] & (
                    prefix == bucket
                ), max(max_bucket_size, bucket_size)
        if unresolved:
            shift = (
                max(shift - HISTOGRAM_BITS, 0)
                if max_bucket_size > 1 << HISTOGRAM_BITS
                else 0
            )
            histograms = _compute_hash_histograms(df, unresolved, row_hash, shift)
    return {pool: coalesce(conditions[pool], lit(False)) for pool in pools}


def balanced_sample_conditions(
    df: DataFrame, targets: Mapping[Pool, Column], key: str, seed: int
) -> dict[Pool, Column]:
    """Return a filter condition per binary target that undersamples the majority class to the minority class size."""
    classes = {
        (name, label): target == label
        for name, target in targets.items()
        for label in (True, False)
    }

    def get_minority_sizes(counts: dict) -> dict:
        return {
            (name, label): min(counts[name, True], counts[name, False])
            for name, label in counts
        }

    conditions = exact_sample_conditions(
        df, classes, get_minority_sizes, draw(key, seed, "balance")
    )
    return {name: conditions[name, True] | conditions[name, False] for name in targets}


def holdout_conditions(
    df: DataFrame,
    pools: Mapping[Pool, Column],
    test_fraction: float,
    key: str,
    seed: int,
) -> dict[Pool, Column]:
    """Return a filter condition per pool that selects ``test_fraction`` of its rows, rounded up."""

    def get_test_sizes(counts: dict) -> dict:
        return {
            pool: math.ceil(Fraction(str(test_fraction)) * count)
            for pool, count in counts.items()
        }

    return exact_sample_conditions(df, pools, get_test_sizes, draw(key, seed, "split"))


def undersample(df: DataFrame, target: Column, key: str, seed: int) -> DataFrame:
    """Balance a binary target by randomly undersampling the majority class to the minority class size."""
    return df.filter(
        balanced_sample_conditions(df, {"target": target}, key, seed)["target"]
    )


def train_test_split(
    df: DataFrame, test_fraction: float, key: str, seed: int
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_fraction`` of the rows, rounded up, and 'train' for the rest."""
    is_test = holdout_conditions(df, {"all": lit(True)}, test_fraction, key, seed)[
        "all"
    ]
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def assign_folds(
    df: DataFrame, label: str, num_folds: int, key: str, seed: int
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` column. Fold sizes differ by at most 1, both per class and overall.

    Rows are sorted by class, ordered randomly within each class and assigned to folds round-robin.
    """
    numbered_df = with_row_number(
        df, [label, draw(key, seed, "folds"), key], "_turn", start=0
    )
    return numbered_df.withColumn("fold", (col("_turn") % num_folds).cast("int")).drop(
        "_turn"
    )


def _compute_hash_histograms(
    df: DataFrame, pools: Mapping[Pool, Column], row_hash: Column, shift: int
) -> dict[Pool, list[tuple[int, int]]]:
    """Return each pool's row counts by hash prefix, in ascending prefix order."""
    flags = [f"_{index}" for index in range(len(pools))]
    membership_df = (
        df.select(shiftright(row_hash, shift), *pools.values())
        .toDF("bucket", *flags)
        .filter(" OR ".join(flags))
    )
    counts_df = (
        membership_df.groupBy("bucket")
        .agg(*map(count_if, flags))
        .toDF("bucket", *flags)
    )
    columns = counts_df.toArrow().sort_by("bucket").to_pydict()
    return {
        pool: list(zip(columns["bucket"], columns[flag]))
        for pool, flag in zip(pools, flags)
    }
