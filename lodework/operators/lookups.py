"""Joins between a potentially skewed fact table and a lookup table with one row per join key."""

import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from lodework.functions.literals import quote_identifier
from lodework.functions.sizes import measure
from lodework.workspace import checkpoint

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# Keys with at most this many rows are never worth salting.
MIN_HOT_KEY_ROWS = 256
# Several salts can hash to the same partition, so each covers only a fraction of the target partition size.
SALTS_PER_PARTITION = 8
# Micro-batches are bounded in size, so a fixed number of salts is enough to bound the task size.
STREAM_SALTS = 32


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if its size, measured on the executors, is within the broadcast limits, else None."""
    num_rows, size_bytes = measure(df)
    return (
        df.toArrow()
        if num_rows <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES
        else None
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    check_unique: bool = False,
) -> DataFrame:
    """Run an inner or left join, broadcasting the lookup table if it is small and using ``salted_join`` otherwise.

    The lookup table is read twice, so checkpoint it if it is expensive to compute. With ``check_unique``, duplicate
    lookup keys raise an error instead of silently duplicating fact rows.
    """
    collected = collect_if_small(lookup_df)
    if check_unique and (
        duplicate_keys := _find_duplicate_keys(lookup_df, key, collected)
    ):
        raise ValueError(
            f"the lookup table lists {key} {duplicate_keys} more than once"
        )
    if collected is None:
        return salted_join(fact_df, lookup_df, key, how)
    return fact_df.join(
        broadcast(lookup_df.sparkSession.createDataFrame(collected, lookup_df.schema)),
        key,
        how,
    )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join that salts each hot key in proportion to its number of fact rows.

    Fact rows are counted per key first. Only lookup rows for hot keys are replicated, and without hot keys this is a
    plain join. A streaming DataFrame cannot be counted, so each of its keys gets ``STREAM_SALTS`` salts.
    """
    key_hash = xxhash64(col(key).try_cast(fact_df.schema.toNullable()[key].dataType))
    if fact_df.isStreaming:
        fact_df, lookup_df = (
            df.withColumn("_salts", lit(STREAM_SALTS)) for df in (fact_df, lookup_df)
        )
    elif (salt_counts := _salts(fact_df, key_hash)) is not None:
        hashed_dfs = (df.withColumn("_hash", key_hash) for df in (fact_df, lookup_df))
        fact_df, lookup_df = (
            df.join(salt_counts, "_hash", "left").fillna(1, "_salts").drop("_hash")
            for df in hashed_dfs
        )
    else:
        return fact_df.join(lookup_df.hint("merge"), key, how)
    # Unlike a random salt, this hash is deterministic across task retries.
    numeric_cols = (
        quote_identifier(field.name)
        for field in fact_df.schema
        if isinstance(field.dataType, NumericType)
    )
    salted_df = fact_df.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *numeric_cols), "_salts")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how
    ).drop("_salt", "_salts")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's aggregates back onto its rows. The join is null-safe, matching ``groupBy`` semantics."""
    group_key = struct(*group_cols)
    keyed_aggregates = checkpoint(
        aggregates.withColumn("_group", group_key).drop(*group_cols)
    )
    return lookup_join(
        df.withColumn("_group", group_key), keyed_aggregates, "_group"
    ).drop("_group")


def _salts(fact_df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the number of ``_salts`` for each hot key's ``_hash``, or None if there are no hot keys.

    A hot key has more rows than the target partition size, so there are fewer hot keys than shuffle partitions.
    """
    spark = fact_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_counts = fact_df.select(key_hash.alias("_hash")).rollup("_hash").count()
    (_, total_rows), *top_keys = key_counts.orderBy(desc("count"), "_hash").take(
        num_partitions
    ) or [(None, 0)]
    target_rows = max(MIN_HOT_KEY_ROWS, total_rows / num_partitions)
    salt_counts = {
        hash_value: math.ceil(count * SALTS_PER_PARTITION / target_rows)
        for hash_value, count in top_keys
        if count > target_rows
    }
    if not salt_counts:
        return None
    return broadcast(
        spark.createDataFrame(
            pa.table({"_hash": list(salt_counts), "_salts": list(salt_counts.values())})
        )
    )


def _find_duplicate_keys(
    lookup_df: DataFrame, key: str, collected: pa.Table | None, limit: int = 5
) -> list:
    if collected is None:
        return [
            row[key]
            for row in lookup_df.select(key)
            .dropna()
            .groupBy(key)
            .count()
            .filter("count > 1")
            .take(limit)
        ]
    return [
        value
        for value, count in Counter(collected[key].drop_null().to_pylist()).most_common(
            limit
        )
        if count > 1
    ]
