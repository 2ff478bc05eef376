"""Two-pass random shuffle of a table into balanced shards (Rao, 1961; Sandelius, 1962).

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles and writes each
bucket. Concatenating the buckets gives a uniformly random permutation of all rows, which is split into shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from lodework.functions.literals import quote_identifier
from lodework.functions.sizes import measure
from lodework.llm.crowds import number_hot_key_rows
from lodework.llm.offsets import with_start_offsets
from lodework.operators.sampling import draw
from lodework.workspace import repartition_round_robin, stage_as_parquet


def write_shuffled_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the rows in random order as Parquet, partitioned by ``shard``, and return the written table.

    Shard row counts differ by at most one, and ``slot`` is the zero-based row index within a shard. The order is
    deterministic given the rows and arguments, so a retried task writes the same output. ``path`` must not exist.

    Rows are bucketed by a hash of ``key``, so duplicate texts or a large source do not skew the buckets. Null and
    duplicate keys do not cause skew either, and each such row gets its own slot. Nulls and values of any length are
    preserved. Existing ``shard`` and ``slot`` columns are replaced, and empty input produces no shards.
    """
    df = df.drop("shard", "slot")
    num_rows, size_bytes = measure(df)
    num_buckets = max(num_shards, math.ceil(size_bytes / bucket_bytes))
    content_hash = xxhash64(
        *(quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )
    hashed = df.select(draw(key, seed, "scatter"), content_hash, struct("*")).toDF(
        "draw", "content", "record"
    )
    bucket = (
        pmod(xxhash64("draw", "ordinal"), lit(num_buckets)).cast("int").alias("bucket")
    )
    bucketed = number_hot_key_rows(hashed, "draw", ["content"]).select(
        bucket, "content", "record"
    )
    bucket_offsets = with_start_offsets(
        stage_as_parquet(bucketed.groupBy("bucket").count()), "bucket", "count"
    )
    output_schema = (
        StructType([bucketed.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )

    def shuffle_bucket(bucket_rows: pa.Table, offset_row: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort first to make the shuffle reproducible.
        sorted_indices = pc.sort_indices(bucket_rows["content"]).to_numpy()
        order = sorted_indices[
            fisher_yates(
                len(sorted_indices),
                np.random.default_rng([seed, offset_row["bucket"][0].as_py()]),
            )
        ]
        shard, slot = _assign_shard_slots(
            offset_row["start"][0].as_py() + np.arange(len(order)), num_rows, num_shards
        )
        return pa.table(
            {"record": bucket_rows["record"].take(order), "shard": shard, "slot": slot}
        )

    grouped_rows, grouped_offsets = (
        repartition_round_robin(side, "bucket", num_buckets).groupBy("bucket")
        for side in (bucketed, bucket_offsets)
    )
    result = (
        grouped_rows.cogroup(grouped_offsets)
        .applyInArrow(shuffle_bucket, output_schema)
        .select("record.*", "slot", "shard")
    )
    result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(result.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_shard_slots(
    positions: np.ndarray, num_rows: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in a global ordering of ``num_rows`` rows to its shard and slot."""
    shard_starts = np.arange(num_shards) * (num_rows // num_shards) + np.minimum(
        np.arange(num_shards), num_rows % num_shards
    )
    shard = shard_starts.searchsorted(positions, side="right") - 1
    return shard.astype(np.int32), positions - shard_starts[shard]
