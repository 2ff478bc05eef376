"""Helpers for storing intermediate results in the cluster's shared folder, where they survive executor loss."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lodework-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files. The input DataFrame must not be used afterwards.

    Spark would otherwise retain the shuffle files until garbage collection triggers their cleanup.
    """
    checkpointed_df = checkpoint(df)
    source_rdd = df.rdd
    # Spark only cleans up dependencies it has already resolved; getNumPartitions() forces that resolution.
    source_rdd.getNumPartitions()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet so that downstream reads benefit from column and partition pruning."""
    path = generate_folder_path(df.sparkSession, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int
) -> DataFrame:
    """Assign groups, numbered from 0, to shuffle partitions round-robin, avoiding the skew of hash collisions."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, group_id_col)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy scan across all cores. Large scans and streams are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, key)
