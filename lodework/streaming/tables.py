"""Append and upsert sinks for streaming queries.

Each table's checkpoint is stored in a hidden directory inside it, so the two are always moved or deleted together.
With a ``trigger_interval`` such as '1 minute' a stream keeps running; otherwise it processes available data and stops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lodework.operators.ranking import top_n_per_group
from lodework.sources.files import list_file_names

# Number of micro-batches between full snapshots of an upsert table. Readers never scan past the latest snapshot.
SNAPSHOT_EVERY = 32

_CHECKPOINT_DIR = "_checkpoint"


def start_append_stream(
    stream_df: DataFrame,
    path: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics. Spark readers see only committed batches."""
    return _apply_trigger(
        stream_df.writeStream.format("parquet").partitionBy(*partition_by),
        path,
        trigger_interval,
    ).start(path)


def start_upsert_stream(
    stream_df: DataFrame, path: str, keys: Sequence[str], trigger_interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table by ``keys``. Read the table with ``read_current_rows``.

    Between snapshots, each micro-batch writes only its changed rows, regardless of table size.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            previous_df = _read_batches(
                batch_df.sparkSession, path, range(batch_id - SNAPSHOT_EVERY, batch_id)
            )
            batch_df = _get_latest_records(
                batch_df.withColumn("batch_no", lit(batch_id)).unionByName(previous_df),
                keys,
            )
        batch_df.write.mode("overwrite").parquet(_get_batch_path(path, batch_id))

    return _apply_trigger(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        path,
        trigger_interval,
    ).start()


def read_current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read a table written by ``start_upsert_stream`` as of its last committed batch."""
    committed_ids = [
        int(name)
        for name in list_file_names(spark, f"{path}/{_CHECKPOINT_DIR}/commits")
        if name.isdigit()
    ]
    if not committed_ids:
        raise FileNotFoundError(f"no batch has reached {path} yet")
    snapshot_id = max(committed_ids) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    return _get_latest_records(
        _read_batches(spark, path, range(snapshot_id, max(committed_ids) + 1)), keys
    )


def _get_batch_path(path: str, batch_id: int) -> str:
    """Return the batch's partition directory. A batch replayed after a restart overwrites only its own output."""
    return f"{path}/batch_no={batch_id}"


def _read_batches(spark: SparkSession, path: str, batch_ids: range) -> DataFrame:
    return spark.read.option("basePath", path).parquet(
        *(_get_batch_path(path, batch_id) for batch_id in batch_ids)
    )


def _get_latest_records(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_n_per_group(versions_df, keys, [desc("batch_no")], 1).drop(
        "batch_no", "place"
    )


def _apply_trigger(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", f"{path}/{_CHECKPOINT_DIR}")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
