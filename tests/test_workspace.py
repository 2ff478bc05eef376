from pathlib import Path
from unittest.mock import Mock

import pytest

from lodework.session import run_concurrently
from lodework.workspace import (
    checkpoint,
    repartition_round_robin,
    generate_folder_path,
    get_shared_folder,
    spread,
    stage_as_parquet,
)


def make_mock_session(master: str, checkpoint_dir: str | None = None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in generate_folder_path(spark, "test")
    assert all(
        checkpoint_dir in path for path in stage_as_parquet(spark.range(5)).inputFiles()
    )
    assert checkpoint(spark.range(5)).count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master))


def test_uses_checkpoint_dir_configured_after_startup():
    spark = make_mock_session("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_creates_checkpoint_dir_when_unset():
    spark = make_mock_session("local[4]")
    get_shared_folder(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_spread_repartitions_only_underpartitioned_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism * 2)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1), "id").rdd.getNumPartitions()
        == parallelism
    )


def test_repartition_round_robin_distributes_groups_evenly(spark):
    repartitioned_df = repartition_round_robin(
        spark.range(160).selectExpr("int(id % 16) AS number"), "number", 16
    )
    assert repartitioned_df.rdd.glom().map(len).collect() == [20] * 8


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
