"""Utilities for listing and reading files on any Hadoop-compatible file system."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's non-hidden entry names, or a file's own name. Return an empty list if the path is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return [name for name in names if not name.startswith(("_", "."))]


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line`` rows with a ``place`` sort key that orders them by file, then by position."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        col("value").alias("line"), sort_key.alias("place")
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Get the Hadoop ``FileSystem`` and ``Path`` objects through the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
