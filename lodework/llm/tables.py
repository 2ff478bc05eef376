"""Helpers for reading corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodework.sources.files import get_file_size

# Approximate minimum size of the file split that Spark assigns to a task.
SMALL_SHARE_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores if they come from a few small files; otherwise return them unchanged."""
    spark = documents.sparkSession
    files = documents.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_small_input = (
        0 < len(files) < num_cores
        and sum(get_file_size(spark, file) for file in files)
        < num_cores * SMALL_SHARE_BYTES
    )
    return documents.repartition(num_cores, "doc_id") if is_small_input else documents
