"""Queries over the ``csv_records`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodework.plans.uploads.ingest import run_ingest
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import CSV_RECORDS
from lodework.sources.uploads import infer_column_types
from lodework.workspace import generate_folder_path


def survey_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the survey uploads into the shared folder and return every record, typed or flagged as malformed."""
    return run_ingest(
        spark,
        get_table_path(data_dir, CSV_RECORDS),
        "survey",
        generate_folder_path(spark, "survey-ingest"),
    )


def games_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the games uploads into the shared folder and return every record, typed or flagged as malformed."""
    return run_ingest(
        spark,
        get_table_path(data_dir, CSV_RECORDS),
        "games",
        generate_folder_path(spark, "games-ingest"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file, revealing where numeric columns have drifted to strings."""
    return infer_column_types(load(spark, data_dir, CSV_RECORDS))
