"""CSV upload jobs: split raw files into records, and load records into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodework.sources.csv_records import cut_records
from lodework.sources.readers import detect_input_format, read_input
from lodework.sources.schemas import CSV_RECORDS, GAME_SALES, SURVEY_RESPONSES
from lodework.sources.uploads import ingest_records
from lodework.sources.writers import write_tables
from lodework.workspace import stage_as_parquet

FEEDS = {"survey": SURVEY_RESPONSES, "games": GAME_SALES}


def run_record_cutting(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Split raw CSV files with any schema into records, accounting for every line after each file's header.

    Writes valid records to ``records`` and malformed lines to ``quarantine`` under ``output``. Returns their union,
    with each row's file name, first and last line number, status and text.
    """
    records_df = cut_records(spark, files)
    valid_df = records_df.filter("status = 'ok'")
    malformed_df = records_df.filter("status = 'malformed'")
    tables = write_tables(
        spark, output, {"records": lambda: valid_df, "quarantine": lambda: malformed_df}
    )
    return tables["records"].union(tables["quarantine"])


def run_ingest(spark: SparkSession, records: str, feed: str, output: str) -> DataFrame:
    """Load the CSV uploads of one feed (survey or games) into a typed table and quarantine malformed records.

    ``records`` is the path to a records table or to the feed's raw CSV files. For raw files, ``record_no`` is the
    zero-based index of the record's first line. The typed table is written under ``output`` with the name that the
    studies expect for their input. Returns every record with its status.
    """
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose one of {list(FEEDS)}")
    if detect_input_format(spark, records) == "csv":
        numbered_df = cut_records(spark, records, allow_crlf=True).selectExpr(
            "monotonically_increasing_id() AS record_id",
            "file_name",
            "first_line - 1 AS record_no",
            "record_text AS raw_record",
        )
        feed_records_df = stage_as_parquet(numbered_df)
    else:
        feed_records_df = read_input(spark, records, CSV_RECORDS).filter(
            col("feed") == feed
        )
    return ingest_records(feed_records_df, FEEDS[feed], output)
