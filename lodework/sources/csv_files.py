"""Readers for CSV files with a header, whose quoted fields may contain commas, doubled quotes and line breaks.

Spark's built-in reader is limited to one task per file for multiline CSV, and an unbalanced quote makes it merge the
following rows into one record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform, when

from lodework.functions.csv_fields import is_well_formed, split_fields, unescape
from lodework.functions.literals import quote_identifier
from lodework.functions.numbers import narrowest_type
from lodework.sources.csv_records import cut_records
from lodework.sources.schemas import MISSING_MARKERS
from lodework.workspace import stage_as_parquet

CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}

# Name assigned to an exported row index column, whose header is blank.
UNNAMED_FIRST_COLUMN = "_c0"

_MAX_ERROR_EXAMPLES = 5


def read_csv_as_strings(
    spark: SparkSession, path: str, missing_markers: Sequence[str] = ("",)
) -> DataFrame:
    """Read all columns as strings, converting ``missing_markers`` to null and skipping blank lines.

    Raises ``ValueError`` if the files' headers differ or any record is malformed, listing the first malformed lines.
    Use the ``ingest`` job to quarantine malformed records instead.
    """
    records_df = stage_as_parquet(
        cut_records(spark, path, allow_crlf=True).filter(
            "record_text != '' OR status = 'header'"
        )
    )
    column_names = _resolve_column_names(records_df, path)
    malformed_df = records_df.filter("status = 'malformed'").select(
        "file_name", "first_line"
    )
    if examples := malformed_df.orderBy(malformed_df.columns).take(_MAX_ERROR_EXAMPLES):
        locations = ", ".join(
            f"{file_name}:{line_no}" for file_name, line_no in examples
        )
        raise ValueError(
            f"{path} has malformed lines, {malformed_df.count():,} in all, first at {locations}"
        )

    fields_df = records_df.filter("status = 'ok'").select(
        split_fields(col("record_text")).alias("fields")
    )
    values = (fields_df.fields[index] for index in range(len(column_names)))
    return fields_df.select(
        *(when(~value.isin(*missing_markers), unescape(value)) for value in values)
    ).toDF(*column_names)


def read_csv_inferred(
    spark: SparkSession, path: str, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read CSV files and cast each column to its ``narrowest_type``. Spark's inference allows only one null marker."""
    strings_df = read_csv_as_strings(spark, path, missing_markers)
    inferred_types = strings_df.agg(
        *map(narrowest_type, _get_columns(strings_df))
    ).first()
    return strings_df.select(
        *(
            column.cast(sql_type)
            for column, sql_type in zip(_get_columns(strings_df), inferred_types)
        )
    )


def _get_columns(df: DataFrame) -> list[Column]:
    return [df[quote_identifier(name)] for name in df.columns]


def _resolve_column_names(records_df: DataFrame, path: str) -> list[str]:
    """Return the column names from the header shared by all files. Blank or duplicate names become ``_c<index>``."""
    header = col("record_text")
    header_fields = when(
        is_well_formed(header), transform(split_fields(header), unescape)
    )
    headers = [
        row[0]
        for row in records_df.filter("status = 'header'")
        .select(header_fields)
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(
            f"the files at {path} must share one well-formed header, but have {headers}"
        )
    return [
        name if name and name not in headers[0][:index] else f"_c{index}"
        for index, name in enumerate(headers[0])
    ]
