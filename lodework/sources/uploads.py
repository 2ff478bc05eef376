"""Ingest CSV uploads already split into records: ``record_id``, ``file_name``, ``record_no`` and ``raw_record``.

Record 0 of each file is its header. Records are parsed independently, so file size does not matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, lit, transform, when

from lodework.functions.csv_fields import is_well_formed, split_fields, unescape
from lodework.functions.numbers import narrowest_type, parse_number
from lodework.sources.schemas import MISSING_MARKERS, TableSpec
from lodework.sources.writers import write_tables
from lodework.workspace import spread


def validate_headers(records_df: DataFrame, table: TableSpec) -> None:
    """Raise ``ValueError`` unless every file starts with the table's header, since fields are read by position."""
    expected_header = list(table.headers.values())
    record = col("raw_record")
    matches_header = is_well_formed(record) & (
        transform(split_fields(record), unescape) == lit(expected_header)
    )
    valid_files_df = (
        records_df.filter("record_no = 0").filter(matches_header).select("file_name")
    )
    invalid_files = (
        records_df.select("file_name")
        .distinct()
        .join(valid_files_df, "file_name", "anti")
        .take(5)
    )
    if invalid_files:
        file_names = sorted(row.file_name for row in invalid_files)
        raise ValueError(
            f"{file_names} do not start with the {table.name} header {','.join(expected_header)}"
        )


def parse_records(
    records_df: DataFrame, table: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the well-formed records as typed rows, and the malformed records unchanged.

    A numeric value that is not a plain number of its column's type becomes null without invalidating the record.
    """
    data_df = spread(records_df, "record_id").filter("record_no > 0")
    is_valid = is_well_formed(col("raw_record"), len(table.headers))
    fields_df = data_df.filter(is_valid).select(
        "record_id", split_fields(col("raw_record")).alias("fields")
    )

    def parse_field(field: Column, sql_type: str) -> Column:
        if sql_type == "string":
            return when(~field.isin(*table.missing_markers), unescape(field))
        return parse_number(field, sql_type)

    parsed_columns = {
        name: parse_field(get("fields", index), table.columns[name])
        for index, name in enumerate(table.headers)
    }
    parsed_df = fields_df.withColumns(parsed_columns).drop("fields")
    return parsed_df, data_df.filter(~is_valid).select(
        "record_id", "file_name", "record_no", "raw_record"
    )


def ingest_records(
    records_df: DataFrame, table: TableSpec, output_dir: str
) -> DataFrame:
    """Write one feed's valid rows to a typed table and its malformed records to a quarantine table.

    Returns each written record with its ``status`` ('ok' or 'malformed') and its fields, which are null if malformed.
    """
    validate_headers(records_df, table)
    parsed_df, malformed_df = parse_records(records_df, table)
    quarantine_name = f"{table.name}_quarantine"
    written_tables = write_tables(
        records_df.sparkSession,
        output_dir,
        {table.name: lambda: parsed_df, quarantine_name: lambda: malformed_df},
    )
    valid_df = written_tables[table.name].select(
        "record_id", lit("ok").alias("status"), *table.headers
    )
    quarantined_df = written_tables[quarantine_name].select(
        "record_id", lit("malformed").alias("status")
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its present and missing values.

    Only well-formed records with the same field count as their file's header are considered.
    """
    fields_df = (
        spread(records_df, "record_id")
        .filter(is_well_formed(col("raw_record")))
        .select(
            "file_name", "record_no", split_fields(col("raw_record")).alias("fields")
        )
        .selectExpr(
            "file_name",
            "record_no",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (place, field)",
        )
    )
    join_keys = ["file_name", "width", "place"]
    value = col("value")
    # Aggregate per record width before joining to the headers, so a very large file does not skew the join.
    column_stats_df = (
        fields_df.filter("record_no != 0")
        .withColumn(
            "value", when(~fields_df.field.isin(*MISSING_MARKERS), fields_df.field)
        )
        .groupBy(join_keys)
        .agg(
            narrowest_type(value).alias("type"),
            count(value).alias("present"),
            count("*").alias("records"),
        )
    )
    return (
        fields_df.filter("record_no = 0")
        .join(column_stats_df, join_keys, "left")
        .select(
            "file_name",
            expr("place + 1 AS column_no"),
            unescape(col("field")).alias("column_name"),
            expr("coalesce(type, 'string') AS inferred_type"),
            expr("coalesce(present, 0) AS present"),
            expr("coalesce(records - present, 0) AS missing"),
        )
    )
