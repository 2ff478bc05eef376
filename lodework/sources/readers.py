"""Read tables using their declared schemas."""

from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodework.functions.literals import quote_identifier
from lodework.sources.csv_files import UNNAMED_FIRST_COLUMN, read_csv_as_strings
from lodework.sources.files import qualify_path
from lodework.sources.schemas import TableSpec
from lodework.workspace import stage_as_parquet

CATALOG_PREFIX = "table:"
_FORMATS_BY_EXTENSION = {".csv": "csv", ".txt": "text", ".parquet": "parquet"}

# Spark fills a column missing from a file with its default. These arbitrary defaults distinguish that case from nulls.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent 9b1d4c7e53a84f0f'",
    "int": "-2147401937",
    "bigint": "-9223301846291573417L",
    "double": "-1.7402918365E307D",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.234567Z'",
}


def get_table_path(data_dir: str, table: TableSpec) -> str:
    """Return the table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Load a table from ``data_dir`` that already matches its declared schema. Use ``read_input`` for other inputs."""
    return spark.read.schema(table.ddl).parquet(get_table_path(data_dir, table))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, with an exact size known to the planner."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def read_stream(
    spark: SparkSession, path: str, table: TableSpec, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from ``path``, processing any backlog in micro-batches of about ``batch_bytes``.

    The query fails if a file is missing a column that the query uses.
    """
    parent_dir, _, base_name = qualify_path(spark, path).rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches either a file or a directory.
    path_pattern = (
        f"{parent_dir}/{{{base_name}}}" if base_name.endswith(".parquet") else path
    )
    schema = StructType.fromDDL(table.ddl)
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[table.columns[field.name]]
        }

    def require_column(name: str) -> Column:
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the {table.name} column {name}")
        )
        is_missing = col(quote_identifier(name)) == expr(
            _MISSING_COLUMN_SENTINELS[table.columns[name]]
        )
        return (
            when(is_missing, raise_error(error_message))
            .otherwise(col(quote_identifier(name)))
            .alias(name)
        )

    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_pattern)
    )
    return stream_df.select(*map(require_column, table.columns))


def detect_input_format(spark: SparkSession, location: str) -> str:
    """Return 'catalog', 'csv', 'text' or 'parquet' based on the location's name, or else the name of a file in it."""

    def get_format_from_extension(path: str) -> str | None:
        return next(
            (
                _FORMATS_BY_EXTENSION[ext]
                for ext in reversed(PurePosixPath(path.lower()).suffixes)
                if ext in _FORMATS_BY_EXTENSION
            ),
            None,
        )

    if location.startswith(CATALOG_PREFIX):
        return "catalog"
    if input_format := get_format_from_extension(location):
        return input_format
    sample_file = spark.read.format("binaryFile").load(location).select("path").first()
    return (sample_file and get_format_from_extension(sample_file.path)) or "parquet"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read Parquet files, or a catalog table or view, using the source's own schema."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def read_input(
    spark: SparkSession,
    location: str,
    table: TableSpec,
    other_columns_as: str | None = None,
) -> DataFrame:
    """Read a job's input and conform it to its declared schema.

    ``location`` is a path to Parquet or to CSV with a header, or ``table:`` followed by a catalog table or view name.
    Columns are matched by name or CSV header, ignoring case and underscores, and a missing required column raises an
    error. Values that cannot be cast become null. Undeclared columns are dropped unless ``other_columns_as`` gives a
    type to cast them to.
    """
    is_csv = detect_input_format(spark, location) == "csv"
    raw_df = (
        read_csv_as_strings(spark, location, table.missing_markers)
        if is_csv
        else read_table(spark, location)
    )
    source_columns = _resolve_source_columns(raw_df.columns, table)
    if missing_columns := [
        name
        for name, source in source_columns.items()
        if source is None and name not in table.optional
    ]:
        raise ValueError(f"{location} lacks the {table.name} columns {missing_columns}")
    if other_columns_as:
        source_columns |= {
            name: name
            for name in raw_df.columns
            if name not in (*source_columns.values(), UNNAMED_FIRST_COLUMN)
        }

    def cast_column(name: str) -> Column:
        sql_type = table.columns.get(name, other_columns_as)
        value = (
            lit(None)
            if source_columns[name] is None
            else raw_df[quote_identifier(source_columns[name])]
        )
        if is_csv and sql_type in ("int", "bigint"):
            # Tools without a nullable integer type write 27 as 27.0.
            value = regexp_replace(value, r"\.0*\z", "")
        return value.try_cast(sql_type).alias(name)

    typed_df = raw_df.select(*map(cast_column, source_columns))
    # Jobs scan their input several times, so stage CSV as Parquet to parse it only once.
    return stage_as_parquet(typed_df) if is_csv else typed_df


def _resolve_source_columns(
    input_columns: list[str], table: TableSpec
) -> dict[str, str | None]:
    def normalize_name(name: str) -> str:
        return name.lower().replace("_", "")

    by_normalized_name = {normalize_name(name): name for name in input_columns}
    source_columns = {
        name: by_normalized_name.get(normalize_name(name))
        or by_normalized_name.get(normalize_name(table.headers.get(name, name)))
        for name in table.columns
    }
    if (
        table.key
        and not source_columns[table.key]
        and UNNAMED_FIRST_COLUMN in input_columns
    ):
        source_columns[table.key] = UNNAMED_FIRST_COLUMN
    return source_columns
