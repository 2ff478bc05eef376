"""Idempotent writers that overwrite their previous output on a rerun.

Each writer replaces one named entry in the output directory and leaves the other entries untouched.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodework.session import run_concurrently
from lodework.sources.csv_files import CSV_OPTIONS
from lodework.sources.files import qualify_path

_OWNERSHIP_PROPERTY = "lodework.owned"


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables keyed by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), output_dir, name)

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in builders}
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as CSV files, each with a header, and return a DataFrame that reads the written files."""
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_OPTIONS)
        .csv(path, multiLine=True)
    )


def write_catalog_table(
    df: DataFrame, output_dir: str, name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Overwrite a typed catalog table with ``df`` and return the table, read from the catalog.

    The table may be missing, complete or partially written. Fails if a value cannot be cast to its declared type, or
    if a table with that name exists but was not created by this library.
    """
    spark = df.sparkSession
    columns_ddl = ", ".join(
        f"{column} {sql_type}" for column, sql_type in columns.items()
    )
    # Qualify the path, since the catalog resolves relative locations against its warehouse directory.
    sql_args = {"name": name, "location": qualify_path(spark, f"{output_dir}/{name}")}
    table_ddl = f"({columns_ddl}) USING parquet LOCATION :location TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}", sql_args)
    if _OWNERSHIP_PROPERTY not in dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    ):
        raise ValueError(
            f"the table {name} belongs to someone else; choose another name"
        )
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args)
    df.select(*columns).write.insertInto(name, overwrite=True)
    return spark.table(name)
