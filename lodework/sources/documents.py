"""Read a corpus as one ``text`` row per ``doc_id``."""

from pyspark.sql import DataFrame, SparkSession

from lodework.operators.ranking import with_row_number
from lodework.sources.files import read_lines
from lodework.sources.readers import detect_input_format, read_input
from lodework.sources.schemas import ABSTRACTS
from lodework.workspace import spread


def to_documents(abstracts_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of abstracts to the document schema."""
    return spread(abstracts_df.selectExpr("doc_id", "abstract_text AS text"), "doc_id")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read an abstracts table, or ``.txt`` files with one document per line, numbered from 1 in file order."""
    if detect_input_format(spark, location) != "text":
        return to_documents(read_input(spark, location, ABSTRACTS))
    numbered_df = with_row_number(read_lines(spark, location), ["place"], "doc_id")
    return to_documents(numbered_df.withColumnRenamed("line", "abstract_text"))
