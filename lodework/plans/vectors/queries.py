"""Queries over the ``word_vectors`` and ``analogy_questions`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from lodework.plans.vectors.reuse import run_model_questions
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import ANALOGY_QUESTIONS, WORD_VECTOR_WIDTH, WORD_VECTORS
from lodework.sources.vector_text import read_vector_text, write_vector_text
from lodework.workspace import generate_folder_path


def vector_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vectors as text to the shared folder and read them back, one row per line."""
    return read_vector_text(spark, _export_vectors(spark, data_dir))


def exported_model_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the analogy questions using only the text export, and include its vocabulary size and dimension."""
    return run_model_questions(
        spark,
        _export_vectors(spark, data_dir),
        get_table_path(data_dir, ANALOGY_QUESTIONS),
    )


def _export_vectors(spark: SparkSession, data_dir: str) -> str:
    vectors_df = load(spark, data_dir, WORD_VECTORS)
    return write_vector_text(
        vectors_df,
        generate_folder_path(spark, "vector-export"),
        "word_vectors.emb",
        WORD_VECTOR_WIDTH,
    )
