"""Run analogy queries against an exported model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodework.operators.similarity import answer_questions
from lodework.sources.readers import read_input
from lodework.sources.schemas import ANALOGY_QUESTIONS
from lodework.sources.vector_text import load_vectors
from lodework.sources.writers import write_table


def run_model_questions(
    spark: SparkSession, export: str, questions: str, output: str | None = None
) -> DataFrame:
    """Load a vector text export, validate it against its header and use it to answer a table of analogy questions.

    Each row includes the export's vocabulary size (``model_words``) and vector dimension (``width``). If ``output`` is
    set, the ``answers`` table is written under it.
    """
    model = load_vectors(spark, export)
    answers_df = answer_questions(
        model.vectors, read_input(spark, questions, ANALOGY_QUESTIONS)
    )
    result_df = answers_df.withColumns(
        {"model_words": lit(model.words).cast("bigint"), "width": lit(model.width)}
    )
    return write_table(result_df, output, "answers") if output else result_df
