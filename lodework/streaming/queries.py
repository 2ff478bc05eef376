"""Queries that run a stream over all available input in a data directory and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from lodework.sources import schemas
from lodework.sources.readers import get_table_path
from lodework.streaming import scoring, survey, vocabulary
from lodework.workspace import generate_folder_path


def _get_table_paths(data_dir: str, *tables: schemas.TableSpec) -> list[str]:
    return [get_table_path(data_dir, table) for table in tables]


def stream_survey_pay_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated responses whose pay can be converted to USD."""
    output_dir = generate_folder_path(spark, "pay-ingest")
    input_paths = _get_table_paths(
        data_dir, schemas.SURVEY_RESPONSES, schemas.CONVERSION_RATES
    )
    survey.start_pay_ingest(spark, *input_paths, output_dir).awaitTermination()
    return survey.read_stored_responses(spark, output_dir)


def stream_gender_split_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender counts per country."""
    output_dir = generate_folder_path(spark, "gender-split")
    survey.start_gender_split(
        spark, *_get_table_paths(data_dir, schemas.SURVEY_RESPONSES), output_dir
    ).awaitTermination()
    return survey.read_current_gender_split(spark, output_dir)


def stream_daily_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response count and mean pay per submission day and gender."""
    output_dir = generate_folder_path(spark, "daily-pay")
    input_paths = _get_table_paths(
        data_dir, schemas.SURVEY_RESPONSES, schemas.CONVERSION_RATES
    )
    survey.start_daily_pay(spark, *input_paths, output_dir).awaitTermination()
    return survey.read_current_daily_pay(spark, output_dir)


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur at least five times, with their counts."""
    output_dir = generate_folder_path(spark, "word-counts")
    input_paths = _get_table_paths(
        data_dir, schemas.ABSTRACTS, schemas.STOP_WORDS, schemas.NOUN_LEMMAS
    )
    vocabulary.start_word_counts(spark, *input_paths, output_dir).awaitTermination()
    return vocabulary.read_current_vocabulary(spark, output_dir)


def stream_test_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label for each test sample, using a saved and reloaded classifier."""
    output_dir = generate_folder_path(spark, "scoring")
    input_paths = _get_table_paths(
        data_dir, schemas.TRAIN_SAMPLES, schemas.TEST_SAMPLES
    )
    scoring.start_scoring(spark, *input_paths, output_dir).awaitTermination()
    return scoring.read_predictions(spark, output_dir)
