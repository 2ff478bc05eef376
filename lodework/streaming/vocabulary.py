"""Streaming word counts over abstracts that arrive in a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lodework.operators.corpus import (
    MIN_WORD_COUNT,
    build_lexicon,
    count_words,
    prepared_words,
)
from lodework.sources.documents import to_documents
from lodework.sources.readers import read_input, read_stream
from lodework.sources.schemas import ABSTRACTS, NOUN_LEMMAS, STOP_WORDS
from lodework.streaming.tables import read_current_rows, start_upsert_stream

WORD_COUNTS_TABLE = "word_counts"


def start_word_counts(
    spark: SparkSession,
    abstracts: str,
    stop_words: str,
    lemmas: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the count of each preprocessed word, including words below the minimum count."""
    lexicon = build_lexicon(
        read_input(spark, stop_words, STOP_WORDS),
        read_input(spark, lemmas, NOUN_LEMMAS),
    )
    words_df = prepared_words(
        to_documents(read_stream(spark, abstracts, ABSTRACTS)), lexicon
    )
    return start_upsert_stream(
        count_words(words_df), f"{output}/{WORD_COUNTS_TABLE}", ["word"], every
    )


def read_current_vocabulary(
    spark: SparkSession, output: str, min_count: int = MIN_WORD_COUNT
) -> DataFrame:
    """Return the words with at least ``min_count`` occurrences so far."""
    return read_current_rows(spark, f"{output}/{WORD_COUNTS_TABLE}", ["word"]).filter(
        col("word_count") >= min_count
    )
