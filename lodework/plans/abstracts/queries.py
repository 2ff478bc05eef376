"""Queries over the ``abstracts``, ``stop_words`` and ``noun_lemmas`` tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lodework.functions.text import fold_to_ascii, tokenize
from lodework.operators.contexts import count_cooccurrences, build_context_windows
from lodework.operators.sketches import heavy_hitters
from lodework.plans.baskets import run_basket_mining
from lodework.sources.documents import to_documents
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import (
    ABSTRACT_ANALOGIES,
    ABSTRACTS,
    NOUN_LEMMAS,
    STOP_WORDS,
)
from lodework.workspace import checkpoint, generate_folder_path


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_documents(load(spark, data_dir, ABSTRACTS))


def abstracts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each abstract to lowercase ASCII so that words match regardless of case and accents."""
    return _load_documents(spark, data_dir).select(
        "doc_id", fold_to_ascii(col("text")).alias("plain_text")
    )


def abstracts_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each normalized abstract into an array of word and punctuation tokens."""
    tokens_df = abstracts_normalize(spark, data_dir).select(
        "doc_id", tokenize(col("plain_text")).alias("tokens")
    )
    return tokens_df.withColumn("token_count", size("tokens"))
