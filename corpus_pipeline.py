"""Build packed training sequences from raw documents: quality filter, language filter, near-deduplication, packing.

Each stage takes the session, the previous stage's output and the data directory. Its result is staged as Parquet in
the shared directory, so losing an executor never forces an earlier stage to be recomputed. No stage truncates text,
and empty input gives empty output. All stages but the last pass every input column through unchanged, whatever its name.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodework.llm.language_id import drop_unidentified, train_dictionaries
from lodework.llm.packing import pack_documents
from lodework.llm.quality_rules import drop_low_quality
from lodework.llm.queries import PACKED_END_ID, SEQUENCE_TOKENS, WORD_TOKENIZER
from lodework.llm.simhash import drop_near_duplicates
from lodework.llm.tables import read_corpus_table, repartition_documents
from lodework.session import build_session
from lodework.workspace import stage_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the default quality rules.

    Null and empty texts are dropped as too short. Rule thresholds are inclusive, and duplicate rows are preserved.
    """
    return drop_low_quality(repartition_documents(docs))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents confidently identified as one of the languages found in the labelled documents.

    A null ``lang`` only excludes a document from training. Texts without letters are dropped, as are those where two
    languages tie or nearly tie. If no document is labelled, all are dropped. Duplicate rows are preserved.
    """
    return drop_unidentified(repartition_documents(docs), train_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using SimHash on four-word shingles and Hamming distance <= 4.

    The smallest ``doc_id`` is kept, nulls last. Duplicate rows collapse to one, as do null or empty texts.
    """
    return drop_near_duplicates(
        repartition_documents(docs), shingle_words=4, max_distance=4
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into padded sequences of token ids, each with the list of document chunks it contains.

    A null or empty text yields only the end token id, a null ``doc_id`` stays null, duplicate rows are each packed,
    and chunks of equal length are placed in ``doc_id`` order.
    """
    return pack_documents(
        repartition_documents(docs), WORD_TOKENIZER, PACKED_END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
