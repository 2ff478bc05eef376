"""Jobs that run each operator on an input table and write to a new output directory. No job overwrites data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodework.llm import quality_rules
from lodework.llm.chat_format import format_conversations
from lodework.llm.embedding_dedup import group_similar_vectors
from lodework.llm.language_id import MIN_MARGIN, identify_languages, train_dictionaries
from lodework.llm.packing import pack_documents
from lodework.llm.plane_files import PlaneLayout, write_plane_files
from lodework.llm.sentence_pieces import encode_pieces
from lodework.llm.sharding import write_shuffled_shards
from lodework.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from lodework.llm.url_filter import classify_urls
from lodework.sources.readers import read_table

logger = logging.getLogger(__name__)


def run_url_filter(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Classify each page's URL and write the result with the matched terms."""
    return _write_and_reload(
        classify_urls(read_table(spark, pages).select("page_id", "url")), output
    )


def run_language_id(
    spark: SparkSession,
    documents: str,
    labelled: str,
    output: str,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Train on labelled documents, then write each document's predicted language and whether it is accepted."""
    dictionaries = train_dictionaries(read_table(spark, labelled))
    return _write_and_reload(
        identify_languages(
            _read_texts(spark, documents), dictionaries, min_margin
        ).drop("text"),
        output,
    )


def run_chat_formatting(spark: SparkSession, turns: str, output: str) -> DataFrame:
    """Write each conversation as segments with loss flags, and report its first out-of-order turn."""
    return _write_and_reload(format_conversations(read_table(spark, turns)), output)


def run_piece_encoding(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Write each document's SentencePiece ids."""
    return _write_and_reload(
        encode_pieces(_read_texts(spark, documents), model).drop("text"), output
    )


def run_quality_ledger(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Compute quality metrics once per document and report how much of the corpus each policy would retain.

    Writes three tables under ``output``: ``ledger`` (the metrics), ``ablation`` (the rule ablation of the standard
    policy) and ``policies`` (the policy comparison).
    """
    metrics = _write_and_reload(
        quality_rules.compute_quality_metrics(_read_texts(spark, documents)),
        f"{output}/ledger",
    )
    _write_and_reload(quality_rules.ablate_rules(metrics), f"{output}/ablation")
    return _write_and_reload(
        quality_rules.compare_policies(metrics), f"{output}/policies"
    )


def run_text_dedup(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Write the first document of each group of near duplicates."""
    return _write_and_reload(
        drop_near_duplicates(read_table(spark, documents), shingle_words, max_distance),
        output,
    )


def run_embedding_dedup(
    spark: SparkSession,
    embeddings: str,
    output: str,
    min_cosine: float = 0.95,
    target_recall: float = 0.999,
) -> DataFrame:
    """Write each vector's link count and duplicate group, and log the measured recall of the index."""
    groups, recall = group_similar_vectors(
        read_table(spark, embeddings), min_cosine, target_recall
    )
    logger.info("measured recall: %s", recall)
    return _write_and_reload(groups, output)


def run_packing(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Write the documents as padded sequences of token ids."""
    return _write_and_reload(
        pack_documents(
            read_table(spark, documents), tokenizer, end_id, capacity, pad_id
        ),
        output,
    )


def run_sharding(
    spark: SparkSession,
    records: str,
    shards: int,
    output: str,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Write any table in random order, as shards with equal row counts."""
    return write_shuffled_shards(read_table(spark, records), output, shards, key, seed)


def run_id_files(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    bit_planes: bool = False,
) -> DataFrame:
    """Write the documents' token ids as compressed binary files with a manifest."""
    return write_plane_files(
        read_table(spark, documents),
        output,
        tokenizer,
        end_id,
        PlaneLayout(bit_planes=bit_planes),
    )


JOBS = {
    "filter-urls": run_url_filter,
    "identify-languages": run_language_id,
    "format-chats": run_chat_formatting,
    "encode-pieces": run_piece_encoding,
    "quality-ledger": run_quality_ledger,
    "dedup-texts": run_text_dedup,
    "dedup-embeddings": run_embedding_dedup,
    "pack": run_packing,
    "shard": run_sharding,
    "write-ids": run_id_files,
}


def _read_texts(spark: SparkSession, documents: str) -> DataFrame:
    return read_table(spark, documents).select("doc_id", "text")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
