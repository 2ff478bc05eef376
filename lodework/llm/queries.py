"""Queries that run the operators with their production settings on the corpus tables in a data directory.

Texts, token ids and files are summarized as counts and checksums, so that results can be compared row by row across
runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, inline, lit, octet_length

from lodework.llm import quality_rules
from lodework.llm.chat_format import audit_conversations, format_conversations
from lodework.llm.columns import text_or_empty
from lodework.llm.embedding_dedup import group_similar_vectors
from lodework.llm.language_id import identify_languages, train_dictionaries
from lodework.llm.packing import pack_documents
from lodework.llm.plane_files import read_plane_files, write_plane_files
from lodework.llm.sentence_pieces import round_trip_pieces
from lodework.llm.sharding import write_shuffled_shards
from lodework.llm.simhash import group_near_duplicates
from lodework.llm.tables import read_corpus_table, repartition_documents
from lodework.llm.token_ids import TOKEN_ID_DTYPE
from lodework.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from lodework.workspace import generate_folder_path, stage_as_parquet

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 1
STORED_END_ID = 2
NUM_SHARDS = 24


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_documents(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    dictionaries = train_dictionaries(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), dictionaries)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and summarize the turns and training text parsed back from the result."""
    return audit_conversations(format_conversations(turns))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    return round_trip_pieces(_read_texts(spark, data_dir), PIECE_MODEL).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's staged quality metrics, evaluated against the base and standard policies."""
    metrics_df = stage_as_parquet(
        quality_rules.compute_quality_metrics(_read_texts(spark, data_dir))
    )
    evaluated = quality_rules.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality_rules.passes(quality_rules.BASE_POLICY)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that fail each quality rule, and those that fail no other enforced rule."""
    return quality_rules.ablate_rules(
        quality_rules.compute_quality_metrics(_read_texts(spark, data_dir))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group and the measured recall of the index."""
    groups, recall = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("measured_recall", lit(recall).cast("double"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed sequences, with a checksum of the ids stored there."""
    sequences = pack_documents(
        _read_texts(spark, data_dir), WORD_TOKENIZER, PACKED_END_ID, SEQUENCE_TOKENS
    )
    segment_ids_sql = f"substring(ids, {TOKEN_ID_DTYPE.itemsize} * offset + 1, {TOKEN_ID_DTYPE.itemsize} * length)"
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({segment_ids_sql}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by row count to the shared directory and read back each document's shard and slot."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_shuffled_shards(
        documents, generate_folder_path(spark, "shards"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plane files to the shared directory and read back each document's offset, token count and checksum."""
    output_dir = generate_folder_path(spark, "token-ids")
    write_plane_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        WORD_TOKENIZER,
        STORED_END_ID,
    )
    return read_plane_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
