"""Read and write the word2vec text format: a vocabulary size and dimension header, then one word and vector per line.

An export is a directory of part files that form one such file when concatenated in name order, so executors can write
it in parallel.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct

from lodework.operators.batches import slice_batches
from lodework.operators.ranking import with_row_number
from lodework.sources.files import read_lines
from lodework.workspace import checkpoint

_LINES_PER_BATCH = 256
_HEADER_PATTERN = r"\A[0-9]{1,18} [0-9]{1,6}\z"
# Match a word followed only by plain numeric characters. A cast alone would also accept 'NaN' and '1f'.
_VECTOR_LINE_PATTERN = r"\A[^ ]++ [-+.0-9eE ]++\z"


class LoadedVectors(NamedTuple):
    """An export's ``word`` and ``embedding`` rows, with its vocabulary size and vector dimension."""

    vectors: DataFrame
    words: int
    width: int


def write_vector_text(
    vectors_df: DataFrame, output_dir: str, name: str, dim_if_empty: int = 0
) -> str:
    """Export each ``word`` and ``embedding`` in descending ``word_count`` order and return the export path.

    Floats round-trip exactly. Raises ``ValueError``, leaving any existing export intact, if the vector dimensions
    differ or a word is empty or contains whitespace.
    """
    vocab_size, min_dim, max_dim, invalid_word = vectors_df.selectExpr(
        "count(*)",
        "min(size(embedding))",
        "max(size(embedding))",
        r"min(word) FILTER (WHERE word RLIKE r'\s|^$')",
    ).first()
    if min_dim != max_dim:
        raise ValueError(f"vectors differ in width, from {min_dim} to {max_dim}")
    if invalid_word is not None:
        raise ValueError(f"the word {invalid_word!r} is empty or holds white space")

    header_df = vectors_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS section",
        f"'{vocab_size} {max_dim if vocab_size else dim_if_empty}' AS word",
    )
    body_df = vectors_df.selectExpr("1 AS section", "word", "word_count", "embedding")
    # Sort before formatting, since binary floats are a third of the size of their text form.
    sorted_df = body_df.unionByName(header_df, allowMissingColumns=True).orderBy(
        "section", desc("word_count"), "word"
    )
    lines_df = sorted_df.select("word", "embedding").mapInArrow(
        _format_vector_lines, "line string"
    )
    path = f"{output_dir}/{name}"
    lines_df.write.mode("overwrite").text(path)
    return path


def load_vectors(spark: SparkSession, path: str) -> LoadedVectors:
    """Load and validate word vectors from a single file, or from part files in name order.

    Raises ``ValueError`` if the header is missing or does not match the vocabulary size or a vector's dimension, if a
    number is unparseable or out of range, or if a word is duplicated.
    """
    lines_df = read_lines(spark, path).selectExpr(
        "place", "rtrim(line) AS line", "split(rtrim(line), ' ') AS fields"
    )
    parsed_df = checkpoint(
        lines_df.select(
            "place",
            expr("fields[0] AS word"),
            expr(
                "try_cast(slice(fields, 2, size(fields)) AS array<float>) AS embedding"
            ),
            col("line").rlike(_HEADER_PATTERN).alias("like_header"),
            col("line").rlike(_VECTOR_LINE_PATTERN).alias("plain"),
        )
    )
    header = parsed_df.orderBy("place").first()
    if header is None or not header.like_header:
        raise ValueError(
            f"{path} does not start with a header of its number of words and their width"
        )
    vocab_size = int(header.word)
    dim = int(header.embedding[0])

    body_df = parsed_df.filter(
        parsed_df.place
        != struct(*map(lit, header.place)).cast(parsed_df.schema["place"].dataType)
    )
    is_parseable_sql = (
        "plain AND forall(embedding, number -> abs(number) < float('inf')) IS TRUE"
    )
    word_checks_df = body_df.groupBy("word").agg(
        expr("count(*) AS lines"),
        expr(f"bool_and(size(embedding) = {dim}) AS fitting"),
        expr(f"bool_and({is_parseable_sql}) AS readable"),
    )
    errors_by_condition = {
        "NOT fitting": f"lacks the header's width of {dim}",
        "NOT readable": "has an unreadable number",
        "lines > 1": "comes twice",
    }
    invalid_word_exprs = (
        f"min(word) FILTER (WHERE {condition})" for condition in errors_by_condition
    )
    actual_size, *invalid_words = word_checks_df.selectExpr(
        "zeroifnull(sum(lines))", *invalid_word_exprs
    ).first()
    for word, error_message in zip(invalid_words, errors_by_condition.values()):
        if word is not None:
            raise ValueError(f"in {path}, the word {word!r} {error_message}")
    if actual_size != vocab_size:
        raise ValueError(
            f"{path} holds {actual_size:,} words, but its header says {vocab_size:,}"
        )
    return LoadedVectors(body_df.select("word", "embedding"), vocab_size, dim)


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of an export as a 0-based ``line_no``, its ``first_field`` and the other fields as ``numbers``."""
    fields_df = read_lines(spark, path).selectExpr(
        "place", "split(line, ' ') AS fields"
    )
    parsed_df = fields_df.selectExpr(
        "place",
        "fields[0] AS first_field",
        "CAST(slice(fields, 2, size(fields)) AS array<float>) AS numbers",
    )
    return with_row_number(parsed_df, ["place"], "line_no", start=0).select(
        "line_no", "first_field", "numbers"
    )


def inspect_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the export header's ``words`` and ``width`` and the actual line count, ``file_lines``."""
    lines_df = read_lines(spark, path).selectExpr(
        "place", "substring_index(line, ' ', 2) AS start"
    )
    return lines_df.selectExpr(
        "split(min_by(start, place), ' ') AS header", "count(*) AS file_lines"
    ).selectExpr("bigint(header[0]) AS words", "int(header[1]) AS width", "file_lines")


def _format_vector_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format each word and its embedding as a line of text.

    Float formatting dominates export time, so values are dictionary-encoded to format each distinct one once per batch.
    """
    for batch in slice_batches(batches, _LINES_PER_BATCH):
        words, embeddings = batch.columns
        encoded_values = embeddings.flatten().dictionary_encode()
        formatted_values = encoded_values.dictionary.cast(pa.string()).take(
            encoded_values.indices
        )
        fields = pa.ListArray.from_arrays(
            pc.subtract(embeddings.offsets, embeddings.offsets[0]), formatted_values
        )
        lines = pc.binary_join_element_wise(words, pc.binary_join(fields, " "), " ")
        yield pa.record_batch({"line": pc.ascii_rtrim(lines, " ")})
