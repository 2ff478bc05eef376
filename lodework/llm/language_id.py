"""Compression-based language identification (after Benedetto, Caglioti and Loreto, 2002).

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is assigned the language whose
dictionary compresses it best, and is rejected if the margin over the runner-up is too small.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lodework.functions.literals import nested_literal
from lodework.llm.columns import (
    filter_documents,
    bind_once,
    text_or_empty,
    with_struct_fields,
)
from lodework.llm.workers import to_python_list, iter_text_slices
from lodework.operators.sampling import draw

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02

# Lower levels index too few dictionary positions to match most words.
COMPRESSION_LEVEL = 6
# Compress in chunks; otherwise a long text acts as its own dictionary and masks the differences between languages.
CHUNK_BYTES = 2048
# Zstandard stores a chunk raw unless compression saves several bytes. Padding with spaces guarantees that saving.
_PADDING = b" " * 32


def train_dictionaries(
    labelled: DataFrame,
    sample_documents: int = 1_000,
    dictionary_bytes: int = 64 << 10,
    seed: int = 0,
) -> dict[str, bytes]:
    """Train a dictionary per ``lang`` from a table of ``doc_id``, ``text`` and ``lang``, most frequent language first.

    Each dictionary is built from a random sample of about ``sample_documents`` full texts and holds the words with the
    highest document frequency, up to ``dictionary_bytes``. The most frequent words come last, where back-references
    are cheapest. Rows with a null language are skipped, as are languages whose sample has no letters. Sampling hashes
    both id and text, so rows with a null or duplicate id are sampled independently. Duplicate texts count once.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    lang_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang names more than {MAX_LANGUAGES} languages")

    lang_count = nested_literal(lang_counts, "map<string, bigint>")[col("lang")]
    is_sampled = (
        pmod(xxhash64(draw("doc_id", seed, "dictionary"), "text"), lang_count)
        < sample_documents
    )
    sample = labelled.filter(is_sampled).select("lang", "text").distinct()
    words = sample.select(
        "lang", explode(array_distinct(split(_normalize_text(), " "))).alias("word")
    )
    doc_freqs = (
        words.filter(octet_length("word").between(1, CHUNK_BYTES))
        .groupBy("lang", "word")
        .count()
    )
    running_bytes = F.sum(octet_length("word") + 1).over(
        Window.partitionBy("lang").orderBy(desc("count"), "word")
    )
    top_words = doc_freqs.withColumn("filled", running_bytes).filter(
        col("filled") <= dictionary_bytes
    )
    content = expr(
        "array_join(sort_array(collect_list(struct(filled, word)), false).word, ' ')"
    )
    content_by_lang = dict(top_words.groupBy("lang").agg(content).collect())
    return {
        lang: f"{content_by_lang[lang]} ".encode()
        for lang in lang_counts
        if lang in content_by_lang
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Predict the language of each full ``text``, adding ``lang_pred``, ``score`` and ``accepted`` columns.

    The score is the best language's relative saving in compressed size over the runner-up, or 1 if there is only one
    dictionary. Ties go to the earlier dictionary, with score 0. A text that is null or has no letters is 'und' with
    score 0 and is not accepted, as is every text if there are no dictionaries. Rows are classified independently,
    including duplicates, and existing columns with the three output names are replaced.
    """
    dictionaries_broadcast = documents.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    @arrow_udf("array<bigint>")
    def sizes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = build_compressors(dictionaries_broadcast.value)
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                sizes = [
                    compressed_sizes(compressors, text)
                    for text in to_python_list(texts[row_slice])
                ]
                yield pa.array(sizes, pa.list_(pa.int64()))

    def predict_language(ranking: Column) -> Column:
        best = get(ranking, 0)
        runner_up = get(ranking, 1)
        is_classifiable = best.isNotNull() & text_or_empty().rlike(r"\p{L}")
        margin = coalesce(1 - best["size"] / runner_up["size"], lit(1.0))
        return struct(
            when(is_classifiable, languages[best["place"]])
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(is_classifiable, margin).otherwise(0.0).alias("score"),
            (is_classifiable & (margin >= min_margin)).alias("accepted"),
        )

    languages = nested_literal(list(dictionaries), "array<string>")
    candidates = transform(
        sizes_udf(_normalize_text().cast("binary")),
        lambda size, idx: struct(size.alias("size"), idx.alias("place")),
    )
    return with_struct_fields(
        documents, bind_once(sort_array(candidates), predict_language)
    )


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the documents that ``identify_languages`` accepts, with their original columns unchanged."""
    return filter_documents(
        documents,
        lambda texts: identify_languages(texts, dictionaries, min_margin),
        "accepted",
    )


def build_compressors(dictionaries: Iterable[bytes]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, all with the same parameters so that compressed sizes are comparable."""
    dictionaries = list(dictionaries)
    max_size = max(map(len, dictionaries), default=0)
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=CHUNK_BYTES, dict_size=max_size
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
        )
    return compressors


def compressed_sizes(
    compressors: Iterable[zstandard.ZstdCompressor], text: bytes
) -> list[int]:
    """Return each compressor's output size in bytes, summed over all chunks of the text. Sizes are never 0."""
    chunks = [
        text[start : start + CHUNK_BYTES] + _PADDING
        for start in range(0, max(len(text), 1), CHUNK_BYTES)
    ]
    return [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]


def _normalize_text() -> Column:
    """Return ``text`` as lowercase words surrounded by single spaces. Digits and punctuation carry no signal."""
    return regexp_replace(
        concat(lit(" "), lower(text_or_empty()), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
