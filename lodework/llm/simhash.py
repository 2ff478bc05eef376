"""Near-duplicate document detection with SimHash (Charikar, 2002).

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the similarity search, so
exact copies of a text add nothing to the search cost.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from lodework.llm.columns import text_or_empty
from lodework.llm.components import connected_components, assign_component_ids
from lodework.llm.vantage_trees import FINGERPRINT_BITS, link_fingerprints
from lodework.llm.workers import to_python_list, iter_text_slices
from lodework.operators.lookups import salted_join
from lodework.workspace import stage_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed SimHash fingerprint of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased and words
    are split on ASCII whitespace. A text with fewer than ``shingle_words`` words is treated as a single shingle, and
    a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``simhash`` to a text column, which must not contain nulls."""

    @arrow_udf("bigint")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts):
                yield pa.array(
                    [
                        simhash(text, shingle_words)
                        for text in to_python_list(texts[rows])
                    ],
                    pa.int64(),
                )

    return compute_fingerprints(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its full ``text``, and its ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``; the search
    is exact. ``component_id`` is the smallest non-null ``doc_id`` in the connected component, or null if there is
    none. Null and empty texts have fingerprint 0 and are linked like any other text. Duplicate rows are preserved,
    other columns are ignored, and empty input produces no rows.
    """
    fingerprints = stage_as_parquet(
        documents.select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    linked = assign_component_ids(
        distinct_fingerprints.join(roots.hint("merge"), "fingerprint"), "first_id"
    )
    labels = distinct_fingerprints.join(
        linked.select("fingerprint", "component_id").hint("merge"),
        "fingerprint",
        "left",
    )
    component_ids = labels.selectExpr(
        "fingerprint", "coalesce(component_id, first_id) AS component_id"
    )
    return salted_join(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by ``group_near_duplicates``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by a hash of the text.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    # Staged keys are read back with nullable fields. Casting to that type up front avoids a second shuffle.
    row_key = row_key.cast(documents.select(row_key).schema.toNullable()[0].dataType)
    keyed_rows = documents.select(
        row_key.alias("doc_id"), "text", struct("*").alias("row")
    )
    canonical_ids = (
        group_near_duplicates(keyed_rows, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = keyed_rows.drop("text").dropDuplicates(["doc_id"])
    return deduplicated.join(
        canonical_ids.distinct().hint("merge"), "doc_id", "semi"
    ).select("row.*")
