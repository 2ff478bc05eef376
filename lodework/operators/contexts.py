"""Context windows and word co-occurrence counts. Windows are sliced from each token array to avoid a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from lodework.operators.corpus import encode_corpus, restrict_to_vocabulary
from lodework.operators.lookups import lookup_join


def build_context_windows(
    corpus: DataFrame, vocabulary: DataFrame, window_size: int
) -> DataFrame:
    """Return each in-vocabulary ``word`` of the corpus with its ``token_no`` and ordered left and right ``context``."""
    left_context = f"slice(tokens, greatest(token_no - {window_size}, 0) + 1, least(token_no, {window_size}))"
    right_context = f"slice(tokens, token_no + 2, {window_size})"
    return (
        restrict_to_vocabulary(corpus, vocabulary)
        .transform(_explode_tokens)
        .selectExpr(
            "doc_id",
            "token_no",
            "word",
            f"concat({left_context}, {right_context}) AS context",
        )
    )


def count_cooccurrences(
    corpus: DataFrame, vocabulary: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Count co-occurrences of vocabulary words within each of ``window_sizes``, in columns such as ``within_2``.

    Pairs are ordered so that ``word_a <= word_b``. They are aggregated by integer ID and decoded to words at the end.
    """
    pair_counts = (
        encode_corpus(corpus, vocabulary)
        .transform(_explode_tokens)
        .selectExpr(
            "word",
            f"posexplode(slice(tokens, token_no + 2, {max(window_sizes)})) AS (words_between, other)",
        )
        .groupBy(
            least("word", "other").alias("first_no"),
            greatest("word", "other").alias("second_no"),
        )
        .agg(
            *(
                expr(f"count_if(words_between < {size}) AS within_{size}")
                for size in window_sizes
            )
        )
    )
    for side in ("first", "second"):
        pair_counts = lookup_join(
            pair_counts,
            vocabulary.selectExpr(f"int(word_no) AS {side}_no", f"word AS {side}_word"),
            f"{side}_no",
        )
    return pair_counts.selectExpr(
        "least(first_word, second_word) AS word_a",
        "greatest(first_word, second_word) AS word_b",
        *(f"within_{size}" for size in window_sizes),
    )


def _explode_tokens(corpus: DataFrame) -> DataFrame:
    # With an inner explode, the optimiser would evaluate the token arrays a second time to filter out empty ones.
    return corpus.selectExpr(
        "*", "posexplode_outer(tokens) AS (token_no, word)"
    ).filter("token_no IS NOT NULL")
