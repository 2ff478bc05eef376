"""Text encoding with the tokenizers library, for operators that pack or store token ids."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lodework.llm.workers import (
    WordCache,
    cache_per_worker,
    to_python_list,
    read_tokenizer,
    separate_punctuation,
    to_utf8_buffer,
    iter_text_slices,
)

# Token ids are stored as binary values of this dtype, which ``numpy.frombuffer`` reads without copying.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Tests whether word-level caching is safe: a tokenizer that ignores case and whitespace and splits off punctuation
# produces the same ids for this text with or without ``pretokenize``.
_PROBE_TEXT = " It's  two,\tThree.four,) <|endoftext|>\n\n4 5.\r\n"

# Uncached words are encoded in batches, joined by a rare separator whose token id marks the word boundaries.
_WORDS_PER_CALL = 256
_SEPARATOR = "\x00"

# This encoder needs little memory beyond its word cache, so it can afford a larger cache and larger text slices.
_MEMORY_SCALE = 2


class EncodedTexts(NamedTuple):
    """A batch of encoded documents: non-text columns (``rows``), token counts (``lengths``) and flattened ``ids``."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    ids: np.ndarray


class TextEncoder:
    """Encodes texts to token ids without adding special tokens.

    If ``pretokenize`` does not change the tokenizer's output, ids are cached per word to avoid re-encoding.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache(self._encode_words, _MEMORY_SCALE)
        probe_ids, separator_ids, *word_ids = self._encode_each(
            [_PROBE_TEXT, _SEPARATOR, *pretokenize(pa.array([_PROBE_TEXT]))[0].as_py()]
        )
        self._separator = np.frombuffer(separator_ids, TOKEN_ID_DTYPE)
        self._by_word = probe_ids == b"".join(word_ids) and len(self._separator) == 1

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[EncodedTexts]:
        """Encode the ``text`` column in slices of a few megabytes, appending ``end_id`` to each document."""
        end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _MEMORY_SCALE):
                encoded = pc.binary_join_element_wise(
                    self._codes(batch["text"][row_slice]), end_bytes, b""
                )
                lengths = (
                    pc.binary_length(encoded).to_numpy().astype(np.int64)
                    // TOKEN_ID_DTYPE.itemsize
                )
                ids = np.frombuffer(encoded.buffers()[2], TOKEN_ID_DTYPE, lengths.sum())
                yield EncodedTexts(batch[row_slice].drop_columns("text"), lengths, ids)

    def _codes(self, texts: pa.Array) -> pa.BinaryArray:
        if self._by_word:
            return self._words.encode(pretokenize(texts.cast(pa.string())))
        return pa.array(self._encode_each(to_python_list(texts)), pa.binary())

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            [encoding] = self._tokenizer.encode_batch_fast(
                [f" {_SEPARATOR} ".join(chunk)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            boundaries = np.flatnonzero(ids == self._separator).tolist()
            if len(boundaries) == len(chunk) - 1:
                yield from (
                    ids[left + 1 : right].tobytes()
                    for left, right in pairwise([-1, *boundaries, len(ids)])
                )
            else:
                yield from self._encode_each(chunk)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            np.array(
                encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
            ).tobytes()
            for text in texts
        ]


def pretokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split on ASCII whitespace, lowercasing initial capitals and splitting off trailing periods and commas.

    Capitals and punctuation cause most word cache misses. Only ASCII letters that cannot be followed by a combining
    accent are modified, so Unicode normalization gives the same result.
    """
    data, offsets = to_utf8_buffer(texts)
    capitals = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    data[
        capitals[(data[capitals - 1] <= ord(" ")) & (data[capitals + 1] < 128)]
    ] += ord("a") - ord("A")
    return pc.ascii_split_whitespace(separate_punctuation(data, offsets))


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return a factory that tasks call to get the encoder. Only the driver needs access to the tokenizer JSON file."""
    return cache_per_worker(spark, TextEncoder, read_tokenizer(tokenizer_path))
