"""Utilities for processing large volumes of text in Python workers with bounded memory."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

SLICE_BYTES = 2 << 20
CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 40


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Tool], source: bytes
) -> Callable[[], Tool]:
    """Return a getter for ``factory(source)``, which is built once per Python worker and reused across its tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            # A previous job's instance and caches may still be in memory, as Python rarely collects old cycles.
            gc.collect()
            broadcast.value["tool"] = factory(broadcast.value["source"])
        return broadcast.value["tool"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by less than the size of their last element."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_slices(texts: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield row slices of about ``scale * SLICE_BYTES`` bytes of text, then release unused Arrow memory."""
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), scale * SLICE_BYTES)
    pa.default_memory_pool().release_unused()


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def join_lists(lists: pa.ListArray, values: pa.BinaryArray) -> pa.BinaryArray:
    """Concatenate ``values`` per list, given one value for each element of the flattened ``lists``."""
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), b"")


def to_utf8_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a copy of the UTF-8 bytes and their offsets: the start of each text, then the end of the last."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy(),
        offsets - offsets[0],
    )


def separate_punctuation(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Rebuild texts from ``to_utf8_buffer`` output, inserting a space before each period or comma that follows a-z."""
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    insert_idx = punctuation_idx[data[punctuation_idx - 1] - ord("a") < 26]
    buffers = (offsets + insert_idx.searchsorted(offsets)).astype(np.int32), np.insert(
        data, insert_idx, ord(" ")
    )
    return pa.StringArray.from_buffers(len(offsets) - 1, *map(pa.py_buffer, buffers))


class WordCache:
    """Encodes texts word by word and caches the results, since most words in a corpus are repeats.

    At ``scale * CACHED_WORDS`` entries, the newest are evicted first (LIFO): a word first seen late is probably rare.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], scale: int = 1
    ):
        self._encode_words = encode_words
        self._capacity = scale * CACHED_WORDS
        self._known: dict[str, bytes] = {}

    def encode(self, word_lists: pa.ListArray) -> pa.BinaryArray:
        """Return the concatenated word encodings for each list of words."""
        dict_array = word_lists.flatten().dictionary_encode()
        words = to_python_list(dict_array.dictionary)
        encodings = list(map(self._known.get, words))
        cache_misses = [i for i, encoding in enumerate(encodings) if encoding is None]
        if len(self._known) >= self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        for i, encoding in zip(
            cache_misses,
            self._encode_words([words[i] for i in cache_misses]),
            strict=True,
        ):
            encodings[i] = encoding
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = encoding
        return join_lists(
            word_lists, pa.array(encodings, pa.binary()).take(dict_array.indices)
        )
