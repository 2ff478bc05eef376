"""SentencePiece encoding by dynamic programming over prefixes, and decoding.

In BPE, a token sequence is the encoding of its text if and only if every adjacent pair of tokens is the encoding of
that pair's text. Each prefix of a word therefore has exactly one possible last token: of the pieces that end there,
the one that is compatible with the last token of the preceding prefix. A single Aho-Corasick pass fills the table of
last tokens, and backtracking through it recovers the ids. The running time is linear in the word length.
"""

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from sentencepiece import SentencePieceProcessor

from lodework.llm.columns import text_or_empty, with_struct_fields
from lodework.llm.workers import (
    WordCache,
    join_lists,
    cache_per_worker,
    to_python_list,
    read_tokenizer,
    separate_punctuation,
    slice_by_size,
    to_utf8_buffer,
    iter_text_slices,
)

SPACE_MARKER = "▁"

_PAIR_CACHE_SIZE = 1 << 17
_IDS_PER_SLICE = 1 << 19
_NO_MERGE_SCORE = -math.inf
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the sentencepiece library, without BOS or EOS ids.

    ``model_file`` must name a BPE model with byte fallback and no user-defined symbols. A null or empty text produces
    an empty array. Merges with equal scores are applied leftmost first. Each row is encoded independently, regardless
    of length or duplicates, and without a shuffle. An existing ``ids`` column is replaced.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, PieceEncoder, read_tokenizer(model_file)
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_encoder().encode(texts[rows])
            for texts in batches
            for rows in iter_text_slices(texts)
        )

    return with_struct_fields(documents, struct(encode(text_or_empty()).alias("ids")))


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null or empty array decodes to an empty string. Control ids produce no output, null and out-of-vocabulary ids
    map to the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, PieceDecoder, read_tokenizer(model_file)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slice_by_size(ids.value_lengths().to_numpy(), _IDS_PER_SLICE):
                yield get_decoder().decode(ids[rows])

    ids = coalesce(col("ids"), F.array().cast("array<int>"))
    return with_struct_fields(encoded_df, struct(decode(ids).alias("decoded")))


def round_trip_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Run the equivalent of ``encode_pieces`` then ``decode_pieces`` in one Python worker per task instead of two."""
    get_codec = cache_per_worker(
        documents.sparkSession,
        lambda proto: (PieceEncoder(proto), PieceDecoder(proto)),
        read_tokenizer(model_file),
    )

    @arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = get_codec()
        for texts in batches:
            for rows in iter_text_slices(texts):
                ids = encoder.encode(texts[rows])
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

    return with_struct_fields(documents, round_trip(text_or_empty()))


class PieceEncoder:
    """BPE encoder that uses the sentencepiece library only to load the model and normalize text."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(n): n
            for n in range(len(processor))
            if not any(check(n) for check in reserved_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)) or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                "the model must fall back on bytes, and none of its pieces may span two words"
            )

        # If no piece joins a letter to a period or comma, 'word,' can reuse the cached encoding of 'word'.
        self._marks_stand_apart = not any(
            re.search("[a-z][.,]", piece) for piece in vocab
        )
        self._scores = {
            piece: processor.get_score(token_id) for piece, token_id in vocab.items()
        }
        self._codes = {
            piece: array("i", [token_id]).tobytes() for piece, token_id in vocab.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece in vocab:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._history = lru_cache(len(vocab))(self._merge_history)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self.are_compatible)
        self._words = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            [self._model.normalize(text) for text in to_python_list(texts)], pa.string()
        )
        # A word includes its leading space markers. Normalized text has no spaces, so a space is a safe delimiter.
        delimited = pc.replace_substring(
            pc.replace_substring(normalized, SPACE_MARKER, f" {SPACE_MARKER}"),
            f"{SPACE_MARKER} ",
            SPACE_MARKER,
        )
        if self._marks_stand_apart:
            delimited = separate_punctuation(*to_utf8_buffer(delimited))
        packed_ids = self._words.encode(pc.split_pattern(delimited, " "))
        _, byte_offsets, data = packed_ids.buffers()
        id_offsets = (
            np.frombuffer(byte_offsets, np.int32, len(packed_ids) + 1)
            // np.int32().itemsize
        )
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(data, np.int32, id_offsets[-1])
        )

    def are_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these two tokens.

        ``left`` is a token, or empty if there is no preceding token. The merges of both sides are replayed in score
        order, and the pair is incompatible if a merge across the boundary would take priority.
        """
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history[-1][1] != right:
            return False
        left_step = right_step = 0
        while left:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(
                last_symbol + first_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_step += 1
            elif left_score > _NO_MERGE_SCORE:
                left_step += 1
            else:
                break
        return True

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of merging a piece's characters."""
        symbols, history = list(piece) or [""], []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NO_MERGE_SCORE:
                return history
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _encode_word(self, word: str) -> bytes:
        # last_tokens[i] is the last token of the prefix ending at i: word[i], unless a longer piece is compatible.
        # Index -1 represents the empty prefix.
        last_tokens, resolved_end = [*word, ""], None
        for end, (piece, length) in self._automaton.iter(word):
            if end != resolved_end and self._compatible(
                last_tokens[end - length], piece
            ):
                last_tokens[end], resolved_end = piece, end
        packed_ids, end = [], len(word) - 1
        while end >= 0:
            token = last_tokens[end]
            packed_ids.append(
                self._codes.get(token)
                or array("i", [self._byte_ids[byte] for byte in token.encode()])
            )
            end -= len(token)
        return b"".join(reversed(packed_ids))


class PieceDecoder:
    """Decoder that looks up the bytes of each token id and concatenates them."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)

        def id_to_bytes(token_id: int) -> bytes:
            if processor.is_byte(token_id):
                return bytes([int(processor.id_to_piece(token_id).strip("<>"), 16)])
            is_special = processor.is_control(token_id) or processor.is_unknown(
                token_id
            )
            return (
                processor.decode([token_id])
                if is_special
                else processor.id_to_piece(token_id)
            ).encode()

        self._surfaces = pa.array(map(id_to_bytes, range(len(processor))), pa.binary())
        self._unknown = processor.unk_id()
        self._added_prefix = (
            SPACE_MARKER if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        return pa.array(
            map(
                self._text,
                to_python_list(join_lists(ids, self._surfaces.take(valid_ids))),
            ),
            pa.string(),
        )

    def _text(self, raw_bytes: bytes) -> str:
        try:
            text = raw_bytes.decode()
        except UnicodeDecodeError:
            text = _UNDECODABLE_BYTE.sub(
                "�", raw_bytes.decode(errors="surrogateescape")
            )
        return text.removeprefix(self._added_prefix).replace(SPACE_MARKER, " ")
