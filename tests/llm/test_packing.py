import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies

from lodework.llm import queries
from lodework.llm.packing import Bin, pack_bins, pack_documents, partition
from lodework.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_pandas


def get_packed_window_sizes(sizes: list[int], num_windows: int) -> list[int]:
    return sorted(
        window.size
        for window in partition(
            [Bin(size, (i,)) for i, size in enumerate(sizes)], num_windows
        )
    )


def test_largest_differencing_matches_known_results():
    assert get_packed_window_sizes([8, 7, 6, 5, 4], 2) == [14, 16]
    assert get_packed_window_sizes([8, 7, 6, 5, 4], 3) == [8, 11, 11]


def test_largest_differencing_matches_naive_implementation():
    rng = random.Random(1)
    for num_windows in range(2, 12):
        sizes = rng.sample(range(1, 10**9), 40)
        partial_sums = [[0] * (num_windows - 1) + [size] for size in sizes]
        while len(partial_sums) > 1:
            *partial_sums, a, b = sorted(
                partial_sums, key=lambda sums: sums[-1] - sums[0]
            )
            partial_sums.append(sorted(x + y for x, y in zip(a, reversed(b))))
        assert get_packed_window_sizes(sizes, num_windows) == partial_sums[0]


@settings(database=None)
@given(strategies.lists(strategies.integers(1, 20)))
def test_each_item_is_packed_once_within_capacity(sizes):
    windows = pack_bins(sizes, 20)
    assert sorted(item for window in windows for item in window.items) == list(
        range(len(sizes))
    )
    assert all(
        0 < window.size == sum(sizes[item] for item in window.items) <= 20
        for window in windows
    )


def test_adds_windows_when_minimum_count_exceeds_capacity():
    assert len(pack_bins([11] * 10, 20)) == 10


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("lodework.llm.packing.POOL_TEXT_BYTES", 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(20_000, 1)),
        (51, "twice"),
        (51, "twice"),
        (51, "else"),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "pool", "start", "ids", "size"
    )
    sequences, repartitioned_sequences = (
        sorted(
            pack_documents(
                df, WORD_TOKENIZER, end_id=1, capacity=64, pad_id=9
            ).collect()
        )
        for df in (documents_df, documents_df.repartition(3))
    )
    assert sequences == repartitioned_sequences and len(
        {row.sequence_id for row in sequences}
    ) == len(sequences)

    piece_counts = Counter()
    for row in sequences:
        ids, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            piece_counts[
                piece.doc_id, piece.start, piece.doc_tokens, *ids[piece.offset : offset]
            ] += 1
        assert (
            row.n_tokens == offset
            and ids[offset:] == [9] * (64 - offset)
            and len(ids) == 64
        )
    expected = zip(
        rows,
        encode_with_reference_tokenizer(WORD_TOKENIZER, [text for _, text in rows], 1),
    )
    assert piece_counts == Counter(
        (row[0], start, len(ids), *ids[start : start + 64])
        for row, ids in expected
        for start in range(0, len(ids), 64)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(make_documents_df(spark, []), WORD_TOKENIZER, 1).collect() == []
    )


def test_query_packs_all_tokens_with_little_padding(spark, data):
    documents = read_pandas(data, "documents")
    pieces = queries.packed_pieces(spark, data).toPandas()
    token_ids_by_doc = dict(
        zip(
            documents.doc_id,
            encode_with_reference_tokenizer(WORD_TOKENIZER, documents.text, 1),
        )
    )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.975
