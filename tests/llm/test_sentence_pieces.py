import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from lodework.llm import queries
from lodework.llm.queries import PIECE_MODEL
from lodework.llm.sentence_pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from lodework.llm.workers import read_tokenizer
from lodework.sources.readers import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_pandas


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))


@pytest.fixture(scope="module")
def table():
    return PieceEncoder(read_tokenizer(PIECE_MODEL))


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.text() | strategies.text(" ▁a-=\n", max_size=70), min_size=1
    )
)
def test_encode_matches_sentencepiece_on_arbitrary_text(table, library, texts):
    assert table.encode(pa.array(texts, pa.string())).to_pylist() == library.encode(
        texts
    )


def test_encode_matches_sentencepiece_on_vocabulary_pieces_and_tied_scores(
    table, library, monkeypatch
):
    monkeypatch.setattr("lodework.llm.workers.CACHED_WORDS", 100)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([1000, 32_000])], k=5))
        for _ in range(20_000)
    ]
    repetitive_texts = [
        f"x{unit * length}y" for unit in (" ", "-", "ab", ".") for length in range(80)
    ]
    for texts in (pieces, random_texts, repetitive_texts):
        assert table.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_handles_edge_case_texts(spark, library, monkeypatch):
    monkeypatch.setattr("lodework.llm.workers.SLICE_BYTES", 50)
    monkeypatch.setattr("lodework.llm.sentence_pieces._IDS_PER_SLICE", 20)
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1), "unbroken" * 20_000]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts), "IDS", "decoded"
    ).coalesce(1)
    rows = (
        decode_pieces(encode_pieces(documents_df, PIECE_MODEL), PIECE_MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == library.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        library.decode(row.ids) if row.ids else "" for row in rows
    ]
    assert (
        round_trip_pieces(documents_df, PIECE_MODEL).orderBy("doc_id").collect() == rows
    )


def test_decode_handles_special_and_invalid_ids(spark, library):
    # Synthetic sequences covering invalid UTF-8, control IDs and the unknown piece.
    id_lists = [
        [1, 415, 2],
        [0, 415],
        [3 + 0xE2, 3 + 0x82, 415, 3 + 0xFF],
        [3 + 0x20, 415],
    ]
    encoded_df = create_dataframe(
        spark,
        [(ids,) for ids in (*id_lists, None, [None, -5, 10**6])],
        "ids array<int>",
    )
    decoded = [row.decoded for row in decode_pieces(encoded_df, PIECE_MODEL).collect()]
    assert decoded == [*library.decode(id_lists), "", library.decode([0, 0, 0])]


def test_round_trip_handles_empty_input(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )


def test_round_trip_query_matches_sentencepiece(spark, data, library):
    def compute_expected_row(text: str) -> tuple:
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    documents = read_pandas(data, "documents")
    result_df = queries.piece_round_trips(spark, data)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert {row[0]: row[1:] for row in result_df.collect()} == dict(
        zip(documents.doc_id, map(compute_expected_row, documents.text))
    )
