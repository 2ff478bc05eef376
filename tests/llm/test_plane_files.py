import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from lodework.llm import queries
from lodework.llm.plane_files import (
    PlaneLayout,
    PlaneFileReader,
    read_plane_files,
    write_plane_files,
)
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

LONG_TEXT = generate_text(20_000, 1)


@pytest.fixture(scope="module")
def stored_file(spark, tmp_path_factory) -> bytes:
    folder = tmp_path_factory.mktemp("ids")
    manifest_df = write_plane_files(
        make_documents_df(spark, [LONG_TEXT]),
        str(folder),
        WORD_TOKENIZER,
        2,
        PlaneLayout(8192),
    )
    return (folder / manifest_df.first().file).read_bytes()


@pytest.mark.parametrize("bit_planes", [False, True])
def test_plane_split_and_join_round_trip(bit_planes):
    layout = PlaneLayout(bit_planes=bit_planes)
    ids = np.random.default_rng(1).integers(0, 2**32, 13, np.uint32)
    planes = layout.split(ids)
    assert len(planes) == layout.planes and (layout.join(planes, 13) == ids).all()
    expected_second_plane = np.packbits(ids >> 1 & 1) if bit_planes else ids >> 8 & 0xFF
    assert (planes[1] == expected_second_plane).all()


@pytest.mark.parametrize("layout", [PlaneLayout(), PlaneLayout(101, bit_planes=True)])
def test_edge_case_rows_round_trip_in_sorted_order(
    spark, tmp_path, many_partitions, layout
):
    rows = [
        (None, "no id"),
        (-4, LONG_TEXT),
        *enumerate(EDGE_CASE_TEXTS),
        (51, "else"),
        (51, "twice"),
        (51, "twice"),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df_with_ids(spark, rows[::-1]), "start", "part", "ids"
    )
    folder = tmp_path / "with space%20"
    assert (
        write_plane_files(
            documents_df, str(folder), WORD_TOKENIZER, 70_000, layout
        ).count()
        > 1
    )
    # Simulate a partially written file left behind by a lost executor.
    (folder / "part-000000-abandoned.planes").write_bytes(b"half written")

    expected_ids = encode_with_reference_tokenizer(
        WORD_TOKENIZER, [text for _, text in rows], 70_000
    )
    start_offsets = accumulate(map(len, expected_ids), initial=0)
    stored_rows = read_plane_files(spark, str(folder)).orderBy("start").collect()
    assert [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(rows, start_offsets, expected_ids)
    ]


def test_file_is_compressed_and_supports_range_reads(stored_file):
    [ids], reader = encode_with_reference_tokenizer(
        WORD_TOKENIZER, [LONG_TEXT], 2
    ), PlaneFileReader(pa.BufferReader(stored_file))
    assert len(reader) == len(ids) and len(stored_file) < 1.5 * len(ids)
    for start, stop in [
        (0, 1),
        (8191, 8193),
        (8192, 16_384),
        (5, len(ids)),
        (len(ids) - 1, len(ids)),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)


def test_corruption_is_detected_and_isolated_to_its_chunk(stored_file):
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneFileReader(pa.BufferReader(stored_file[:-1]))
    corrupted_reader = PlaneFileReader(
        pa.BufferReader(
            bytes(chain(stored_file[:500], [stored_file[500] ^ 1], stored_file[501:]))
        )
    )
    assert len(corrupted_reader.read(8192, 9000)) == 808
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.read(0, 1)


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        write_plane_files(
            make_documents_df(spark, []), str(tmp_path), WORD_TOKENIZER, 2
        ).collect()
        == []
    )
    assert read_plane_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_plane_files(
            make_documents_df(spark, ["a"]), str(tmp_path), WORD_TOKENIZER, 2
        )


def test_query_matches_reference_tokenizer(spark, data):
    documents = read_pandas(data, "documents").sort_values("doc_id")
    expected_ids = encode_with_reference_tokenizer(WORD_TOKENIZER, documents.text, 2)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids]
    expected = zip(
        documents.doc_id,
        accumulate(map(len, expected_ids), initial=0),
        map(len, expected_ids),
        checksums,
    )
    assert sorted(queries.stored_token_ids(spark, data).collect()) == list(expected)
