import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from lodework.sources import schemas
from lodework.sources.csv_files import read_csv_inferred
from lodework.sources.documents import read_documents
from lodework.sources.readers import create_dataframe, load, read_input
from lodework.sources.uploads import ingest_records
from lodework.sources.vector_text import (
    inspect_vector_text,
    load_vectors,
    read_vector_text,
    write_vector_text,
)
from lodework.sources.writers import write_catalog_table, write_csv
from tests.support import assert_same_rows, read_pandas, to_sorted_rows


def test_csv_round_trip_preserves_quotes_spaces_and_line_breaks(
    spark, awkward_data, tmp_path
):
    responses = load(spark, awkward_data, schemas.SURVEY_RESPONSES)
    assert_same_rows(
        write_csv(responses.repartition(3), str(tmp_path), "responses"), responses
    )
    assert_same_rows(
        read_input(spark, str(tmp_path / "responses"), schemas.SURVEY_RESPONSES),
        responses,
    )


def test_csv_columns_are_resolved_by_header_in_any_order(spark, tmp_path):
    path = tmp_path / "responses.csv"
    path.write_text(
        "Age,Extra,GenderSelect,Country,CurrentJobTitleSelect,CompensationAmount,CompensationCurrency\n"
        '27.0,x,Male,NA,"a, ""b""\\","1,250",\n'
        "old,x,,,,,USD\n"
    )
    rows = read_input(spark, str(path), schemas.SURVEY_RESPONSES).collect()
    assert [row[:7] for row in rows] == [
        (None, "Male", "NA", 27, 'a, "b"\\', "1,250", None),
        (*[None] * 6, "USD"),
    ]


def test_schema_inference_handles_multiple_null_markers(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    path = tmp_path / "games.csv"
    path.write_text(
        "rank,year,sales (m.),code,blank\n"
        + '1,N/A,"2",7,\n2,NA,0.5,8,NA\n' * 50
        + "3,2006,,x,\n"
    )
    games = read_csv_inferred(spark, str(path))
    assert [sql_type for _, sql_type in games.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert to_sorted_rows(games.distinct()) == [
        (1, None, 2, "7", None),
        (2, None, 0.5, "8", None),
        (3, 2006, None, "x", None),
    ]
    assert games.rdd.getNumPartitions() > 1


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("originCountry,exchangeRate\nEUR,1.2\n")
    (tmp_path / "b.csv").write_text("exchangeRate,originCountry\n1.0,USD\n")
    with pytest.raises(ValueError, match="share one well-formed header"):
        read_input(spark, str(tmp_path), schemas.CONVERSION_RATES)


def test_read_documents_assigns_sequential_ids_to_lines(
    spark, tmp_path, many_partitions
):
    (tmp_path / "a.txt").write_text("first\n\nthird\n")
    (tmp_path / "b.txt").write_text("the fourth, in a larger file")
    expected = ["first", "", "third", "the fourth, in a larger file"]
    assert to_sorted_rows(read_documents(spark, str(tmp_path))) == list(
        enumerate(expected, start=1)
    )


def test_missing_column_raises_error(spark, small_data):
    load(spark, small_data, schemas.GAME_SALES).drop("genre").createOrReplaceTempView(
        "without_genre"
    )
    with pytest.raises(ValueError, match="genre"):
        read_input(spark, "table:without_genre", schemas.GAME_SALES)


def test_write_catalog_table_overwrites_previous_run(spark, tmp_path):
    def write_rows(subdir: str, *rows: tuple) -> list[tuple]:
        df = create_dataframe(spark, rows, "name string, amount bigint")
        column_types = {"name": "VARCHAR(3)", "amount": "BIGINT"}
        return to_sorted_rows(
            write_catalog_table(
                df, os.path.relpath(tmp_path / subdir), "amounts", column_types
            )
        )

    assert write_rows("first", ("a", 1), ("old", 2)) == [("a", 1), ("old", 2)]
    assert write_rows("first", ("a", 3)) == [("a", 3)]
    spark.sql("DROP TABLE amounts")
    assert write_rows("first", ("b", 4)) == [("b", 4)]
    assert write_rows("second run", ("c", 5)) == [("c", 5)]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "first/amounts"))) == [
        ("b", 4)
    ]
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        write_rows("second run", ("long", 6))


def test_write_catalog_table_does_not_overwrite_unowned_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("theirs")
    with pytest.raises(ValueError, match="someone else"):
        write_catalog_table(spark.range(1), str(tmp_path), "theirs", {"id": "BIGINT"})
    assert spark.table("theirs").count() == 3


def test_ingest_quarantines_malformed_records_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    records = load(spark, awkward_data, schemas.CSV_RECORDS).where("feed = 'games'")
    for _ in range(2):
        status_counts = (
            ingest_records(records, schemas.GAME_SALES, str(tmp_path))
            .groupBy("status")
            .count()
        )
        assert to_sorted_rows(status_counts) == [("malformed", 1), ("ok", 4)]
    quarantine = spark.read.parquet(str(tmp_path / "game_sales_quarantine")).drop(
        "record_id"
    )
    assert to_sorted_rows(quarantine) == [("c.csv", 4, "1,2,3")]


@pytest.mark.parametrize(
    "condition",
    ["file_name IN ('a.csv', 'c.csv')", "file_name = 'a.csv' AND record_no > 0"],
)
def test_ingest_rejects_invalid_or_missing_header(
    spark, awkward_data, tmp_path, condition
):
    records = load(spark, awkward_data, schemas.CSV_RECORDS).where(condition)
    with pytest.raises(ValueError, match=r"\['a.csv'\]"):
        ingest_records(records, schemas.GAME_SALES, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_export_part_files_concatenate_into_valid_file(
    spark, data, tmp_path, many_partitions, settings
):
    vectors = load(spark, data, schemas.WORD_VECTORS)
    write_vector_text(vectors.limit(3), str(tmp_path), "export")
    path = write_vector_text(vectors, str(tmp_path), "export")
    part_files = sorted(Path(path).glob("part-*"))
    header, *lines = "".join(
        part_file.read_text("utf-8") for part_file in part_files
    ).splitlines()
    expected = read_pandas(data, "word_vectors").sort_values(
        ["word_count", "word"], ascending=[False, True]
    )

    assert len(part_files) > 1
    assert header == f"{len(expected)} 64"
    assert [line.split(" ")[0] for line in lines] == list(expected.word)
    assert np.array_equal(
        np.float32([line.split(" ")[1:] for line in lines]),
        np.stack(expected.embedding),
    )

    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    assert [row[1] for row in to_sorted_rows(read_vector_text(spark, path))] == [
        str(len(expected)),
        *expected.word,
    ]
    assert to_sorted_rows(inspect_vector_text(spark, path)) == [
        (len(expected), 64, len(expected) + 1)
    ]


@pytest.mark.parametrize(
    "row, problem",
    [(("b", 1, [1.0]), "width"), (("b c", 1, [1.0, 2.0]), "white space")],
)
def test_export_rejects_invalid_vectors(spark, tmp_path, row, problem):
    vectors = create_dataframe(
        spark, [("a", 1, [1.0, 2.0]), row], schemas.WORD_VECTORS.ddl
    )
    with pytest.raises(ValueError, match=problem):
        write_vector_text(vectors, str(tmp_path), "export")


def test_load_vectors_reads_single_file_or_part_files(spark, tmp_path):
    parts = ["", "3 1\n7 1\n", "Éa -1.5e-3 \néa 0\n"]
    (tmp_path / "pieces").mkdir()
    for index, part in enumerate(parts):
        (tmp_path / f"pieces/{index}").write_text(part)
    (tmp_path / "whole").write_text("".join(parts))
    for name in ("pieces", "whole"):
        vectors, *shape = load_vectors(spark, str(tmp_path / name))
        assert shape == [3, 1] and to_sorted_rows(vectors) == [
            ("7", [1]),
            ("Éa", [np.float32(-0.0015)]),
            ("éa", [0]),
        ]


# These exports are intentionally malformed.
@pytest.mark.parametrize(
    "text, problem",
    [
        ("", "header"),
        ("a 1 2\n", "header"),
        ("2 2\na 1 2\n", "holds 1 words"),
        ("2 2\na 1 2\nb 1\n", "'b' lacks"),
        ("1 2\na 1 2\n\n", "'' lacks"),
        ("2 2\na 1 2\na 3 4\n", "'a' comes twice"),
        *(
            (f"1 2\na 1 {value}\n", "unreadable")
            for value in ("NaN", "1f", "1e99", "1.2.3")
        ),
    ],
)
def test_load_vectors_rejects_malformed_export(spark, tmp_path, text, problem):
    (tmp_path / "export").write_text(text)
    with pytest.raises(ValueError, match=problem):
        load_vectors(spark, str(tmp_path / "export"))
