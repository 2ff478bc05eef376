"""Test that splitting raw CSV files into records drops no lines. All malformed records here are synthetic."""

import random
import re

import pytest

from lodework.plans.uploads.ingest import run_ingest, run_record_cutting
from lodework.sources import schemas
from lodework.sources.csv_records import cut_records
from lodework.sources.readers import read_input
from tests.support import read_pandas, to_sorted_rows

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
GAMES_HEADER = ",".join(schemas.GAME_SALES.headers.values())


def brute_force_split_records(file_name: str, content: str) -> list[tuple]:
    """Match a possibly multiline record at each unconsumed line, marking the line malformed if none matches."""
    header, *lines = content.removesuffix("\n").split("\n")
    record_pattern = re.compile(
        ",".join([FIELD_PATTERN] * len(header.split(","))) + "\n"
    )
    body = "".join(f"{line}\n" for line in lines)
    rows = []
    line_no = 2
    position = 0
    while position < len(body):
        match = record_pattern.match(body, position)
        text = match[0][:-1] if match else lines[line_no - 2]
        rows.append(
            (
                file_name,
                line_no,
                line_no + text.count("\n"),
                "ok" if match else "malformed",
                text,
            )
        )
        line_no = rows[-1][2] + 1
        position = position + len(text) + 1
    return rows


@pytest.mark.parametrize("stretch_lines, split_bytes", [(3, 1000), (100_000, 1 << 27)])
def test_records_are_independent_of_file_partitioning(
    spark, tmp_path, monkeypatch, settings, stretch_lines, split_bytes
):
    monkeypatch.setattr("lodework.sources.csv_records.STRETCH_LINES", stretch_lines)
    monkeypatch.setattr("lodework.operators.lookups.MAX_BROADCAST_ROWS", stretch_lines)
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    sample_lines = [
        "a,b,c",
        'a,"b',
        'x",c',
        '","',
        '",',
        ',"',
        ',,"',
        '"',
        "",
        "é",
        'a,b,"c""d"',
        'a"b',
        "a,b,c\r",
        'x""',
    ]
    rng = random.Random(1)
    files = {
        name: "\n".join(["h1,h2,h3", *rng.choices(sample_lines, k=1200), "end"])
        for name in ("a.csv", "b +%20é.csv")
    }
    files |= {
        "header only.csv": "h\n",
        "one column.csv": "h\n" + '"\n' * 11,
        "long.csv": 'h\n"' + "x\n" * 20 + '"\n',
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content.encode())

    expected = sorted(
        row
        for name, content in files.items()
        for row in brute_force_split_records(name, content)
    )
    assert (
        sum(last_line > first_line for _, first_line, last_line, *_ in expected) > 100
    )
    for _ in range(2):
        assert (
            to_sorted_rows(
                run_record_cutting(
                    spark, str(tmp_path / "files"), str(tmp_path / "output")
                )
            )
            == expected
        )


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    (tmp_path / "large.csv").write_text(
        "a,b\n" + "".join(f'{i},"two\nlines"\n' for i in range(5000))
    )
    records = cut_records(spark, str(tmp_path / "large.csv"))
    assert len(records.inputFiles()) >= 8
    counts = records.groupBy("file_name", "status").count()
    assert to_sorted_rows(counts) == [
        ("large.csv", "header", 1),
        ("large.csv", "ok", 5000),
    ]


@pytest.mark.parametrize(
    "broken",
    [
        '9,"Open,DS,2001,Action,Big,1,1,1,1,4',
        '9,A,DS,2001,Action,Big,1,1,1,1,"4',
        "9" + ",x" * 11,
        "9" + ",x" * 9,
    ],
    ids=[
        "open quote in the middle",
        "open quote at the end",
        "a field too many",
        "a field too few",
    ],
)
def test_malformed_record_fails_read_and_is_quarantined_by_ingest(
    spark, tmp_path, broken
):
    lines = [
        broken if rank == 9 else f"{rank},Name,DS,2001,Action,Big,1,1,1,1,4"
        for rank in range(1000)
    ]
    path = tmp_path / "games.csv"
    path.write_text("\n".join([GAMES_HEADER, *lines]))
    with pytest.raises(ValueError, match="1 in all, first at games.csv:11$"):
        read_input(spark, str(path), schemas.GAME_SALES)

    run_ingest(spark, str(path), "games", str(tmp_path))
    assert (
        read_input(spark, str(tmp_path / "game_sales"), schemas.GAME_SALES).count()
        == 999
    )
    quarantine = spark.read.parquet(str(tmp_path / "game_sales_quarantine")).drop(
        "record_id"
    )
    assert to_sorted_rows(quarantine) == [("games.csv", 10, broken)]


def test_handles_bom_crlf_and_blank_lines(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(
        '\ufefforiginCountry,exchangeRate\r\n"a\r\nb",2\r\n\r\nc,"3"\r\n'.encode()
    )
    assert to_sorted_rows(
        read_input(spark, str(tmp_path), schemas.CONVERSION_RATES)
    ) == [("a\r\nb", 2), ("c", 3)]


def test_sample_upload_records_match_brute_force_split(spark, data, tmp_path):
    expected = []
    for name, upload in (
        read_pandas(data, "csv_records").sort_values("record_no").groupby("file_name")
    ):
        name = name.replace("/", " ")
        content = "".join(upload.raw_record + "\n")
        (tmp_path / name).write_bytes(content.encode())
        expected += brute_force_split_records(name, content)
    assert to_sorted_rows(
        cut_records(spark, str(tmp_path)).where("status != 'header'")
    ) == sorted(expected)
