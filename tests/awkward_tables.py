"""Small edge-case datasets for the tests. All rows, including the deliberately malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodework.plans.survey.responses import GENDERS
from lodework.sources import schemas
from lodework.sources.schemas import TableSpec

ALL_TABLES = [table for table in vars(schemas).values() if isinstance(table, TableSpec)]

EDGE_CASE_AMOUNTS = [
    *(
        "1,250",
        "12.7",
        "61000.",
        " 64,000 ",
        "+7",
        "007",
        "9,999,999,999",
        "1,2,3",
        ", 5 ,",
        "0",
        "-0.5",
        "-99",
    ),
    *(
        None,
        "-",
        "1e5",
        "70k",
        ".5",
        "1.2.3",
        "48 000",
        "12\n",
        "\t12",
        " 12",
        "١٢٣",
        "9" * 19,
        ",",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "Straße Café STRAẞE Café İstanbul Kelvin Œuvre ÆON Łódź Đà ﬁlm ΑΒΓΜ αβγμ µ ǣ ά ≠ ΟΔΟΣ",
    "zq-6 (2.5%). a/b a--b -a- 1.2.3 1..2 a.5 5.a 3.-4 ±5 – ‘x’ “y” 😀😀 漢字 no break \x00\x1f\x7f",
    "with dna cells cells mice data those axes geese " * 3,
    "cell",
    "study studies boxes virus viruses viruse branch branches woman women",
    "link-" * 6000 + "end",
    "cells mouse protein enzyme " * 700,
]


def write_table(path: Path, table: TableSpec, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_folder(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path. Tables with no rows given are written empty."""
    for table in ALL_TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "survey_responses": _responses(rng),
        "conversion_rates": [
            ("USD", 1.0),
            ("EUR", 1.25),
            ("YEN", 0.0078125),
            ("IDLE", 3.0),
        ],
        "game_sales": _make_game_rows(rng),
        "csv_records": _make_csv_records(),
        "train_samples": [
            (sample_id, *row) for sample_id, row in enumerate(_samples(90, seed=1))
        ],
        "test_samples": [
            (sample_id, *row[:-1]) for sample_id, row in enumerate(_samples(30, seed=2))
        ],
        "submission_template": [(sample_id,) for sample_id in range(3, 34)],
        "abstracts": list(enumerate(EDGE_CASE_TEXTS * 2)),
        "stop_words": [("with",), ("those",), ("those",), ("data",)],
        "noun_lemmas": [
            *(
                ("cells", "cell"),
                ("mice", "mouse"),
                ("mouse", "rodent"),
                ("data", "datum"),
            ),
            *(("axes", "axis"), ("axes", "axe"), ("geese", "with"), ("geese", "zzzz")),
        ],
        "word_vectors": _make_vector_rows(),
        "analogy_questions": [
            (1, ["w1", "w2"], ["w3"]),
            (2, [], []),
            (3, ["w1"], ["w1"]),
            (4, ["w1", "w1"], ["w2"]),
            (5, ["zero", "w1"], []),
            (6, ["nope", "W1"], ["émigré"]),
            (7, [], ["w4"]),
            (8, ["twin03"], []),
            (9, ["twin01"], ["twin02"]),
        ],
    }


def make_null_rows() -> dict[str, list[tuple]]:
    """Return rows for each table with nulls in every nullable column."""
    return {
        "survey_responses": [(1, *[None] * 10)] * 2,
        "conversion_rates": [("Unmentioned", 2.0)],
        "game_sales": [(rank, *[None] * 10) for rank in (1, 2, 3)],
        "csv_records": [record for record in _make_csv_records() if record[3] == 0],
        "train_samples": [
            (1, *[None] * 32, 4),
            (2, *[None] * 32, 4),
            (3, *[None] * 32, -1),
        ],
        "test_samples": [(1, *[None] * 32)],
        "submission_template": [(1,), (2,)],
        "abstracts": [(1, None)],
        "word_vectors": [("zero", 1, [0.0] * 64), ("only", 1, [1.0] * 64)],
        "analogy_questions": [(1, ["only"], []), (2, ["zero"], [])],
    }


def _responses(rng: random.Random) -> list[tuple]:
    base_time = datetime(2024, 3, 9, 23, 30, tzinfo=UTC)
    rows = [
        (
            response_id,
            rng.choice(
                [
                    *GENDERS.values(),
                    "Male",
                    "Male",
                    "male",
                    "Female ",
                    "Unmentioned",
                    None,
                ]
            ),
            rng.choice(
                [
                    "United States",
                    "United States",
                    "united states",
                    "Åland, the",
                    "Zed",
                    "ｚ",
                    "😀",
                    None,
                ]
            ),
            rng.choice([None, -3, 0, 9, 10, 19, 20, 55, 100, 2_000_000]),
            rng.choice(['Analyst, "senior"', "Écrivain", "analyst", None]),
            rng.choice(EDGE_CASE_AMOUNTS),
            rng.choice(["USD", "USD", "EUR", "YEN", "usd", "USD ", "XXX", None]),
            rng.choice(["None", "Degree", None]),
            rng.choice([1, 10, None]),
            rng.choice([None, 'said "hi",\nthen \\ left']),
            rng.choice(
                [
                    None,
                    *(
                        base_time + timedelta(hours=hours)
                        for hours in (0, 1, 960, -480_000)
                    ),
                ]
            ),
        )
        for response_id in range(400)
    ]
    hot_key_row = (
        1000,
        "Male",
        "United States",
        30,
        "analyst",
        "50,001",
        "EUR",
        None,
        5,
        None,
        base_time,
    )
    unknown_gender_row = (
        1001,
        "Rather not say",
        "Nowhere",
        30,
        None,
        "5",
        "USD",
        None,
        None,
        None,
        base_time,
    )
    return [*rows, *rows[:10], *[hot_key_row] * 200, unknown_gender_row]


def _make_game_rows(rng: random.Random) -> list[tuple]:
    def sample_sales() -> float | None:
        return rng.choice(
            [0.0, -0.0, 0.01, 0.05, 0.1, 0.25, 0.4, 0.4, 1.5, 3.0, 20.0, None]
        )

    rows = [
        (
            rng.choice([None, "Same", 'A, "B"', "名" * 1200]),
            rng.choice([None, "DS", "DS", "PS", "ds"]),
            rng.choice([None, 1980.0, 1990.0, 1999.0, 2020.0]),
            rng.choice([None, "Action", "Action", "action", "Puzzle"]),
            rng.choice(
                [
                    None,
                    "DS",
                    "Unknown",
                    "Big ",
                    "Big",
                    "a | b",
                    "é=1",
                    'it\'s \\ "odd"/1',
                ]
            ),
            sample_sales(),
            sample_sales(),
            rng.choice([0.1, 0.1, 0.1, None]),
            sample_sales(),
            sample_sales(),
        )
        for _ in range(400)
    ]
    rows += [("Again", "DS", 1999.0, "Puzzle", "Big", 0.1, 0.0, 0.1, 0.0, 0.2)] * 200
    ranks = rng.sample(range(-50, 10**12), len(rows))
    return [(rank, *row) for rank, row in zip(ranks, rows)]


def _make_csv_records() -> list[tuple]:
    survey_records = [
        'Male,"A, b",27,"say ""hi""","1,250",USD,"two\nlines\r\nback\\"',
        ',"",+5,,,,',
        'NA,N/A, 27,#x,"""",\\,""""""',
        "a,b,1234567890,d,e,f,g",
        "a,b,27.5,d,e,f,😀",
        'a,b,"27\n",d,e,f,' + '"' + 'long ""text"" ' * 3000 + '"',
        *(
            "",
            "a,b,c",
            "a,b,c,d,e,f,g,h",
            'a,b"c,1,d,e,f,g',
            '"a"x,b,1,d,e,f,g',
            "a;b;1;d;e;f;g",
        ),
        *(
            "a,b,1,d,e,f,g\n",
            "a,b\r,1,d,e,f,g",
            'a,b,1,d,e,f,"open',
            ' "a",b,1,d,e,f,g',
        ),
    ]
    game_records = [
        '1,"Name, the",DS,2006,Action,N/A,1.5,0,"0.25",-1,+2.50',
        '1,NA,"NA",2006.5,na,n/a,1.,.5,1e3, 1,NaN',
        '1234567890123456789,x,y,N/A,,"",123456789012345678.123456789012345678901,2,3,4,5',
        "1,2,3",
    ]
    records_by_file = {
        ("survey", "a.csv"): survey_records,
        ("survey", "b.csv"): survey_records[:2] * 2,
        ("survey", "header only.csv"): [],
        ("games", "c.csv"): game_records,
        ("games", "d.csv"): game_records[:1],
    }
    headers = {
        "survey": schemas.SURVEY_RESPONSES.headers,
        "games": schemas.GAME_SALES.headers,
    }
    records = [
        (feed, file_name, record_number, text)
        for (feed, file_name), texts in records_by_file.items()
        for record_number, text in enumerate([",".join(headers[feed].values()), *texts])
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _samples(num_rows: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    latent_factors = rng.normal(size=(num_rows, 3))
    features = (
        latent_factors @ np.random.default_rng(0).normal(size=(3, 32))
        + rng.normal(size=(num_rows, 32)) / 5
    )
    features[:, 0], features[:, 1] = 0.1, np.nan
    features[:, 2] += 1e5
    features[:, 3] *= 1e-12
    # Feature 4 is constant except in rows where feature 5 is null.
    features[:, 4], features[:5, 4], features[:5, 5] = 0.3, 7.0, np.nan
    features[rng.random(features.shape) < 0.03] = np.nan
    features[-1], features[-2] = np.nan, features[-3]
    labels = np.where(latent_factors[:, 0] > 0, 7, -2)
    labels[:2] = 100
    return [
        (*(None if np.isnan(x) else x for x in row), label)
        for row, label in zip(features.tolist(), labels.tolist())
    ]


def _make_vector_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(f"w{i}", i % 3, rng.normal(size=64).tolist()) for i in range(30)]
    duplicate_vector = rng.normal(size=64).tolist()
    rows += [(f"twin{i:02d}", 1, duplicate_vector) for i in range(15)]
    extreme_values = [
        3.4028235e38,
        -1.4e-45,
        1e-10,
        0.1,
        -0.0,
        16777216.0,
        1e7,
        0.001,
    ] * 8
    return [
        *rows,
        ("zero", 9, [0.0] * 64),
        ('"quoted\\"', 1, extreme_values),
        ("ｚ", 1, duplicate_vector),
        ("😀", 1, duplicate_vector),
    ]
