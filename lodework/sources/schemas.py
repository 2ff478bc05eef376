"""Declared schemas for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

# Strings that represent null in files exported from spreadsheets and statistics tools.
MISSING_MARKERS = ("", "NA", "N/A")


@dataclass(frozen=True)
class TableSpec:
    """Schema and parsing options for an input table.

    ``columns`` maps column names to SQL types. ``headers`` maps column names to CSV header names, and
    ``missing_markers`` lists the CSV values read as null. ``optional`` columns may be missing from the input. If the
    ``key`` column is missing, an exported row index can be used instead.
    """

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    missing_markers: tuple[str, ...] = ("",)
    optional: tuple[str, ...] = ()
    key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


SURVEY_RESPONSES = TableSpec(
    "survey_responses",
    {
        "response_id": "bigint",
        "gender_select": "string",
        "country": "string",
        "age": "int",
        "current_job_title_select": "string",
        "compensation_amount": "string",
        "compensation_currency": "string",
        "formal_education": "string",
        "job_satisfaction": "int",
        "remarks": "string",
        "submitted_at": "timestamp",
    },
    headers={
        "gender_select": "GenderSelect",
        "country": "Country",
        "age": "Age",
        "current_job_title_select": "CurrentJobTitleSelect",
        "compensation_amount": "CompensationAmount",
        "compensation_currency": "CompensationCurrency",
        "remarks": "Remarks",
    },
    optional=(
        "response_id",
        "formal_education",
        "job_satisfaction",
        "remarks",
        "submitted_at",
    ),
)

CONVERSION_RATES = TableSpec(
    "conversion_rates",
    {"origin_country": "string", "exchange_rate": "double"},
    headers={"origin_country": "originCountry", "exchange_rate": "exchangeRate"},
)

GAME_SALES = TableSpec(
    "game_sales",
    {
        "sales_rank": "bigint",
        "game_name": "string",
        "platform": "string",
        "release_year": "double",
        "genre": "string",
        "publisher": "string",
        "na_sales": "double",
        "eu_sales": "double",
        "jp_sales": "double",
        "other_sales": "double",
        "global_sales": "double",
    },
    headers={
        "sales_rank": "Rank",
        "game_name": "Name",
        "platform": "Platform",
        "release_year": "Year",
        "genre": "Genre",
        "publisher": "Publisher",
        "na_sales": "NA_Sales",
        "eu_sales": "EU_Sales",
        "jp_sales": "JP_Sales",
        "other_sales": "Other_Sales",
        "global_sales": "Global_Sales",
    },
    missing_markers=MISSING_MARKERS,
)

CSV_RECORDS = TableSpec(
    "csv_records",
    {
        "record_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "record_no": "int",
        "raw_record": "string",
    },
)

_FEATURES = {f"f{index:02d}": "double" for index in range(32)}
_contest_table = partial(
    TableSpec,
    headers={"sample_id": "Id", "class_label": "Label"},
    missing_markers=MISSING_MARKERS,
    key="sample_id",
)

TRAIN_SAMPLES = _contest_table(
    "train_samples", {"sample_id": "bigint", **_FEATURES, "class_label": "int"}
)
TEST_SAMPLES = _contest_table("test_samples", {"sample_id": "bigint", **_FEATURES})
SUBMISSION_TEMPLATE = _contest_table("submission_template", {"sample_id": "bigint"})

ABSTRACTS = TableSpec("abstracts", {"doc_id": "bigint", "abstract_text": "string"})
STOP_WORDS = TableSpec("stop_words", {"word": "string"})
NOUN_LEMMAS = TableSpec("noun_lemmas", {"word_form": "string", "lemma": "string"})

WORD_VECTOR_WIDTH = 64
WORD_VECTORS = TableSpec(
    "word_vectors",
    {"word": "string", "word_count": "bigint", "embedding": "array<float>"},
)
ANALOGY_QUESTIONS = TableSpec(
    "analogy_questions",
    {
        "question_id": "bigint",
        "positive_words": "array<string>",
        "negative_words": "array<string>",
    },
)

ABSTRACT_ANALOGIES = TableSpec(
    "abstract_analogies",
    {
        "question_id": "bigint",
        "word_a": "string",
        "word_b": "string",
        "word_c": "string",
    },
)
