"""Streaming jobs for survey responses arriving in a directory of Parquet files.

None of these streams use a watermark, so late responses are never dropped and deduplication state never expires.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from lodework.plans.survey.participation import gender_split
from lodework.plans.survey.responses import clean_responses, convert_pay
from lodework.sources.readers import read_input, read_stream
from lodework.sources.schemas import CONVERSION_RATES, SURVEY_RESPONSES
from lodework.streaming.tables import (
    start_append_stream,
    read_current_rows,
    start_upsert_stream,
)

RESPONSES_TABLE = "responses"
GENDER_SPLIT_TABLE = "gender_split"
DAILY_PAY_TABLE = "daily_pay"
DAILY_PAY_KEYS = ("submitted_day", "gender")

_STORED_RESPONSE_SCHEMA = """
    response_id bigint, gender string, country string, age int, job string, compensation bigint, currency string,
    pay_usd double, submitted_at timestamp, outcome string
"""


def start_pay_ingest(
    spark: SparkSession,
    responses: str,
    rates: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that cleans, deduplicates and appends survey responses with their pay converted to USD.

    Responses without an exchange rate are written to a separate partition.
    """
    converted_df = convert_pay(
        _deduplicate_responses(_read_cleaned_stream(spark, responses)),
        read_input(spark, rates, CONVERSION_RATES),
        keep_unconverted=True,
    )
    with_outcome_df = converted_df.withColumn(
        "outcome", expr("if(pay_usd IS NULL, 'no_rate', 'converted')")
    )
    return start_append_stream(
        with_outcome_df, f"{output}/{RESPONSES_TABLE}", every, ["outcome"]
    )


def read_stored_responses(
    spark: SparkSession, output: str, outcome: str = "converted"
) -> DataFrame:
    """Read the responses written by ``start_pay_ingest`` with the given ``outcome``: 'converted' or 'no_rate'."""
    responses_df = spark.read.schema(_STORED_RESPONSE_SCHEMA).parquet(
        f"{output}/{RESPONSES_TABLE}"
    )
    return responses_df.filter(col("outcome") == outcome).drop("outcome")


def start_gender_split(
    spark: SparkSession, responses: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the gender counts per country as survey responses arrive."""
    return start_upsert_stream(
        gender_split(_read_cleaned_stream(spark, responses)),
        f"{output}/{GENDER_SPLIT_TABLE}",
        ["country"],
        every,
    )


def read_current_gender_split(spark: SparkSession, output: str) -> DataFrame:
    return read_current_rows(spark, f"{output}/{GENDER_SPLIT_TABLE}", ["country"])


def start_daily_pay(
    spark: SparkSession,
    responses: str,
    rates: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the response count and mean pay per UTC day and gender.

    A late response updates the day on which it was submitted.
    """
    converted_df = convert_pay(
        _read_cleaned_stream(spark, responses),
        read_input(spark, rates, CONVERSION_RATES),
    )
    utc_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400)))"
    )
    daily_pay_df = (
        converted_df.filter("submitted_at IS NOT NULL")
        .groupBy(utc_day.alias("submitted_day"), "gender")
        .agg(count("*").alias("responses"), avg("pay_usd").alias("mean_pay_usd"))
    )
    return start_upsert_stream(
        daily_pay_df, f"{output}/{DAILY_PAY_TABLE}", DAILY_PAY_KEYS, every
    )


def read_current_daily_pay(spark: SparkSession, output: str) -> DataFrame:
    return read_current_rows(spark, f"{output}/{DAILY_PAY_TABLE}", DAILY_PAY_KEYS)


def _read_cleaned_stream(spark: SparkSession, responses: str) -> DataFrame:
    return clean_responses(
        read_stream(spark, responses, SURVEY_RESPONSES), keep=["submitted_at"]
    )


def _deduplicate_responses(stream_df: DataFrame) -> DataFrame:
    """Emit one row per ``response_id``, in the micro-batch where it first appears. Only the IDs are kept in state.

    ``dropDuplicates`` alone would shuffle every copy of a response to one task, so each task deduplicates its own Arrow
    batches first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch["response_id"].unique(), batch["response_id"]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["response_id"]
    )
