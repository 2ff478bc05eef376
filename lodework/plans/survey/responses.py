"""Clean raw responses and convert pay to US dollars. Every step supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from lodework.functions.numbers import parse_amount
from lodework.operators.lookups import lookup_join

MISSING_LABEL = "Unmentioned"

# The four gender options listed in the questionnaire, keyed by their report column names.
GENDERS = {
    "male": "Male",
    "female": "Female",
    "nonbinary": "Non-binary, genderqueer, or gender non-conforming",
    "different": "A different identity",
}


def clean_responses(responses_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fill null gender, country and currency with a placeholder, and parse free-text pay into integer ``compensation``.

    Missing, unparseable and negative pay becomes 0. ``keep`` lists additional columns to pass through.
    """
    cleaned_df = responses_df.select(
        "response_id",
        col("gender_select").alias("gender"),
        "country",
        "age",
        col("current_job_title_select").alias("job"),
        greatest(parse_amount(col("compensation_amount")), lit(0)).alias(
            "compensation"
        ),
        col("compensation_currency").alias("currency"),
        *keep,
    )
    return cleaned_df.fillna(MISSING_LABEL, ["gender", "country", "currency"])


def convert_pay(
    cleaned_df: DataFrame, rates_df: DataFrame, keep_unconverted: bool = False
) -> DataFrame:
    """Add ``pay_usd``. Responses without an exchange rate are dropped, or kept with null pay if ``keep_unconverted``.

    Fails if a currency has more than one rate.
    """
    rate_lookup_df = rates_df.selectExpr("origin_country AS currency", "exchange_rate")
    joined_df = lookup_join(
        cleaned_df,
        rate_lookup_df,
        "currency",
        "left" if keep_unconverted else "inner",
        check_unique=True,
    )
    return joined_df.selectExpr(
        *cleaned_df.columns, "compensation * exchange_rate AS pay_usd"
    )


def filter_listed_genders(responses_df: DataFrame) -> DataFrame:
    """Return the cleaned responses whose gender exactly matches one of the four listed options."""
    return responses_df.filter(col("gender").isin(*GENDERS.values()))
