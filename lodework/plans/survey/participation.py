"""Reports on respondent demographics and the data quality of survey responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, try_divide

from lodework.functions.numbers import parse_amount, suffix_label
from lodework.operators.profiling import describe
from lodework.plans.survey.responses import GENDERS, clean_responses
from lodework.workspace import checkpoint


def cleaning_summary(responses_df: DataFrame) -> DataFrame:
    """Return summary statistics for pay, currency and gender, with ``stage`` set to 'before' or 'after' cleaning.

    In the 'before' stage, negative pay keeps its sign and unparseable pay is null.
    """
    before_cols = {
        "before_compensation": parse_amount(coalesce("compensation_amount", lit("0"))),
        "before_currency": col("compensation_currency"),
        "before_gender": col("gender_select"),
    }
    after_exprs = (
        f"{name} AS after_{name}" for name in ("compensation", "currency", "gender")
    )
    summary_df = describe(
        clean_responses(
            responses_df.withColumns(before_cols), keep=list(before_cols)
        ).selectExpr(*before_cols, *after_exprs)
    )
    return summary_df.selectExpr(
        "split_part(column_name, '_', 1) AS stage",
        "split_part(column_name, '_', 2) AS column_name",
        *summary_df.columns[1:],
    )


def summarize_unconverted_currencies(
    cleaned_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Return ``responses``, ``with_pay`` and ``input_share`` for each currency that has no exchange rate."""
    count_exprs = expr("count(*) AS responses"), expr(
        "count_if(compensation > 0) AS with_pay"
    )
    currency_counts_df = checkpoint(cleaned_df.groupBy("currency").agg(*count_exprs))
    total_responses = currency_counts_df.select(F.sum("responses")).scalar()
    unconverted_df = currency_counts_df.join(
        rates_df.selectExpr("origin_country AS currency"), "currency", "anti"
    )
    return unconverted_df.withColumn("input_share", col("responses") / total_responses)


def gender_split(cleaned_df: DataFrame) -> DataFrame:
    """Count respondents per country for each gender option, with a ``total``. Also supports streaming DataFrames."""
    count_exprs = (
        count_if(col("gender") == answer).alias(name)
        for name, answer in GENDERS.items()
    )
    return (
        cleaned_df.groupBy("country")
        .agg(*count_exprs)
        .withColumn("total", expr(" + ".join(GENDERS)))
    )


def compute_gender_percentages(gender_counts_df: DataFrame) -> DataFrame:
    """Convert ``gender_split`` counts to integer percentages and labels.

    Percentages are rounded independently, so they may not sum to 100.
    """
    percentages = {
        f"{name}_pct": F.round(try_divide(name, "total") * 100).cast("int")
        for name in GENDERS
    }
    labels = {
        f"{name}_label": suffix_label(col(f"{name}_pct"), "%") for name in GENDERS
    }
    return (
        gender_counts_df.withColumns(percentages)
        .withColumns(labels)
        .select("country", *percentages, *labels)
    )
