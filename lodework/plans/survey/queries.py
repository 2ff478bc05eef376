"""Queries over the ``survey_responses`` and ``conversion_rates`` tables in a data directory.

Rows are not deduplicated, and missing or unparseable pay is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lodework.operators.ranking import with_group_row_number
from lodework.plans.survey import participation, pay
from lodework.plans.survey.adjustment import run_adjusted_gap_study
from lodework.plans.survey.responses import (
    clean_responses,
    convert_pay,
    filter_listed_genders,
)
from lodework.plans.survey.study import AGE_REPORT_COUNTRY, run_disparity_study
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import CONVERSION_RATES, SURVEY_RESPONSES
from lodework.workspace import generate_folder_path


def survey_disparity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full disparity study and write its reports to the shared folder."""
    input_paths = get_table_path(data_dir, SURVEY_RESPONSES), get_table_path(
        data_dir, CONVERSION_RATES
    )
    return run_disparity_study(
        spark, *input_paths, generate_folder_path(spark, "disparity-study")
    )


def adjusted_pay_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pay gap, both unadjusted and adjusted jointly for all six factors."""
    input_paths = get_table_path(data_dir, SURVEY_RESPONSES), get_table_path(
        data_dir, CONVERSION_RATES
    )
    return run_adjusted_gap_study(
        spark, *input_paths, generate_folder_path(spark, "adjusted-gap-study")
    )


def survey_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with non-negative integer pay and a placeholder for null gender, country and currency."""
    return clean_responses(load(spark, data_dir, SURVEY_RESPONSES))


def survey_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation and range of pay, currency and gender, before and after cleaning."""
    return participation.cleaning_summary(load(spark, data_dir, SURVEY_RESPONSES))


def survey_pay_usd(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned responses whose currency has an exchange rate, with pay converted to US dollars."""
    cleaned_df = clean_responses(load(spark, data_dir, SURVEY_RESPONSES), keep)
    return convert_pay(cleaned_df, load(spark, data_dir, CONVERSION_RATES))


def survey_unconverted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses dropped during conversion for each currency that has no exchange rate."""
    return participation.summarize_unconverted_currencies(
        survey_clean(spark, data_dir), load(spark, data_dir, CONVERSION_RATES)
    )


def survey_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register temp views for analysts to query and return mean pay per gender."""
    return pay.publish_views(survey_pay_usd(spark, data_dir))


def gender_split_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents of each listed gender per country."""
    return participation.gender_split(survey_clean(spark, data_dir))


def gender_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed gender's percentage of respondents per country."""
    return participation.compute_gender_percentages(
        gender_split_by_country(spark, data_dir)
    )


def gender_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response count, mean pay and median pay per listed gender, ranked by descending mean."""
    return pay.summarize_pay_by_gender(survey_pay_usd(spark, data_dir))


def gender_stated_pay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``gender_pay_report`` excluding the zeros imputed for missing pay, which bias the results downward."""
    return pay.summarize_pay_by_gender(
        survey_pay_usd(spark, data_dir).filter("compensation > 0")
    )


def gender_median_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write median pay per listed gender to a typed catalog table and read it back."""
    medians_df = pay.summarize_rounded_pay(
        filter_listed_genders(survey_pay_usd(spark, data_dir)), ["gender"]
    )
    return pay.write_gender_medians(
        medians_df, generate_folder_path(spark, "median-table")
    )


def age_pay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between age and pay across all countries."""
    return pay.compute_age_pay_correlation(survey_pay_usd(spark, data_dir))


def us_pay_by_age_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay in the United States for each decade of age."""
    return pay.summarize_pay_by_age_decade(
        survey_pay_usd(spark, data_dir), AGE_REPORT_COUNTRY
    )


def job_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job titles by median pay."""
    return pay.rank_by_median_pay(survey_pay_usd(spark, data_dir), "job")


def country_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by median pay."""
    return pay.rank_by_median_pay(survey_pay_usd(spark, data_dir), "country")


def gender_pay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each listed gender, ordered by descending pay."""
    pay_df = filter_listed_genders(survey_pay_usd(spark, data_dir)).select(
        "gender", "response_id", "pay_usd"
    )
    numbered_df = with_group_row_number(
        pay_df, ["gender"], [desc("pay_usd"), "response_id"]
    )
    return numbered_df.selectExpr(
        "gender", "row_in_group AS row_no", "response_id", "pay_usd"
    )


def job_pay_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-job row numbers to responses with a non-null job, ordered by job and pay."""
    pay_df = (
        survey_pay_usd(spark, data_dir)
        .filter("job IS NOT NULL")
        .select("job", "response_id", "pay_usd")
    )
    numbered_df = with_group_row_number(pay_df, ["job"], ["pay_usd", "response_id"])
    return numbered_df.selectExpr(
        "row_no", "job", "row_in_group AS row_in_job", "response_id", "pay_usd"
    )


def country_middle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one or two responses that determine each country's median pay."""
    return pay.find_median_responses(survey_pay_usd(spark, data_dir), "country")


def gender_pay_gap_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare female and male median pay within each country and job."""
    return pay.compute_pay_gap(survey_pay_usd(spark, data_dir), ["country", "job"])


def pay_by_education_and_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median pay for each level of education and of job satisfaction."""
    factor_cols = ["formal_education", "job_satisfaction"]
    return pay.summarize_pay_by_factors(
        survey_pay_usd(spark, data_dir, keep=factor_cols), factor_cols
    )


def gender_pay_outlier_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of outliers on each listed gender's mean pay."""
    return pay.compute_outlier_effect(survey_pay_usd(spark, data_dir))


def approx_country_pay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay quartiles per country in one pass and one shuffle."""
    return pay.estimate_pay_quartiles(survey_pay_usd(spark, data_dir), "country")
