"""Pay disparity pipeline: read raw responses and exchange rates, and write the reports."""

from pyspark.sql import DataFrame, SparkSession

from lodework.plans.figures import DigestSection, digest
from lodework.plans.survey import participation, pay
from lodework.plans.survey.responses import GENDERS, clean_responses, convert_pay
from lodework.sources.readers import read_input
from lodework.sources.schemas import CONVERSION_RATES, SURVEY_RESPONSES
from lodework.sources.writers import write_tables

AGE_REPORT_COUNTRY = "United States"

# Maps each report to the subject expression and metric columns included in the digest.
DIGEST = {
    "gender_split_by_country": ("country", list(GENDERS)),
    "gender_share_by_country": ("country", [f"{name}_pct" for name in GENDERS]),
    "gender_pay_report": ("gender", ["responses", "mean_pay", "median_pay"]),
    "age_pay_correlation": ("'all'", ["correlation"]),
    "us_pay_by_age_decade": ("decade_label", ["mean_pay"]),
    "job_median_pay": ("job", ["median_pay"]),
    "country_median_pay": ("country", ["median_pay"]),
}


def run_disparity_study(
    spark: SparkSession,
    responses: str,
    rates: str,
    output: str,
    stated_pay_only: bool = False,
    median_table: str = pay.MEDIAN_TABLE,
) -> DataFrame:
    """Report the gender split by country and pay by gender, age, job and country.

    Writes the converted responses, a cleaning summary and the seven sorted reports in ``DIGEST`` under ``output``,
    registers the pay views and saves the gender medians to the catalog table ``median_table``. Returns a digest of the
    report metrics. Missing and unparseable pay is treated as 0, unless ``stated_pay_only`` is set to exclude those
    responses from the pay reports.
    """
    raw_df = read_input(spark, responses, SURVEY_RESPONSES)
    cleaned_df = clean_responses(raw_df)
    converted_df = convert_pay(cleaned_df, read_input(spark, rates, CONVERSION_RATES))
    tables = write_tables(
        spark,
        output,
        {
            "converted_responses": lambda: (
                converted_df.filter("compensation > 0")
                if stated_pay_only
                else converted_df
            ),
            "cleaning_summary": lambda: participation.cleaning_summary(raw_df),
            "gender_split_by_country": lambda: participation.gender_split(
                cleaned_df
            ).orderBy("country"),
        },
    )
    pay_df = tables["converted_responses"]
    gender_counts_df = tables["gender_split_by_country"]
    tables |= write_tables(
        spark,
        output,
        {
            "gender_share_by_country": lambda: participation.compute_gender_percentages(
                gender_counts_df
            ).orderBy("country"),
            "gender_pay_report": lambda: pay.summarize_pay_by_gender(pay_df).orderBy(
                "place"
            ),
            "age_pay_correlation": lambda: pay.compute_age_pay_correlation(pay_df),
            "us_pay_by_age_decade": lambda: pay.summarize_pay_by_age_decade(
                pay_df, AGE_REPORT_COUNTRY
            ).orderBy("decade"),
            "job_median_pay": lambda: pay.rank_by_median_pay(pay_df, "job").orderBy(
                "place"
            ),
            "country_median_pay": lambda: pay.rank_by_median_pay(
                pay_df, "country"
            ).orderBy("place"),
        },
    )
    pay.publish_views(pay_df)
    pay.write_gender_medians(tables["gender_pay_report"], output, median_table)
    return digest(
        (DigestSection(name, tables[name], *spec) for name, spec in DIGEST.items()),
        "report",
    )
