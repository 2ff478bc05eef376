"""Adjusted pay gap study: estimates each pay gap while controlling for all other factors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, ln, nvl

from lodework.operators.regression import fit_effects
from lodework.plans.survey.responses import MISSING_LABEL, clean_responses, convert_pay
from lodework.sources.readers import read_input
from lodework.sources.schemas import CONVERSION_RATES, SURVEY_RESPONSES
from lodework.sources.writers import write_tables
from lodework.workspace import checkpoint

logger = logging.getLogger(__name__)

FACTORS = (
    "gender",
    "country",
    "job",
    "age_decade",
    "formal_education",
    "job_satisfaction",
)
OUTCOMES = ("used", "without_rate", "without_pay")


def run_adjusted_gap_study(
    spark: SparkSession, responses: str, rates: str, output: str
) -> DataFrame:
    """Estimate pay ratios by gender, country, job, age, education and satisfaction, each controlling for the others.

    Writes ``adjusted_pay_gaps`` under ``output`` and returns it. Also writes ``coverage``, which counts the responses
    used and those excluded for a missing exchange rate or, otherwise, missing pay. Fails if a currency has two rates.
    """
    cleaned_df = clean_responses(
        read_input(spark, responses, SURVEY_RESPONSES),
        ["formal_education", "job_satisfaction"],
    )
    converted_df = convert_pay(
        cleaned_df, read_input(spark, rates, CONVERSION_RATES), keep_unconverted=True
    )
    outcome_expr = "CASE WHEN pay_usd > 0 THEN 'used' WHEN pay_usd IS NULL THEN 'without_rate' ELSE 'without_pay' END"
    aggregated_df = checkpoint(
        converted_df.selectExpr(
            "*", "floor(age / 10) * 10 AS age_decade", f"{outcome_expr} AS outcome"
        )
        .groupBy(
            "outcome",
            *(
                nvl(col(name).cast("string"), lit(MISSING_LABEL)).alias(name)
                for name in FACTORS
            ),
        )
        .agg(count("*").alias("rows"), F.sum(ln("pay_usd")).alias("total"))
    )
    coverage_df = aggregated_df.selectExpr(
        *(
            f"zeroifnull(sum(if(outcome = '{name}', rows, 0))) AS {name}"
            for name in OUTCOMES
        )
    )
    valid_df = aggregated_df.filter("outcome = 'used'")
    reports = write_tables(
        spark,
        output,
        {
            "coverage": lambda: coverage_df,
            "adjusted_pay_gaps": lambda: _compute_pay_ratios(valid_df),
        },
    )
    logger.info("responses: %s", reports["coverage"].first().asDict())
    return reports["adjusted_pay_gaps"]


def _compute_pay_ratios(aggregated_df: DataFrame) -> DataFrame:
    """Compute each factor level's pay ratio against the factor's most frequent level.

    The raw ratio compares geometric means; the adjusted ratio uses the fitted effects.
    """
    effects_df = fit_effects(aggregated_df, FACTORS).withColumn(
        "mean", expr("total / rows")
    )
    baseline = expr(
        "min_by(struct(factor_value, mean, effect), struct(-rows, factor_value)) AS base"
    )
    return effects_df.join(
        broadcast(effects_df.groupBy("factor").agg(baseline)), "factor"
    ).selectExpr(
        "factor",
        "factor_value",
        "rows AS responses",
        "base.factor_value AS baseline",
        "exp(mean - base.mean) AS raw_ratio",
        "exp(effect - base.effect) AS adjusted_ratio",
    )
