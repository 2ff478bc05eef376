"""Pay reports. All take responses with pay converted to USD, and all medians are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from lodework.functions.numbers import (
    format_dollars,
    floor_bucket,
    round_half_up,
    suffix_label,
)
from lodework.functions.statistics import pair_statistics
from lodework.operators.lookups import join_group_aggregates
from lodework.operators.quantiles import (
    QUARTILES,
    box_statistics,
    median_bounds,
    summarize_groups,
)
from lodework.operators.ranking import (
    with_row_number,
    with_group_row_number,
    with_prefix_sum,
)
from lodework.plans.survey.responses import (
    GENDERS,
    MISSING_LABEL,
    filter_listed_genders,
)
from lodework.sources.writers import write_catalog_table
from lodework.workspace import checkpoint

PAY_VIEW = "survey_pay"
MEAN_PAY_VIEW = "gender_mean_pay"
MEDIAN_TABLE = "gender_median_pay"
MEDIAN_TABLE_COLUMNS = {"gender": "VARCHAR(255)", "median_pay": "BIGINT"}

# Ages below this threshold are treated as invalid answers.
MIN_PLAUSIBLE_AGE = 10


def summarize_rounded_pay(pay_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``responses`` count, with ``mean_pay`` and ``median_pay`` rounded to whole dollars."""
    return summarize_groups(pay_df, group_cols, "pay_usd").select(
        *group_cols,
        col("count").alias("responses"),
        round_half_up("mean").alias("mean_pay"),
        round_half_up("median").alias("median_pay"),
    )


def summarize_pay_by_gender(pay_df: DataFrame) -> DataFrame:
    """Return mean and median pay per listed gender, with dollar labels and the rank by mean pay as ``place``."""
    label_cols = {
        "mean_label": format_dollars("mean_pay"),
        "median_label": format_dollars("median_pay"),
    }
    report_df = summarize_rounded_pay(
        filter_listed_genders(pay_df), ["gender"]
    ).withColumns(label_cols)
    # Sorting in a single array is safe because there are only four listed genders.
    sorted_df = report_df.agg(
        expr(
            "sort_array(collect_list(struct(-mean_pay, gender, struct(*) AS row))).row AS rows"
        )
    )
    return sorted_df.select(posexplode("rows")).selectExpr("col.*", "pos + 1 AS place")


def rank_by_median_pay(pay_df: DataFrame, group_col: str) -> DataFrame:
    """Return median pay per non-null value of ``group_col``, with a dollar label and the rank as ``place``."""
    medians_df = summarize_rounded_pay(
        pay_df.dropna(subset=group_col), [group_col]
    ).drop("mean_pay")
    labelled_df = medians_df.withColumn("median_label", format_dollars("median_pay"))
    return with_row_number(
        labelled_df, [desc("median_pay"), group_col], "place"
    ).withColumn("place", expr("int(place)"))


def compute_age_pay_correlation(pay_df: DataFrame) -> DataFrame:
    """Return one row with the Pearson ``correlation`` of age and whole-dollar pay, and the number of ``pairs`` used."""
    stats_df = pay_df.agg(
        pair_statistics(col("age"), F.round("pay_usd")).alias("figures")
    )
    return stats_df.select("figures.pairs", "figures.correlation")


def summarize_pay_by_age_decade(pay_df: DataFrame, country: str) -> DataFrame:
    """Return mean pay per ten-year age bucket in one country, with display labels."""
    decades_df = (
        pay_df.filter((col("country") == country) & (col("age") >= MIN_PLAUSIBLE_AGE))
        .groupBy(floor_bucket(col("age"), 10).alias("decade"))
        .agg(
            count("*").alias("responses"),
            round_half_up(avg("pay_usd")).alias("mean_pay"),
        )
    )
    return decades_df.select(
        "decade",
        suffix_label(col("decade"), "s").alias("decade_label"),
        "responses",
        "mean_pay",
        format_dollars("mean_pay").alias("mean_label"),
    )


def compute_pay_gap(pay_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return male and female response counts and unrounded medians per group, and the female-to-male ``pay_ratio``."""
    compared_genders = {name: GENDERS[name] for name in ("male", "female")}
    filtered_df = pay_df.dropna(subset=list(group_cols)).filter(
        col("gender").isin(*compared_genders.values())
    )
    medians_df = summarize_groups(filtered_df, [*group_cols, "gender"], "pay_usd")

    def pivot_metric(name: str, metric: str) -> Column:
        return F.max(
            when(medians_df.gender == compared_genders[name], medians_df[metric])
        )

    pivoted_df = medians_df.groupBy(*group_cols).agg(
        *(
            coalesce(pivot_metric(name, "count"), lit(0)).alias(f"{name}_responses")
            for name in compared_genders
        ),
        *(
            pivot_metric(name, "median").alias(f"{name}_median")
            for name in compared_genders
        ),
    )
    return pivoted_df.withColumn(
        "pay_ratio", try_divide("female_median", "male_median")
    )


def summarize_pay_by_factors(
    pay_df: DataFrame, factor_cols: Sequence[str]
) -> DataFrame:
    """Apply ``summarize_rounded_pay`` to every ``factor_value`` of several ``factor`` columns in a single scan."""
    wide_df = pay_df.withColumns(
        {factor: col(factor).cast("string") for factor in factor_cols}
    )
    long_df = wide_df.unpivot(
        "pay_usd", list(factor_cols), "factor", "factor_value"
    ).fillna(MISSING_LABEL, "factor_value")
    return summarize_rounded_pay(long_df, ["factor", "factor_value"])


def compute_outlier_effect(pay_df: DataFrame) -> DataFrame:
    """Return mean pay per listed gender, with and without box-plot outliers."""
    return box_statistics(
        filter_listed_genders(pay_df), ["gender"], "pay_usd", slack=1e-6
    ).selectExpr(
        "gender",
        "count AS responses",
        "q1",
        "q3",
        "outliers",
        "mean AS mean_all",
        "inlier_mean AS mean_inliers",
    )


def estimate_pay_quartiles(
    pay_df: DataFrame, group_col: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate pay quartiles per group in one pass with a mergeable sketch, within a relative ``rank_error``."""
    approx_quartiles = percentile_approx(
        "pay_usd", list(QUARTILES.values()), round(1 / rank_error)
    )
    agg_df = pay_df.groupBy(group_col).agg(
        count("*").alias("responses"), approx_quartiles.alias("quartiles")
    )
    return agg_df.withColumns(
        {name: agg_df.quartiles[index] for index, name in enumerate(QUARTILES)}
    ).drop("quartiles")


def find_median_responses(pay_df: DataFrame, group_col: str) -> DataFrame:
    """Return the one or two responses that determine each group's median, with global row numbers by group and pay.

    The median bounds are derived from counts, so only responses whose pay equals a bound need to be sorted.
    """
    bounds_df = with_prefix_sum(
        checkpoint(median_bounds(pay_df, [group_col], "pay_usd")),
        [group_col],
        "count",
        "rows_before",
    )
    joined_df = join_group_aggregates(
        pay_df.select(group_col, "response_id", "pay_usd"), bounds_df, [group_col]
    )
    numbered_df = with_group_row_number(
        joined_df.filter("pay_usd IN (lower, upper)"),
        [group_col],
        ["pay_usd", "response_id"],
    )
    return numbered_df.filter(
        "rows_below + row_in_group IN ((count + 1) DIV 2, count DIV 2 + 1)"
    ).selectExpr(
        "rows_before + rows_below + row_in_group AS row_no",
        *(group_col, "count AS responses", "rows_before", "response_id", "pay_usd"),
    )


def publish_views(pay_df: DataFrame) -> DataFrame:
    """Register the responses as the temp view ``PAY_VIEW``, then create and return ``MEAN_PAY_VIEW`` on top of it."""
    spark = pay_df.sparkSession
    pay_df.createOrReplaceTempView(PAY_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {MEAN_PAY_VIEW} AS
        SELECT gender, count(*) AS responses, bigint(round(avg(pay_usd))) AS mean_pay
        FROM {PAY_VIEW}
        GROUP BY gender
    """)
    return spark.table(MEAN_PAY_VIEW)


def write_gender_medians(
    medians_df: DataFrame, output_dir: str, table_name: str = MEDIAN_TABLE
) -> DataFrame:
    """Overwrite a catalog table with the ``gender`` and ``median_pay`` columns and return the table."""
    return write_catalog_table(medians_df, output_dir, table_name, MEDIAN_TABLE_COLUMNS)
