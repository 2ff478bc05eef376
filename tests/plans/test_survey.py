import numpy as np
import pandas as pd
import pytest

from lodework.cli import main
from lodework.plans.survey import pay, queries, sql
from lodework.plans.survey.adjustment import run_adjusted_gap_study
from lodework.plans.survey.study import DIGEST, run_disparity_study
from lodework.sources.schemas import CONVERSION_RATES, SURVEY_RESPONSES
from tests.awkward_tables import write_data_folder
from tests.support import assert_same_rows, read_pandas, to_sorted_rows, run_sql


def inputs(data_dir: str) -> tuple[str, str]:
    return (
        f"{data_dir}/survey_responses.parquet",
        f"{data_dir}/conversion_rates.parquet",
    )


@pytest.mark.parametrize("folder", ["data", "awkward_data"])
def test_approx_quartiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pay_by_country = (
        run_sql(data_dir, sql.SURVEY_PAY_USD).to_pandas().groupby("country").pay_usd
    )
    estimates = queries.approx_country_pay_quartiles(spark, data_dir).collect()
    assert {
        row.country: row.responses for row in estimates
    } == pay_by_country.size().to_dict()
    for row in estimates:
        values = np.sort(pay_by_country.get_group(row.country))
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_disparity_study_from_csv_overwrites_previous_output(
    spark, small_data, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "study")
    run_disparity_study(spark, *inputs(small_data), output_dir)
    for table in (SURVEY_RESPONSES, CONVERSION_RATES):
        read_pandas(awkward_data, table.name).rename(columns=table.headers).to_csv(
            tmp_path / f"{table.name}.csv"
        )

    summary = run_disparity_study(
        spark,
        f"{tmp_path}/survey_responses.csv",
        f"{tmp_path}/conversion_rates.csv",
        output_dir,
    )

    assert_same_rows(summary, run_sql(awkward_data, sql.SURVEY_DISPARITY_STUDY))
    for report in DIGEST:
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{report}"),
            run_sql(awkward_data, getattr(sql, report.upper())),
        )
    assert pd.read_parquet(
        f"{output_dir}/country_median_pay"
    ).place.is_monotonic_increasing
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/cleaning_summary"),
        run_sql(awkward_data, sql.SURVEY_DESCRIBE),
    )
    assert_same_rows(
        spark.table(pay.PAY_VIEW), run_sql(awkward_data, sql.SURVEY_PAY_USD)
    )
    assert_same_rows(
        spark.table(pay.MEDIAN_TABLE), run_sql(awkward_data, sql.GENDER_MEDIAN_TABLE)
    )


@pytest.mark.parametrize("study", [run_disparity_study, run_adjusted_gap_study])
def test_conflicting_currency_rates_fail_before_writing_output(spark, tmp_path, study):
    data_dir = write_data_folder(
        tmp_path / "data", conversion_rates=[("EUR", 1.1), ("EUR", 1.2)]
    )
    with pytest.raises(ValueError, match="EUR"):
        study(spark, *inputs(data_dir), str(tmp_path / "study"))
    assert not (tmp_path / "study").exists()


def test_cli_passes_options_to_disparity_study(spark, small_data, tmp_path):
    responses_path, rates_path = inputs(small_data)
    options = [
        "--responses",
        responses_path,
        "--rates",
        rates_path,
        "--output",
        str(tmp_path),
    ]
    main(["disparity-study", *options, "--stated-pay-only"])
    report = spark.read.parquet(str(tmp_path / "gender_pay_report"))
    assert_same_rows(report, run_sql(small_data, sql.GENDER_STATED_PAY_REPORT))


@pytest.mark.parametrize(
    "folder, broadcast_rows", [("data", 500_000), ("awkward_data", 100)]
)
def test_adjusted_ratios_match_dense_ridge_regression(
    spark, request, tmp_path, monkeypatch, folder, broadcast_rows
):
    monkeypatch.setattr("lodework.operators.lookups.MAX_BROADCAST_ROWS", broadcast_rows)
    data_dir = request.getfixturevalue(folder)
    numeric_factor_exprs = (
        "job_satisfaction::VARCHAR AS job_satisfaction",
        "(floor(age / 10) * 10)::INT::VARCHAR AS age_decade",
    )
    converted = run_sql(
        data_dir, sql.build_pay_usd_sql("formal_education", *numeric_factor_exprs)
    ).to_pandas()
    positive_pay = converted[converted.pay_usd > 0]
    factors = positive_pay[
        [
            "gender",
            "country",
            "job",
            "age_decade",
            "formal_education",
            "job_satisfaction",
        ]
    ]
    factors = factors.fillna("Unmentioned")
    design = pd.get_dummies(factors, prefix_sep="=", dtype=float)
    log_pay = np.log(positive_pay.pay_usd)
    centred = design - design.mean()
    coefficients = dict(
        zip(
            design,
            np.linalg.solve(
                centred.T @ centred + np.eye(design.shape[1]), centred.T @ log_pay
            ),
        )
    )

    report = run_adjusted_gap_study(spark, *inputs(data_dir), str(tmp_path)).collect()
    assert len(report) == len(coefficients)
    for row in report:
        level_col, baseline_col = (
            f"{row.factor}={value}" for value in (row.factor_value, row.baseline)
        )
        assert (row.responses, row.baseline) == (
            design[level_col].sum(),
            factors[row.factor].mode()[0],
        )
        assert row.raw_ratio == pytest.approx(
            np.exp(
                log_pay[design[level_col] > 0].mean()
                - log_pay[design[baseline_col] > 0].mean()
            )
        )
        assert row.adjusted_ratio == pytest.approx(
            np.exp(coefficients[level_col] - coefficients[baseline_col]), rel=1e-9
        )
    missing_rate_count = len(read_pandas(data_dir, "survey_responses")) - len(converted)
    coverage = spark.read.parquet(str(tmp_path / "coverage"))
    assert to_sorted_rows(coverage) == [
        (len(positive_pay), missing_rate_count, len(converted) - len(positive_pay))
    ]
