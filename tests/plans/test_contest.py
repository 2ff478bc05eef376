"""Tests for the contest queries that cannot be expressed in SQL, checked against NumPy and by held-out accuracy."""

import numpy as np
import pandas as pd
import pytest

from lodework.plans.contest import queries
from lodework.plans.contest.submission import run_submission
from tests.support import read_pandas

TABLES = ("train_samples", "test_samples", "submission_template")


def brute_force_pca(
    data_dir: str,
) -> tuple[np.ndarray, np.ndarray, dict[str, pd.DataFrame]]:
    """Return all component variances, the retained loadings, and each table's scores indexed by sample ID."""
    tables = {
        name: read_pandas(data_dir, f"{name}_samples").set_index("sample_id")
        for name in ("train", "test")
    }
    train = tables["train"].drop(columns="class_label")
    stddevs = train.std(ddof=0).where(train.nunique() > 1)
    scaled = {
        name: ((table[train.columns] - train.mean()) / stddevs).fillna(0)
        for name, table in tables.items()
    }
    _, singular_values, components = np.linalg.svd(scaled["train"], full_matrices=False)
    variances = singular_values**2 / (len(train) - 1)
    retained_components = components[
        : np.argmax(variances.cumsum() > 0.69 * variances.sum()) + 1
    ]
    loadings = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in retained_components]
    )
    return (
        variances,
        loadings,
        {name: table @ loadings.T for name, table in scaled.items()},
    )


def predict_nearest_neighbour_labels(data_dir: str) -> pd.Series:
    *_, scores = brute_force_pca(data_dir)
    nearest_indices = (
        ((scores["test"].to_numpy()[:, None] - scores["train"].to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    return pd.Series(
        read_pandas(data_dir, "train_samples").class_label.to_numpy()[nearest_indices],
        scores["test"].index,
    )


@pytest.mark.parametrize("folder", ["data", "awkward_data"])
def test_pca_components_and_scores_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    variances, loadings, scores = brute_force_pca(data_dir)
    components = queries.pca_components(spark, data_dir).toPandas()
    assert list(components.component_no) == list(range(1, len(loadings) + 1))
    assert np.allclose(np.stack(components.loadings), loadings, atol=1e-9)
    assert np.allclose(components.explained_variance, variances[: len(loadings)])
    assert np.allclose(
        components.cumulative_share,
        variances.cumsum()[: len(loadings)] / variances.sum(),
    )
    for source, rows in (
        queries.pca_projection(spark, data_dir).toPandas().groupby("source")
    ):
        assert len(rows) == len(scores[source])
        assert np.allclose(
            np.stack(rows.scores), scores[source].loc[rows.sample_id], atol=1e-8
        )


def test_folds_are_not_autocorrelated_in_id_order(spark, data):
    folds = (
        queries.stratified_folds(spark, data)
        .toPandas()
        .sort_values("sample_id")
        .fold.to_numpy()
    )
    assert all((folds[lag:] == folds[:-lag]).mean() < 0.15 for lag in (1, 10))


def test_class_probabilities(spark, data):
    rows = queries.mlp_class_probabilities(spark, data).toPandas()
    train = rows[rows.source == "train"]
    probabilities = np.stack(rows.probabilities)
    assert len(rows) == len(read_pandas(data, "train_samples")) + len(
        read_pandas(data, "test_samples")
    )
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-12
    )
    assert (
        np.unique(train.class_label)[probabilities.argmax(axis=1)] == rows.prediction
    ).all()
    assert (train.prediction == train.class_label).mean() > 0.9


@pytest.mark.parametrize(
    "folder, least_accuracy", [("data", 0.9), ("awkward_data", 0.5), ("hollow_data", 0)]
)
def test_cross_validation_uses_stratified_folds(spark, request, folder, least_accuracy):
    data_dir = request.getfixturevalue(folder)
    folds = queries.stratified_folds(spark, data_dir).toPandas().fold
    report = (
        queries.mlp_cross_validation(spark, data_dir).toPandas().sort_values("fold")
    )
    assert list(report.test_rows) == list(np.bincount(folds, minlength=10))
    assert (report.train_rows + report.test_rows == len(folds)).all()
    assert np.allclose(
        report.accuracy, report.correct / report.test_rows, equal_nan=True
    )
    assert (
        np.allclose(report.mean_accuracy, report.accuracy.mean())
        and report.accuracy.mean() >= least_accuracy
    )


def test_submission_labels_agree_with_nearest_neighbour_baseline(spark, data):
    submission = queries.competition_submission(spark, data).toPandas()
    baseline_labels = submission.sample_id.map(predict_nearest_neighbour_labels(data))
    assert sorted(submission.sample_id) == sorted(
        read_pandas(data, "submission_template").sample_id
    )
    assert submission.class_label.isna().equals(baseline_labels.isna())
    assert (submission.class_label == baseline_labels).mean() > 0.85


def test_submission_from_csv_with_different_schema_overwrites_previous_output(
    spark, small_data, awkward_data, tmp_path
):
    run_submission(
        spark, *(f"{small_data}/{table}.parquet" for table in TABLES), str(tmp_path)
    )
    for table in TABLES:
        rows = read_pandas(awkward_data, table).drop(columns="f31", errors="ignore")
        column_mapping = {
            "sample_id": "Id",
            "class_label": "Label",
            "f30": "size (cm.)",
        }
        rows.rename(columns=column_mapping).to_csv(
            tmp_path / f"{table}.csv", index=False
        )

    run_submission(
        spark, *(f"{tmp_path}/{table}.csv" for table in TABLES), str(tmp_path), seed=2
    )

    submission = pd.concat(map(pd.read_csv, (tmp_path / "submission").glob("*.csv")))
    assert list(submission.columns) == ["sample_id", "class_label"] and sorted(
        submission.sample_id
    ) == list(range(3, 34))
    summary = spark.read.parquet(str(tmp_path / "summary")).first()
    assert (*summary[:4], summary.ids_without_test_row) == (
        90,
        30,
        31,
        3,
        submission.class_label.isna().sum(),
    )


def test_submission_raises_on_mismatched_feature_columns(spark, small_data, tmp_path):
    train_path, test_path, template_path = (
        f"{small_data}/{table}.parquet" for table in TABLES
    )
    spark.read.parquet(test_path).withColumnRenamed(
        "f07", "other"
    ).createOrReplaceTempView("renamed_test")
    with pytest.raises(ValueError, match="f07.*other"):
        run_submission(
            spark, train_path, "table:renamed_test", template_path, str(tmp_path)
        )
