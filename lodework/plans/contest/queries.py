"""Queries over the ``train_samples``, ``test_samples`` and ``submission_template`` tables in a data directory.

Models and transformations are never fitted on test data.
"""

from pyspark.sql import DataFrame, SparkSession

from lodework.operators.classifier import (
    TrainingConfig,
    cross_validate,
    feature_names,
    fit_classifier,
)
from lodework.operators.moments import covariance_matrix
from lodework.operators.projection import Projection, fit_projection
from lodework.operators.sampling import assign_folds
from lodework.plans.contest import samples
from lodework.plans.contest.samples import NUM_FOLDS, KEY_COLUMN, LABEL_COLUMN
from lodework.plans.contest.submission import run_submission
from lodework.sources.readers import load, get_table_path
from lodework.sources.schemas import SUBMISSION_TEMPLATE, TEST_SAMPLES, TRAIN_SAMPLES
from lodework.workspace import generate_folder_path


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, TRAIN_SAMPLES), load(spark, data_dir, TEST_SAMPLES)


def _fit_pca(train_df: DataFrame) -> Projection:
    return fit_projection(
        train_df,
        feature_names(train_df, KEY_COLUMN, LABEL_COLUMN),
        TrainingConfig.variance_share,
    )


def competition_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contest job end to end and write its output to the shared directory."""
    input_paths = (
        get_table_path(data_dir, table)
        for table in (TRAIN_SAMPLES, TEST_SAMPLES, SUBMISSION_TEMPLATE)
    )
    return run_submission(
        spark, *input_paths, generate_folder_path(spark, "submission")
    )


def samples_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training and test set sizes, feature count and class distribution."""
    return samples.build_overview(*_load_train_test(spark, data_dir))


def submission_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that appear in either the submission template or the test set, but not both."""
    return samples.mismatched_ids(
        load(spark, data_dir, TEST_SAMPLES), load(spark, data_dir, SUBMISSION_TEMPLATE)
    )


def features_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize training and test features using the training means and standard deviations. Nulls become 0."""
    train_df, test_df = _load_train_test(spark, data_dir)
    return samples.union_train_test(train_df, test_df).select(
        "source",
        KEY_COLUMN,
        _fit_pca(train_df).standardized().alias("features"),
        LABEL_COLUMN,
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between training features to show how redundant they are."""
    train_df = load(spark, data_dir, TRAIN_SAMPLES)
    feature_pairs = covariance_matrix(
        train_df, feature_names(train_df, KEY_COLUMN, LABEL_COLUMN)
    ).filter("column_a < column_b")
    return feature_pairs.selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "pairs", "correlation"
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest principal components that explain over 69% of the variance of the scaled training features."""
    return samples.build_component_report(
        spark, _fit_pca(load(spark, data_dir, TRAIN_SAMPLES))
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project training and test rows onto the components from ``pca_components``."""
    train_df, test_df = _load_train_test(spark, data_dir)
    return samples.union_train_test(train_df, test_df).select(
        "source", KEY_COLUMN, _fit_pca(train_df).scores().alias("scores"), LABEL_COLUMN
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training rows to ten folds, stratified by class."""
    return assign_folds(
        load(spark, data_dir, TRAIN_SAMPLES).select(KEY_COLUMN, LABEL_COLUMN),
        LABEL_COLUMN,
        NUM_FOLDS,
        KEY_COLUMN,
        TrainingConfig.seed,
    )


def mlp_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLP classifier's prediction and class probabilities for every training and test row."""
    train_df, test_df = _load_train_test(spark, data_dir)
    scored_df = fit_classifier(train_df, KEY_COLUMN, LABEL_COLUMN).transform(
        samples.union_train_test(train_df, test_df)
    )
    return scored_df.select(
        "source", KEY_COLUMN, LABEL_COLUMN, "prediction", "probabilities"
    )


def mlp_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLP classifier's per-fold accuracy from ten-fold cross-validation on ``stratified_folds``."""
    report, _ = cross_validate(
        load(spark, data_dir, TRAIN_SAMPLES), KEY_COLUMN, LABEL_COLUMN, NUM_FOLDS
    )
    return report
