"""Contest job: builds a submission file from the training, test and template tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodework.operators.classifier import TrainingConfig, cross_validate
from lodework.plans.contest.samples import (
    NUM_FOLDS,
    KEY_COLUMN,
    LABEL_COLUMN,
    mismatched_ids,
    read_samples,
    require_matching_features,
)
from lodework.sources.readers import create_dataframe, read_input
from lodework.sources.schemas import SUBMISSION_TEMPLATE, TEST_SAMPLES, TRAIN_SAMPLES
from lodework.sources.writers import write_csv, write_table

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    train_rows bigint, test_rows bigint, features int, classes int, components int, mean_accuracy double,
    ids_without_test_row bigint
"""


def run_submission(
    spark: SparkSession,
    train: str,
    test: str,
    template: str,
    output: str,
    seed: int = TrainingConfig.seed,
) -> DataFrame:
    """Train and cross-validate the MLP classifier, then write its predictions for the template IDs as CSV.

    Writes four datasets under ``output``: ``submission`` (the CSV), ``cross_validation`` (per-fold metrics),
    ``mismatched_ids`` (IDs in only one of the template and test set) and ``summary`` (counts and mean accuracy).
    Returns the submission as written; IDs with no matching test row have a null label.
    """
    train_df = read_samples(spark, train, TRAIN_SAMPLES)
    test_df = read_samples(spark, test, TEST_SAMPLES)
    template_df = read_input(spark, template, SUBMISSION_TEMPLATE)
    features = require_matching_features(train_df, test_df)

    fold_metrics_df, classifier = cross_validate(
        train_df,
        KEY_COLUMN,
        LABEL_COLUMN,
        NUM_FOLDS,
        TrainingConfig(seed=seed),
        refit=True,
    )
    write_table(fold_metrics_df, output, "cross_validation")
    mismatches_df = write_table(
        mismatched_ids(test_df, template_df), output, "mismatched_ids"
    )
    summary_row = (
        classifier.train_rows,
        test_df.count(),
        len(features),
        len(classifier.labels),
        classifier.layout.inputs,
        fold_metrics_df.first().mean_accuracy,
        mismatches_df.filter("problem = 'no_test_row'").count(),
    )
    summary_df = create_dataframe(spark, [summary_row], _SUMMARY_SCHEMA)
    write_table(summary_df, output, "summary")
    logger.info("contest summary: %s", summary_df.first().asDict())

    predictions_df = (
        classifier.transform(test_df)
        .select(KEY_COLUMN, "prediction")
        .toDF(KEY_COLUMN, LABEL_COLUMN)
    )
    return write_csv(
        template_df.join(predictions_df, KEY_COLUMN, "left").sortWithinPartitions(
            KEY_COLUMN
        ),
        output,
        "submission",
    )
