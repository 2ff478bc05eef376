"""Streaming inference on contest samples arriving in a directory of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodework.operators.classifier import fit_classifier, load_classifier
from lodework.plans.contest.samples import KEY_COLUMN, LABEL_COLUMN, read_samples
from lodework.sources.readers import read_stream
from lodework.sources.schemas import TEST_SAMPLES, TRAIN_SAMPLES, TableSpec
from lodework.streaming.tables import start_append_stream

PREDICTIONS_TABLE = "predictions"


def start_scoring(
    spark: SparkSession, train: str, samples: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends a prediction for each incoming row, using the classifier saved under ``output``.

    The first run fits and saves the classifier. Later runs load it, so a table never mixes predictions from two models.
    """
    if load_classifier(spark, output) is None:
        fit_classifier(
            read_samples(spark, train, TRAIN_SAMPLES), KEY_COLUMN, LABEL_COLUMN
        ).save(spark, output)
    classifier = load_classifier(spark, output)
    input_spec = TableSpec(
        TEST_SAMPLES.name,
        {
            KEY_COLUMN: "bigint",
            **dict.fromkeys(classifier.projection.features, "double"),
        },
    )
    predictions_df = classifier.transform(
        read_stream(spark, samples, input_spec)
    ).select(KEY_COLUMN, "prediction")
    return start_append_stream(predictions_df, f"{output}/{PREDICTIONS_TABLE}", every)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{KEY_COLUMN} bigint, prediction int").parquet(
        f"{output}/{PREDICTIONS_TABLE}"
    )
