"""Distributed training of a classification pipeline: scaler, PCA and neural network.

Rows are shuffled once into shards of bounded size. In each epoch, every shard trains a local copy of the network and
the copies are averaged (federated averaging; McMahan et al., 2017), so only weights are transferred. Cross-validation
models share these epochs, so ten folds need no more scans of the data than a single fit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, element_at, expr, lit, pmod

from lodework.operators import network
from lodework.operators.batches import reduce_partitions, to_list_array, to_matrix
from lodework.operators.moments import (
    feature_array,
    merge_moments,
    moments_by_group,
    empty_moments,
)
from lodework.operators.projection import Projection, fit_projection_from_moments
from lodework.operators.sampling import assign_folds, draw
from lodework.sources.files import list_file_names
from lodework.sources.readers import create_dataframe
from lodework.sources.writers import write_table
from lodework.workspace import checkpoint

MAX_CLASSES = 1_000
# Use one task per shard up to this limit. Beyond it, each task processes up to MAX_SHARDS_PER_TASK shards in sequence.
SINGLE_SHARD_TASKS = 1_024
MAX_SHARDS_PER_TASK = 64
MODEL_TABLE = "classifier"

_MODEL_SCHEMA = """
    features array<string>, means array<double>, deviations array<double>, loadings array<double>,
    variances array<double>, total_variance double, labels array<int>, hidden_units int, parameters array<float>,
    train_rows bigint
"""
_FOLD_REPORT_SCHEMA = """
    fold int, train_rows bigint, test_rows bigint, components int, correct bigint, accuracy double, mean_accuracy double
"""


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The loss is the summed log loss plus ``penalty`` times half the squared L2 weight norm.

    The same schedule applies to any table size and core count. Shards hold up to about ``shard_rows`` rows. In each of
    the ``passes`` epochs, a shard runs ``steps`` minibatches that cover all its rows; smaller shards repeat rows to
    fill them. The learning rate decays linearly from ``rate`` across epochs.
    """

    variance_share: float = 0.69
    hidden_units: int = 300
    penalty: float = 0.5
    seed: int = 43
    passes: int = 4
    shard_rows: int = 20_000
    steps: int = 100
    rate: float = 0.01


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted classifier. ``labels`` is sorted ascending and defines the order of the class probabilities."""

    projection: Projection
    labels: np.ndarray
    hidden_units: int
    parameters: np.ndarray
    train_rows: int

    @property
    def layout(self) -> network.NetworkLayout:
        return network.NetworkLayout(
            len(self.projection.loadings), self.hidden_units, len(self.labels)
        )

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return class probabilities for a raw feature matrix in which nulls are NaN."""
        return network.probabilities(
            self.layout, self.parameters, self.projection.project(values)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` and the most probable label as ``prediction``. Supports streaming DataFrames."""

        @arrow_udf("array<double>")
        def predict_proba(values: pa.Array) -> pa.Array:
            return to_list_array(self.probabilities(to_matrix(values)))

        argmax_position = expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        scored_df = df.withColumn(
            "probabilities", predict_proba(feature_array(self.projection.features))
        )
        return scored_df.withColumn(
            "prediction", element_at(lit(self.labels.tolist()), argmax_position)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier to ``model_dir`` as a single-row table."""
        projection = self.projection
        arrays = (
            projection.means,
            projection.deviations,
            projection.loadings,
            projection.variances,
        )
        row = (
            list(projection.features),
            *(array.ravel().tolist() for array in arrays),
            projection.total_variance,
            self.labels.tolist(),
            self.hidden_units,
            self.parameters.tolist(),
            self.train_rows,
        )
        write_table(
            create_dataframe(spark, [row], _MODEL_SCHEMA), model_dir, MODEL_TABLE
        )


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier | None:
    """Load the classifier from ``model_dir``. Return None if none was saved or the write was interrupted."""
    path = f"{model_dir}/{MODEL_TABLE}"
    row = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if list_file_names(spark, path)
        else None
    )
    if row is None:
        return None
    projection = Projection(
        tuple(row.features),
        np.array(row.means),
        np.array(row.deviations),
        np.reshape(row.loadings, (len(row.variances), len(row.features))),
        np.array(row.variances),
        row.total_variance,
    )
    return Classifier(
        projection,
        np.array(row.labels),
        row.hidden_units,
        np.float32(row.parameters),
        row.train_rows,
    )


def feature_names(df: DataFrame, key: str, label: str) -> list[str]:
    """Return the feature columns: all columns except the key and the label."""
    return [column for column in df.columns if column not in (key, label)]


def fit_classifier(
    df: DataFrame, key: str, label: str, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Fit a classifier on all rows. Labels must be non-null integers."""
    features = feature_names(df, key, label)
    return _fit_classifiers(
        _shuffle_into_shards(_select_examples(df, features, key, label), config),
        features,
        1,
        [None],
        config,
    )[0]


def cross_validate(
    df: DataFrame,
    key: str,
    label: str,
    num_folds: int,
    config: TrainingConfig = TrainingConfig(),
    refit: bool = False,
) -> tuple[DataFrame, Classifier | None]:
    """Run stratified k-fold cross-validation, fitting the scaler, PCA and network on the training folds only.

    Returns one row of metrics per fold and, if ``refit`` is set, a classifier fitted on all rows in the same epochs.
    """
    features = feature_names(df, key, label)
    examples_df = _select_examples(df, features, key, label)
    folds_df = assign_folds(
        examples_df.drop("values"), "label", num_folds, "key", config.seed
    )
    sharded_df = _shuffle_into_shards(examples_df, config, folds_df)
    models = _fit_classifiers(
        sharded_df,
        features,
        num_folds,
        [*range(num_folds), *([None] if refit else [])],
        config,
    )

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for values, labels, fold_ids in map(_unpack_batch, batches):
            counts = np.zeros((num_folds, 2), dtype=np.int64)
            for fold, model in enumerate(models[:num_folds]):
                test_mask = fold_ids == fold
                predicted = model.labels[
                    model.probabilities(values[test_mask]).argmax(axis=1)
                ]
                counts[fold] = test_mask.sum(), (predicted == labels[test_mask]).sum()
            yield counts

    counts = reduce_partitions(
        sharded_df, count_correct, np.add, summary_bytes=16 * num_folds
    ).tolist()
    mean_accuracy = fmean(
        correct / test_rows for test_rows, correct in counts if test_rows
    )
    report = [
        (
            fold,
            model.train_rows,
            test_rows,
            model.layout.inputs,
            correct,
            correct / test_rows if test_rows else None,
            mean_accuracy,
        )
        for fold, (model, (test_rows, correct)) in enumerate(zip(models, counts))
    ]
    return create_dataframe(df.sparkSession, report, _FOLD_REPORT_SCHEMA), (
        models[-1] if refit else None
    )


def _select_examples(
    df: DataFrame, features: Sequence[str], key: str, label: str
) -> DataFrame:
    return df.select(key, feature_array(features), label).toDF("key", "values", "label")


def _unpack_batch(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        to_matrix(batch["values"]),
        batch["label"].to_numpy(),
        batch["fold"].to_numpy(),
    )


def _shuffle_into_shards(
    examples_df: DataFrame, config: TrainingConfig, folds_df: DataFrame | None = None
) -> DataFrame:
    """Partition examples by ``shard`` in random order, adding each key's ``fold`` from ``folds_df`` (default 0)."""
    num_shards = max(1, math.ceil(examples_df.count() / config.shard_rows))
    num_tasks = min(
        num_shards, max(SINGLE_SHARD_TASKS, math.ceil(num_shards / MAX_SHARDS_PER_TASK))
    )
    # Union the fold assignments with the examples and match them by key in a window, to avoid joining the features.
    df = examples_df.withColumn("fold", lit(0))
    df = df if folds_df is None else df.unionByName(folds_df, allowMissingColumns=True)
    hashed_df = df.withColumn("draw", draw("key", config.seed, "shards"))
    sharded_df = hashed_df.withColumn(
        "shard", pmod("draw", num_shards).cast("int")
    ).repartitionById(num_tasks, "shard")
    with_folds_df = sharded_df.withColumn(
        "fold", F.max("fold").over(Window.partitionBy("shard", "draw", "key"))
    )
    return checkpoint(
        with_folds_df.filter("values IS NOT NULL")
        .sortWithinPartitions("shard", "draw")
        .drop("draw", "key")
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield the id and rows of each shard in a partition, one shard at a time."""
    runs = (
        (int(shard_id), batch.slice(start, length))
        for batch in batches
        for shard_id, start, length in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        )
    )
    for shard_id, shard_runs in groupby(runs, lambda run: run[0]):
        yield shard_id, pa.Table.from_batches(rows for _, rows in shard_runs)


def _fit_classifiers(
    sharded_df: DataFrame,
    features: Sequence[str],
    num_folds: int,
    test_folds: Sequence[int | None],
    config: TrainingConfig,
) -> list[Classifier]:
    """Fit one classifier per entry of ``test_folds``, holding out that fold. An entry of None trains on all rows."""
    labels = [
        row.label for row in sharded_df.select("label").distinct().take(MAX_CLASSES + 1)
    ]
    if not 0 < len(labels) <= MAX_CLASSES or None in labels:
        raise ValueError(
            f"training needs between 1 and {MAX_CLASSES} classes and a label on every row"
        )

    fold_moments = moments_by_group(
        sharded_df, col("values"), len(features), col("fold"), num_folds
    )
    models = []
    for test_fold in test_folds:
        train_moments = (
            moments for fold, moments in enumerate(fold_moments) if fold != test_fold
        )
        moments = reduce(merge_moments, train_moments, empty_moments(len(features)))
        projection = fit_projection_from_moments(
            moments, features, config.variance_share
        )
        layout = network.NetworkLayout(
            len(projection.loadings), config.hidden_units, len(labels)
        )
        initial_parameters = network.initialize_parameters(
            layout, np.random.default_rng(config.seed)
        )
        models.append(
            Classifier(
                projection,
                np.sort(labels),
                config.hidden_units,
                initial_parameters,
                moments.rows,
            )
        )

    for epoch in range(config.passes):
        models = _train_epoch(sharded_df, models, test_folds, config, epoch)
    return models


def _train_epoch(
    sharded_df: DataFrame,
    models: list[Classifier],
    test_folds: Sequence[int | None],
    config: TrainingConfig,
    epoch: int,
) -> list[Classifier]:
    """Train every model on every shard, then average the parameters weighted by each shard's training row count."""
    learning_rate = config.rate * (1 - epoch / config.passes)

    def train_on_shard(
        model: Classifier, values: np.ndarray, labels: np.ndarray, shard_id: int
    ) -> tuple[int, np.ndarray]:
        rng = np.random.default_rng([config.seed, epoch, shard_id])
        minibatches = network.make_minibatches(
            len(labels), config.steps, config.shard_rows, rng
        )
        inputs = model.projection.project(values)
        classes = model.labels.searchsorted(labels)
        weight_decay = config.penalty / max(model.train_rows, 1)
        parameters = network.run_adam(
            model.layout,
            model.parameters,
            inputs,
            classes,
            minibatches,
            learning_rate,
            weight_decay,
        )
        return len(labels), len(labels) * parameters.astype(float)

    def train_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple[int, np.ndarray]]]:
        for shard_id, rows in _iter_shards(batches):
            values, labels, fold_ids = _unpack_batch(rows)
            train_masks = (fold_ids != test_fold for test_fold in test_folds)
            yield [
                train_on_shard(model, values[mask], labels[mask], shard_id)
                for model, mask in zip(models, train_masks)
            ]

    def merge_sums(left: list, right: list) -> list:
        return [(a[0] + b[0], a[1] + b[1]) for a, b in zip(left, right)]

    sums = reduce_partitions(
        sharded_df,
        train_partition,
        merge_sums,
        sum(2 * model.parameters.nbytes for model in models),
    )
    return [
        replace(model, parameters=np.float32(total / num_rows)) if num_rows else model
        for model, (num_rows, total) in zip(models, sums)
    ]
