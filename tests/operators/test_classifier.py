import numpy as np
import pytest

from lodework.operators import network
from lodework.operators.classifier import (
    TrainingConfig,
    cross_validate,
    fit_classifier,
    load_classifier,
)
from lodework.sources.readers import create_dataframe
from tests.support import assert_same_rows

SMALL_MODEL_PARAMS = {"variance_share": 0.99, "hidden_units": 20}


@pytest.fixture(scope="module")
def quadrants(spark):
    """Return a two-class XOR dataset (not linearly separable), sorted by label."""
    points = np.random.default_rng(1).uniform(-1, 1, (4000, 2)).tolist()
    rows = [
        (row_id, x, 1e4 * y, 3 if x * y > 0 else -8)
        for row_id, (x, y) in enumerate(points)
    ]
    rows.sort(key=lambda row: row[-1])
    return create_dataframe(spark, rows, "id bigint, x double, y double, label int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    layout = network.NetworkLayout(3, 7, 4)
    weight_decay = 0.1
    parameters = network.initialize_parameters(layout, rng).astype(float)
    inputs = rng.normal(size=(20, 3))
    classes = rng.integers(4, size=20)

    def compute_loss(theta: np.ndarray) -> float:
        likelihood = network.probabilities(layout, theta, inputs)[
            np.arange(20), classes
        ]
        return -np.log(likelihood).mean() + weight_decay / 2 * np.sum(
            theta[: layout.weights] ** 2
        )

    perturbations = 1e-6 * np.eye(len(parameters))
    expected = [
        (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert network.compute_gradient(
        layout, parameters, inputs, classes, weight_decay
    ) == pytest.approx(expected, abs=1e-6)


def test_held_out_accuracy_on_nonlinear_decision_boundary(quadrants):
    report_df, _ = cross_validate(
        quadrants, "id", "label", 4, TrainingConfig(**SMALL_MODEL_PARAMS)
    )
    assert report_df.first().mean_accuracy > 0.95


def test_cross_validation_has_no_data_leakage(spark):
    rng = np.random.default_rng(2)
    rows = [
        (row_id, *rng.normal(size=12).tolist(), row_id % 2) for row_id in range(200)
    ]
    noise_df = create_dataframe(
        spark,
        rows,
        f"id bigint, {''.join(f'x{n} double, ' for n in range(12))} label int",
    )
    report_df, refit_model = cross_validate(
        noise_df,
        "id",
        "label",
        5,
        TrainingConfig(variance_share=0.99, penalty=0),
        refit=True,
    )
    assert refit_model.transform(noise_df).filter("prediction = label").count() > 190
    assert report_df.first().mean_accuracy < 0.65


def test_larger_penalty_shrinks_weights(quadrants):
    models = [
        fit_classifier(
            quadrants,
            "id",
            "label",
            TrainingConfig(penalty=penalty, **SMALL_MODEL_PARAMS),
        )
        for penalty in (0.5, 200)
    ]
    low_penalty_norm, high_penalty_norm = (
        np.linalg.norm(model.parameters[: model.layout.weights]) for model in models
    )
    assert high_penalty_norm < low_penalty_norm / 2


def test_fit_is_independent_of_input_partitioning(quadrants):
    input_dfs = quadrants, quadrants.repartition(3)
    first, second = (
        fit_classifier(df, "id", "label", TrainingConfig(**SMALL_MODEL_PARAMS))
        for df in input_dfs
    )
    assert np.array_equal(first.parameters, second.parameters)


def test_save_and_load_preserves_predictions(spark, quadrants, tmp_path):
    assert load_classifier(spark, str(tmp_path)) is None
    model = fit_classifier(
        quadrants, "id", "label", TrainingConfig(**SMALL_MODEL_PARAMS)
    )
    model.save(spark, str(tmp_path))
    assert_same_rows(
        load_classifier(spark, str(tmp_path)).transform(quadrants),
        model.transform(quadrants),
    )


def test_probabilities_are_independent_of_batching(quadrants):
    model = fit_classifier(quadrants, "id", "label")
    features = np.random.default_rng(3).normal(size=(101, 2))
    per_row_probabilities = np.concatenate(
        [model.probabilities(row[None]) for row in features]
    )
    assert np.array_equal(model.probabilities(features), per_row_probabilities)


def test_sharded_fit_is_independent_of_core_and_task_count(
    spark, quadrants, monkeypatch
):
    def fit_parameters(num_cores: int) -> np.ndarray:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        monkeypatch.setattr(
            "lodework.operators.classifier.SINGLE_SHARD_TASKS", num_cores
        )
        model = fit_classifier(
            quadrants,
            "id",
            "label",
            TrainingConfig(shard_rows=700, **SMALL_MODEL_PARAMS),
        )
        assert model.transform(quadrants).filter("prediction = label").count() > 3_800
        return model.parameters

    assert np.allclose(fit_parameters(2), fit_parameters(64), rtol=0, atol=1e-6)


def test_cross_validation_shuffles_features_once_into_bounded_partitions(
    quadrants, monkeypatch
):
    plans = []
    partition_sizes = []
    original_checkpoint = type(quadrants).checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "values" in df.columns:
            plans.append(
                df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .partition("Initial Plan")[0]
            )
            partition_sizes.extend(checkpointed_df.rdd.glom().map(len).collect())
        return checkpointed_df

    monkeypatch.setattr(type(quadrants), "checkpoint", checkpoint_spy)
    cross_validate(
        quadrants,
        "id",
        "label",
        2,
        TrainingConfig(shard_rows=250, passes=1, **SMALL_MODEL_PARAMS),
    )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 320
