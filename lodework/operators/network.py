"""Per-task NumPy routines for a neural network with one hidden ReLU layer.

MLlib's multilayer perceptron supports neither ReLU nor L2 regularisation. ``classifier`` distributes the training.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from lodework.operators.batches import deterministic_matmul

# Adam's beta1 and beta2 decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999
_EPSILON = 1e-8


class NetworkLayout(NamedTuple):
    """The layer sizes of a network. Parameters are stored as one flat vector so they can be averaged across shards."""

    inputs: int
    hidden: int
    classes: int

    def split(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the hidden and output weights (one row per unit), then the hidden and output biases."""
        hidden_end = self.hidden * self.inputs
        weights_end = self.weights
        return (
            parameters[:hidden_end].reshape(self.hidden, self.inputs),
            parameters[hidden_end:weights_end].reshape(self.classes, self.hidden),
            parameters[weights_end : weights_end + self.hidden],
            parameters[weights_end + self.hidden :],
        )

    @property
    def weights(self) -> int:
        return self.hidden * (self.inputs + self.classes)


def initialize_parameters(
    layout: NetworkLayout, rng: np.random.Generator
) -> np.ndarray:
    """Return parameters drawn with Glorot uniform initialisation (Glorot and Bengio, 2010)."""
    parameters = rng.uniform(
        -1, 1, layout.weights + layout.hidden + layout.classes
    ).astype(np.float32)
    for view, adjacent_layer_size in zip(
        layout.split(parameters), (layout.inputs, layout.classes) * 2
    ):
        view *= (6 / (layout.hidden + adjacent_layer_size)) ** 0.5
    return parameters


def probabilities(
    layout: NetworkLayout, parameters: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the predicted class probabilities for each row."""
    hidden_weights, output_weights, hidden_bias, output_bias = layout.split(
        parameters.astype(float)
    )
    hidden = np.maximum(deterministic_matmul(inputs, hidden_weights) + hidden_bias, 0)
    return _softmax(deterministic_matmul(hidden, output_weights) + output_bias)


def compute_gradient(
    layout: NetworkLayout,
    parameters: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Compute the gradient of the mean log loss plus ``l2_penalty`` times half the sum of squared weights."""
    hidden_weights, output_weights, hidden_bias, output_bias = layout.split(parameters)
    hidden = inputs @ hidden_weights.T
    hidden += hidden_bias
    relu_mask = hidden > 0
    hidden *= relu_mask
    output_grad = _softmax(hidden @ output_weights.T + output_bias)
    output_grad[np.arange(len(labels)), labels] -= 1
    output_grad /= len(labels)
    hidden_grad = output_grad @ output_weights
    hidden_grad *= relu_mask
    gradient = np.concatenate(
        [
            hidden_grad.T @ inputs,
            output_grad.T @ hidden,
            hidden_grad.sum(axis=0),
            output_grad.sum(axis=0),
        ],
        axis=None,
    )
    gradient[: layout.weights] += l2_penalty * parameters[: layout.weights]
    return gradient


def make_minibatches(
    num_rows: int, num_batches: int, num_samples: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split all shuffled row indices into near-equal minibatches, reshuffling and repeating to reach ``num_samples``."""
    if not num_rows:
        return []
    indices = np.concatenate(
        [rng.permutation(num_rows) for _ in range(math.ceil(num_samples / num_rows))]
    )
    return np.array_split(indices[: max(num_rows, num_samples)], num_batches)


def run_adam(
    layout: NetworkLayout,
    parameters: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    batches: Iterable[np.ndarray],
    learning_rate: float,
    l2_penalty: float,
) -> np.ndarray:
    """Run one Adam step per batch of row indices and return the updated parameters."""
    parameters = parameters.copy()
    inputs = inputs.astype(np.float32)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, batch in enumerate(batches, start=1):
        gradient = compute_gradient(
            layout, parameters, inputs[batch], labels[batch], l2_penalty
        )
        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient * gradient - second_moment)
        bias_corrected_rate = (
            learning_rate
            * (1 - _SCALE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM_DECAY**step)
        )
        parameters -= (
            bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
        )
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
