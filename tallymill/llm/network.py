"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.training import fit_logistic, sigmoid

_STEPS, _BATCH_ROWS = 1200, 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
_FOLDS = 3
_MAX_TEMPERATURE = 20.0


class Network(NamedTuple):
    """A ReLU hidden layer followed by a linear output layer."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def _compute_gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray, weight_decay: float
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with weight decay, in `Network` field order."""
    hidden = network.hidden(inputs)
    output_errors = (
        sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(output_errors, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + weight_decay * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + weight_decay * network.output_weights,
        output_errors.sum(keepdims=True),
    ]


def _train(inputs: np.ndarray, labels: np.ndarray, units: int) -> Network:
    """Train with mini-batch Adam and linear learning rate decay. If a class is missing, fit only the base rate."""
    rng = np.random.default_rng(0)
    base_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    network = Network(
        rng.normal(0, 0.3, (inputs.shape[1], units)),
        np.zeros(units),
        np.zeros(units),
        base_logit,
    )
    if len(np.unique(labels)) < 2:
        return network

    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network[:-1]
    ]
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            network, inputs[batch_idx], labels[batch_idx], _WEIGHT_DECAY / len(labels)
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def fit_network(inputs: np.ndarray, labels: np.ndarray, units: int = 32) -> Network:
    """Train on all rows, then fit the temperature to out-of-fold logits from stratified cross-validation."""
    network = _train(inputs, labels, units)
    if np.bincount(labels, minlength=2).min() < _FOLDS:
        return network
    folds = np.empty(len(labels), int)
    out_of_fold_logits = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    for fold in range(_FOLDS):
        held_out = folds == fold
        out_of_fold_logits[held_out] = _train(
            inputs[~held_out], labels[~held_out], units
        ).logits(inputs[held_out])
    (inverse_temperature,) = fit_logistic(out_of_fold_logits[:, None], labels)
    return network._replace(
        temperature=1 / max(inverse_temperature, 1 / _MAX_TEMPERATURE)
    )
