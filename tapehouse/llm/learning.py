"""NumPy training utilities shared by the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_BATCH_SIZE = 128
_TEMPERATURES = np.geomspace(0.25, 8, 101)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities, one row per example."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logit_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient / len(labels)


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam, decaying the learning rate linearly to zero.

    `gradient_fn` receives the example indices of a mini-batch.
    """
    rng = np.random.default_rng(0)
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, num_steps + 1 if num_examples else 0):
        gradients = gradient_fn(rng.integers(num_examples, size=_BATCH_SIZE))
        step_size = (
            learning_rate
            * (1 - step / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with one pseudo-example, so that a perfectly
    classified sample does not produce more confidence than its size supports.
    """
    if not len(labels):
        return 1.0
    targets = np.full(logits.shape, 1 / (len(labels) + 1) / logits.shape[1])
    targets[np.arange(len(labels)), labels] += len(labels) / (len(labels) + 1)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
