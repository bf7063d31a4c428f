"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tapehouse.llm.learning import (
    fit_temperature,
    logit_gradient,
    minimise_with_adam,
    softmax,
)

_HIDDEN_UNITS = 32
_STEPS = 3_000
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
# Every fifth example is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer and a softmax over two logits."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
        """Train on pre-shuffled examples labelled 0 or 1. With no examples, all scores are 0.5."""
        calibration_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        inputs = features[~calibration_mask]
        targets = labels[~calibration_mask]
        input_dim = features.shape[1]
        scaler_inputs = inputs if len(inputs) else np.zeros((1, input_dim))
        network = cls(
            centre=scaler_inputs.mean(axis=0),
            scale=scaler_inputs.std(axis=0) + 1e-3,
            hidden_weights=np.random.default_rng(0).normal(
                0, input_dim**-0.5, (input_dim, _HIDDEN_UNITS)
            ),
            hidden_bias=np.zeros(_HIDDEN_UNITS),
            output_weights=np.zeros((_HIDDEN_UNITS, 2)),
            output_bias=np.zeros(2),
        )
        minimise_with_adam(
            network._parameters(),
            lambda batch_indices: network._gradients(
                inputs[batch_indices], targets[batch_indices]
            ),
            len(inputs),
            _STEPS,
            _LEARNING_RATE,
        )
        _, _, logits = network._layers(features[calibration_mask])
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_mask])
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        _, _, logits = self._layers(features)
        return softmax(logits / self.temperature)[:, 1]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def _parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._layers(features)
        grad_logits = logit_gradient(logits, labels)
        grad_hidden = grad_logits @ self.output_weights.T * (hidden > 0)
        return [
            inputs.T @ grad_hidden + _WEIGHT_DECAY * self.hidden_weights,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits + _WEIGHT_DECAY * self.output_weights,
            grad_logits.sum(axis=0),
        ]
