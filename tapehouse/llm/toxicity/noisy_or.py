"""Multiple-instance logistic regression: a document is toxic if any of its sentences is.

A sentence is toxic with probability p = sigmoid(bias + the weights of its terms). A document is
clean only if all its sentences are clean and no unmodelled cause (the leak) makes it toxic:
P(clean) = (1 - leak) * prod(1 - p). Each factor is represented as a hazard, -log(1 - p), so the
product becomes a sum. Based on Maron and Lozano-Pérez, "A Framework for Multiple-Instance Learning" (1998).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
# L1 penalty in nats per unit of weight. Drives the weights of uninformative terms to zero.
_WEIGHT_PENALTY = 0.15
# Prior on the leak, expressed as a pseudo-count of empty documents per class.
_PRIOR_DOCUMENTS = 1.0


@dataclass(frozen=True)
class SentenceBags:
    """Labelled documents represented as bags of sentences.

    Per document: `labels` and `plain`, the number of sentences with no vocabulary term.
    Per remaining sentence: `documents`, its document index.
    Per term occurrence: `sentences` and `terms`, its sentence index and vocabulary index.
    """

    labels: np.ndarray
    plain: np.ndarray
    documents: np.ndarray
    sentences: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class NoisyOrModel:
    """Noisy-OR model with term `weights`, a sentence `bias` and a `leak` logit."""

    weights: np.ndarray
    bias: float
    leak: float

    def logits(
        self,
        sentence_indices: np.ndarray,
        term_indices: np.ndarray,
        sentence_count: int,
    ) -> np.ndarray:
        """Compute the logit of each sentence from its term occurrences."""
        return self.bias + np.bincount(
            sentence_indices, self.weights[term_indices], sentence_count
        )

    def hazards(
        self, logits: np.ndarray, document_indices: np.ndarray, document_count: int
    ) -> np.ndarray:
        """Compute -log P(clean) for each document from its sentence logits."""
        return softplus(self.leak) + np.bincount(
            document_indices, softplus(logits), document_count
        )

    def gradient(self, bags: SentenceBags) -> np.ndarray:
        """Compute the negative log-likelihood gradient with respect to the weights, bias and leak."""
        logits = self.logits(bags.sentences, bags.terms, len(bags.documents))
        hazards = self.hazards(logits, bags.documents, len(bags.labels))
        hazards += bags.plain * softplus(self.bias)
        hazard_grad = 1 + bags.labels / np.expm1(-hazards)
        logit_grad = hazard_grad[bags.documents] * sigmoid(logits)
        weight_grad = np.bincount(
            bags.terms, logit_grad[bags.sentences], len(self.weights)
        )
        bias_grad = logit_grad.sum() + (hazard_grad * bags.plain).sum() * sigmoid(
            self.bias
        )
        return np.append(
            weight_grad, [bias_grad, hazard_grad.sum() * sigmoid(self.leak)]
        )

    @classmethod
    def fit(cls, bags: SentenceBags, initial_weights: np.ndarray) -> NoisyOrModel:
        """Fit the model with full-batch Adam, starting from `initial_weights`.

        Weights are constrained to be non-negative, so padding with benign words cannot mask toxic ones.
        """
        base_rate = (bags.labels.sum() + 1) / (
            bags.plain.sum() + len(bags.documents) + 100
        )
        params = np.append(initial_weights, [np.log(base_rate / 2)] * 2)
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, _TRAINING_STEPS + 1 if len(bags.labels) else 0):
            gradient = cls(params[:-2], *params[-2:]).gradient(bags)
            gradient[:-2] += _WEIGHT_PENALTY
            gradient[-1] += _PRIOR_DOCUMENTS * (2 * sigmoid(params[-1]) - 1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.95**step) ** 0.5
                / (1 - 0.9**step)
            )
            params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            params[:-2].clip(0, out=params[:-2])
        return cls(params[:-2], *params[-2:].tolist())


def softplus(logits: np.ndarray | float) -> np.ndarray:
    """Return the hazard -log(1 - p), where p = sigmoid(logits)."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return -np.expm1(-softplus(logits))
