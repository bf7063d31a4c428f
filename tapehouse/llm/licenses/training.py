"""Train the paragraph classifier, a logistic regression on sparse word n-grams.

Positive examples are generated from the templates. The unknown class is trained on hard negatives
and on paragraphs sampled from the corpus, which also serve as background text for augmentation.
"""

from __future__ import annotations

import textwrap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import DOC_KEY_COLUMNS, bounded_sample, create_literal_df
from tapehouse.llm.learning import (
    fit_temperature,
    logit_gradient,
    minimise_with_adam,
    softmax,
)
from tapehouse.llm.licenses.features import hash_ngrams, split_paragraphs
from tapehouse.llm.licenses.templates import (
    FAMILIES,
    GRANT_PHRASES,
    HARD_NEGATIVES,
    NEGATIONS,
    NOTICE_TEMPLATES,
    SUBJECTS,
    UNKNOWN,
    LicenseFamily,
)
from tapehouse.sources.tables import materialized

MAX_CORPUS_PARAGRAPHS = 2_000
_EXAMPLES_PER_FAMILY = 400
# Clauses are also wrapped at these widths to train on fragments like those found in excerpts.
_LINE_WIDTHS = (60, 70, 90, 120, 160, 200)
_STEPS = 2_000
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_CALIBRATION_FRACTION = 0.2
_UNKNOWN_BIAS_OFFSETS = np.linspace(-4, 4, 81)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated per-class weights and biases, plus the template n-grams. Class 0 is unknown."""

    classes: tuple[str, ...]
    bias: list[float]
    weights: dict[int, list[float]]
    templates: dict[str, list[list[int]]]
    reservations: dict[str, list[list[int]]]


def train_license_model(
    documents: DataFrame,
    families: Sequence[LicenseFamily] = FAMILIES,
    max_corpus_paragraphs: int = MAX_CORPUS_PARAGRAPHS,
) -> LicenseModel:
    """Train the classifier on the templates and up to `max_corpus_paragraphs` from `documents`.

    Paragraphs are sampled by hash and labelled unknown; any that contain a template are dropped.
    With an empty corpus, the hard negatives are the only unknown examples.
    """
    classes = (UNKNOWN, *(family.name for family in families))
    schema = "label int, use string, text string"
    synthetic = create_literal_df(
        documents.sparkSession, list(_generate_template_rows(families)), schema
    )
    synthetic = synthetic.select("label", "use", hash_ngrams(F.col("text"))).collect()
    ngrams_by_kind = {
        kind: {name: [] for name in classes[1:]} for kind in ("template", "reservation")
    }
    for label, kind, ngrams in synthetic:
        if kind:
            ngrams_by_kind[kind][classes[label]].append(ngrams)
    templates = [ngrams for _, kind, ngrams in synthetic if kind]
    vocabulary = np.unique([ngram for _, _, ngrams in synthetic for ngram in ngrams])
    background = [
        ngrams
        for ngrams in _sample_corpus_ngrams(
            documents, max_corpus_paragraphs, vocabulary
        )
        if not any(ngrams.issuperset(template) for template in templates)
    ]
    features, labels = _build_training_examples(
        _build_incidence_matrix([ngrams for _, _, ngrams in synthetic], vocabulary),
        np.array([label for label, _, _ in synthetic]),
        _build_incidence_matrix([set(), *background], vocabulary),
    )
    weights, bias = _fit_and_calibrate(features, labels, len(classes))
    return LicenseModel(
        classes,
        bias.tolist(),
        dict(zip(vocabulary.tolist(), weights.round(4).tolist())),
        ngrams_by_kind["template"],
        ngrams_by_kind["reservation"],
    )


def _generate_template_rows(families: Sequence[LicenseFamily]) -> Iterator[dict]:
    def make_row(label: int, text: str, kind: str | None = None) -> dict:
        return {"label": label, "use": kind, "text": text}

    subjects = cycle(SUBJECTS)
    hard_negatives = cycle(HARD_NEGATIVES)
    yield from (make_row(0, text) for text in HARD_NEGATIVES)
    for label, family in enumerate(families, 1):
        yield from (make_row(label, text, "template") for text in family.templates())
        yield from (
            make_row(label, text, "reservation") for text in family.reservations
        )
        for clause, width in product(
            family.clauses + family.reservations, _LINE_WIDTHS
        ):
            lines = textwrap.wrap(clause, width)
            min_length = min(len(clause), width // 2)
            yield from (
                make_row(label, line) for line in lines if len(line) >= min_length
            )
        names = family.names + family.vague_names
        versions = ("", *family.versions)
        for (name, grant), subject in zip(product(names, GRANT_PHRASES), subjects):
            yield make_row(label, f"{subject} {grant} the {name}.")
            yield from (
                make_row(0, f"{subject} {negation} {grant} the {name}.")
                for negation in NEGATIONS
            )
            # Oversample the hard negatives so that the negated grants do not outweigh them.
            yield make_row(0, next(hard_negatives))
        for offset, notice in enumerate(NOTICE_TEMPLATES):
            for index, name in enumerate(names, offset):
                yield make_row(
                    label, notice.format(f"{name} {versions[index % len(versions)]}")
                )


def _sample_corpus_ngrams(
    documents: DataFrame, sample_size: int, vocabulary: np.ndarray
) -> list[set[int]]:
    """Collect the in-vocabulary n-grams of sampled paragraphs, bounding both row count and size."""
    texts_df = documents.select("doc_id", "text")
    sampled_docs_df, _ = materialized(
        bounded_sample(texts_df, sample_size, *texts_df.columns)
    )
    paragraphs_df = bounded_sample(
        split_paragraphs(sampled_docs_df), sample_size, *DOC_KEY_COLUMNS, "paragraph"
    )
    vocabulary_col = F.from_json(F.lit(str(vocabulary.tolist())), "array<long>")
    ngrams_df = paragraphs_df.select(
        F.array_intersect(hash_ngrams(F.col("text")), vocabulary_col)
    )
    return [set(ngrams) for (ngrams,) in ngrams_df.collect()]


def _build_incidence_matrix(rows: Sequence, vocabulary: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(rows), len(vocabulary)), bool)
    for row_index, ngrams in enumerate(rows):
        matrix[
            row_index, np.searchsorted(vocabulary, np.fromiter(ngrams, np.int64))
        ] = True
    return matrix


def _build_training_examples(
    synthetic: np.ndarray, labels: np.ndarray, background: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a training set with balanced families and a larger unknown class.

    Feature dropout is applied to every synthetic example, and half are mixed with background text.
    """
    rng = np.random.default_rng(0)
    num_families = labels.max()
    class_sizes = [
        num_families * _EXAMPLES_PER_FAMILY,
        *[_EXAMPLES_PER_FAMILY] * num_families,
    ]
    indices = np.concatenate(
        [
            rng.choice(np.flatnonzero(labels == label), size)
            for label, size in enumerate(class_sizes)
        ]
    )
    masked = synthetic[indices] & (
        rng.integers(20, size=synthetic[indices].shape, dtype=np.uint8) > 0
    )
    noise = rng.choice(background, len(indices)) & (rng.random((len(indices), 1)) < 0.5)
    negatives = rng.choice(background, class_sizes[0] // 2)
    return np.concatenate([masked | noise, negatives]), np.append(
        labels[indices], [0] * len(negatives)
    )


def _fit_and_calibrate(
    features: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model, then calibrate the temperature and unknown-class bias on a held-out split."""
    held_out = np.random.default_rng(1).random(len(labels)) < _CALIBRATION_FRACTION
    train_features = features[~held_out]
    train_labels = labels[~held_out]
    weights = np.zeros((features.shape[1], num_classes))
    bias = np.zeros(num_classes)

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        batch = train_features[batch_indices].astype(float)
        grad_logits = logit_gradient(
            batch @ weights + bias, train_labels[batch_indices]
        )
        return [
            batch.T @ grad_logits + _WEIGHT_DECAY * weights,
            grad_logits.sum(axis=0),
        ]

    minimise_with_adam(
        [weights, bias], compute_gradients, len(train_features), _STEPS, _LEARNING_RATE
    )
    logits = features[held_out] @ weights + bias
    temperature = fit_temperature(logits, labels[held_out])
    offsets = _UNKNOWN_BIAS_OFFSETS[:, None] * (np.arange(num_classes) == 0)
    # The unknown class is calibrated when its mean predicted probability matches its observed frequency.
    mean_unknown_probs = np.array(
        [softmax(logits / temperature + offset)[:, 0].mean() for offset in offsets]
    )
    offset = offsets[
        np.abs(mean_unknown_probs - np.mean(labels[held_out] == 0)).argmin()
    ]
    return weights / temperature, bias / temperature + offset
