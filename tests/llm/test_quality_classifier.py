"""Tests for the quality classifier's accuracy and calibration on held-out rows."""

import math
import random
import shutil
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapehouse.llm import queries
from tapehouse.llm.learning import fit_temperature, softmax
from tapehouse.llm.quality_classifier.classifier import train_quality_classifier
from tapehouse.llm.quality_classifier.network import MlpClassifier
from tapehouse.llm.quality_classifier.word_vectors import (
    NUM_BUCKETS,
    DIMENSIONS,
    learn_word_vectors,
)
from tapehouse.llm.words import mix64
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_rows


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, sample_dir))
    }


def test_predicts_held_out_labels(scored, sample_dir, sample_documents):
    assert len(scored) == len(sample_documents)
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = [
        row
        for row in read_input(sample_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scored[row["doc_id"]]["predicted"] == row["quality"] for row in labels]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, scored, sample_dir, tmp_path):
    flipped_labels = [
        row | {"quality": row["quality"] ^ scored[row["doc_id"]]["held_out"]}
        for row in read_input(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    for row in collect_rows(queries.quality_scores(spark, str(tmp_path))):
        assert row["score"] == pytest.approx(scored[row["doc_id"]]["score"])


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "of stone walls"])
    )
    vectors = learn_word_vectors(docs_df)
    cat, dog, stone = vectors.pool(pa.array(["cat", "dog", "stone"]))[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ stone < 0.5
    assert (learn_word_vectors(docs_df.coalesce(1)).table == vectors.table).all()


def test_vectors_pooling_and_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    words = random_text("vocabulary", 40).split()
    texts = [rng.choices(words[: 5 + n], k=rng.randrange(2, 60)) for n in range(30)]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    labels_df = spark.createDataFrame(
        [(n, int(n > 14)) for n in range(30)], ["doc_id", "label"]
    )
    classifier = train_quality_classifier(docs_df, labels_df)

    hashes = classifier.vectors.split([" ".join(words)]).hashes
    bucket_by_word = dict(zip(words, (hashes % NUM_BUCKETS).tolist()))
    hash_bytes = dict(
        zip(
            words,
            (mixed_hash.to_bytes(8, "little") for mixed_hash in mix64(hashes).tolist()),
        )
    )
    contexts = defaultdict(lambda: np.zeros(DIMENSIONS))
    for left, right in (pair for text in texts for pair in pairwise(text)):
        for word, index_vector in (
            (left, hash_bytes[right][:2]),
            (right, hash_bytes[left][2:4]),
        ):
            for entry in index_vector:
                contexts[bucket_by_word[word]][entry % DIMENSIONS] += (
                    1 if entry < 128 else -1
                )
    unit_vectors = {bucket: vec / math.hypot(*vec) for bucket, vec in contexts.items()}
    centroid = np.mean(list(unit_vectors.values()), axis=0)
    vector_by_bucket = {
        bucket: (vec - centroid) / math.hypot(*vec - centroid)
        for bucket, vec in unit_vectors.items()
    }
    assert classifier.vectors.table[list(vector_by_bucket)] == pytest.approx(
        np.array(list(vector_by_bucket.values())), abs=1e-5
    )

    network = classifier.network
    for row in collect_rows(classifier.score(docs_df)):
        embeddings = [
            vector_by_bucket[bucket_by_word[word]] for word in row["text"].split()
        ]
        autocorrelations = [
            sum(a @ b for a, b in zip(embeddings, embeddings[lag:])) / len(embeddings)
            for lag in (1, 2, 3, 4, 6, 12)
        ]
        features = np.array(
            [
                *np.mean(embeddings, axis=0),
                *np.std(embeddings, axis=0),
                *autocorrelations,
            ]
        )
        (pooled,) = classifier.vectors.pool(pa.array([row["text"]]))
        assert pooled == pytest.approx(features, abs=1e-5)
        inputs = (features - network.centre) / network.scale
        hidden_units = zip(network.hidden_weights.T, network.hidden_bias)
        activations = [
            max(sum(weights * inputs) + bias, 0) for weights, bias in hidden_units
        ]
        negative_logit, positive_logit = (
            sum(weights * activations) for weights in network.output_weights.T
        )
        margin = (
            positive_logit
            - negative_logit
            + network.output_bias[1]
            - network.output_bias[0]
        )
        expected = 1 / (1 + math.exp(-margin / network.temperature))
        assert row["score"] == pytest.approx(expected, abs=1e-4)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_probabilities_are_calibrated_under_label_noise():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30_000, 4))
    true_probabilities = 1 / (
        1 + np.exp(2 * (np.abs(features[:, 0]) - np.abs(features[:, 1])))
    )
    labels = (rng.random(len(true_probabilities)) < true_probabilities).astype(int)
    predicted = MlpClassifier.fit(features[:20_000], labels[:20_000]).probabilities(
        features[20_000:]
    )
    for mask in (predicted < 0.5, predicted >= 0.5):
        assert predicted[mask].mean() == pytest.approx(
            labels[20_000:][mask].mean(), abs=0.04
        )
        assert abs(predicted[mask].mean() - 0.5) > 0.2


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (1, 0), (2, None), (None, 1), (99, 0)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (2, None),
        (3, ""),
        (None, random_text(4, 200_000)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "score", "label")
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    scored_rows = collect_rows(
        train_quality_classifier(docs_df, labels_df, max_training_rows=3).score(docs_df)
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[2] == scores[3] and (labels or set(scores.values()) == {0.5})
    assert_clashing_columns_passed_through(scored_rows)


def test_empty_corpus_returns_no_scores(spark):
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([(1, 1)], ["doc_id", "label"])
    assert (
        collect_rows(train_quality_classifier(empty_df, labels_df).score(empty_df))
        == []
    )
