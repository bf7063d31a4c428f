"""Train the quality classifier on a corpus and use it to score documents."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import (
    bounded_sample,
    limit_arrow_batches,
    map_text_batches,
    sanitize_text,
)
from tapehouse.llm.quality_classifier.network import MlpClassifier
from tapehouse.llm.quality_classifier.word_vectors import (
    NUM_FEATURES,
    WordVectors,
    learn_word_vectors,
)
from tapehouse.sources.tables import materialized

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled high quality, using only its text."""

    vectors: WordVectors
    network: MlpClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` in [0, 1] without a shuffle. All texts with no words get the same score."""
        limit_arrow_batches(documents.sparkSession)
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(vectors.pool(texts)))

        return documents.withColumn("score", predict_quality(sanitize_text()))


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityClassifier:
    """Train word vectors on all `documents` and the network on `labels` (`doc_id`, `label`).

    The network is fitted on the driver, on a hash-based sample of at most `max_training_rows`
    labelled documents. Labels other than 0 and 1, null IDs and IDs with no matching document are
    ignored. Labels are deduplicated, but conflicting labels are both kept. If there are no labels,
    every score is 0.5.
    """
    vectors = learn_word_vectors(documents)
    valid_labels, _ = materialized(
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, max_training_rows, "doc_id", "label")
    )
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )

    def extract_features(batch: pa.RecordBatch) -> list:
        features = pa.FixedSizeListArray.from_arrays(
            vectors.pool(batch["text"]).ravel(), NUM_FEATURES
        )
        return [batch["doc_id"], batch["label"], features]

    schema = "doc_id long, label int, features array<float>"
    features_df, _ = materialized(map_text_batches(labelled, extract_features, schema))
    # Reapply the row limit, because duplicate document IDs can fan out in the join.
    examples = bounded_sample(
        features_df, max_training_rows, *features_df.columns
    ).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityClassifier(
        vectors, MlpClassifier.fit(features, examples["label"].to_numpy())
    )
