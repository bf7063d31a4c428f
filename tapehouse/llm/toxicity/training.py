"""Train the toxicity model from document-level labels. No sentence-level labels are used."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import (
    bounded_sample,
    lists_by_row,
    map_text_batches,
    sanitize_text,
)
from tapehouse.llm.toxicity.noisy_or import SentenceBags, NoisyOrModel
from tapehouse.llm.toxicity.scoring import ToxicityModel
from tapehouse.llm.toxicity.sentences import SentenceBatch
from tapehouse.llm.words import WordSplitter, make_alphanumeric_splitter
from tapehouse.sources.files import scratch_scope
from tapehouse.sources.tables import materialized

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 50_000

# Feature selection thresholds: the number of toxic texts containing the term, its odds ratio for a
# toxic label, and the log-likelihood ratio (in nats) of its own toxic rate against the overall rate.
# Common words, which are merely more likely to appear in long texts, fail the odds ratio test.
_MIN_TOXIC_TEXTS = 2
_MIN_ODDS_RATIO = 4.0
_MIN_EVIDENCE = 3.0


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on the texts of `documents` and their `labels` (`doc_id`, `label`; 1 is toxic).

    At most `max_training_rows` labelled texts are sampled by hash and used without truncation. Spark
    selects the `max_terms` terms most strongly associated with the label, and only their occurrences
    are collected to the driver to fit the weights. Labels other than 0 and 1, null ids and ids with no
    matching document are ignored. Duplicate texts count once per label. Without labels, all scores are low.
    """
    splitter = make_alphanumeric_splitter()
    with scratch_scope():
        examples, metrics = materialized(
            _sample_training_examples(documents, labels, max_training_rows),
            rate=F.avg("label"),
        )
        candidates = (
            _candidates(examples, splitter, metrics["rate"] or 1.0)
            .limit(max_terms)
            .toArrow()
        )
        vocabulary = candidates["term"].to_numpy()
        model = NoisyOrModel.fit(
            _build_sentence_bags(examples, splitter, vocabulary),
            candidates["lift"].to_numpy(),
        )
    is_nonzero = model.weights > 0
    return ToxicityModel(
        vocabulary[is_nonzero], replace(model, weights=model.weights[is_nonzero])
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` distinct (`text`, `label`) pairs. Only sampled ids' texts are shuffled."""
    valid_labels, _ = materialized(
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, max_rows, "doc_id", "label")
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    examples, counts = materialized(
        texts.join(sampled_labels, "doc_id").select("text", "label").distinct()
    )
    # `doc_id` is not necessarily unique, so the join can exceed the limit.
    return (
        bounded_sample(examples, max_rows, "text", "label")
        if counts["rows"] > max_rows
        else examples
    )


def _candidates(
    examples: DataFrame, splitter: WordSplitter, overall_rate: float
) -> DataFrame:
    """Return each `term` associated with toxic texts and its log `lift`, strongest evidence first."""

    def count_texts_per_term(batch: pa.RecordBatch) -> list:
        sentences = SentenceBatch.of(batch["text"], splitter)
        occurrences = pa.table(
            {"term": sentences.terms, "row": sentences.rows[sentences.owners]}
        )
        distinct = occurrences.group_by(["term", "row"], use_threads=False).aggregate(
            []
        )
        labelled = distinct.append_column("label", batch["label"].take(distinct["row"]))
        counts = labelled.group_by("term", use_threads=False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        return [
            counts[name].combine_chunks()
            for name in ("term", "label_sum", "label_count")
        ]

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            observed * F.log(F.try_divide(observed, F.col("texts") * expected_rate))
        )

    toxic_count = F.col("toxic")
    clean_count = F.col("texts") - F.col("toxic")
    evidence = log_likelihood_ratio(toxic_count, overall_rate) + log_likelihood_ratio(
        clean_count, 1 - overall_rate
    )
    log_lift = F.log((toxic_count + overall_rate) / (F.col("texts") + 1) / overall_rate)
    has_high_odds_ratio = (
        toxic_count * (1 - overall_rate) > _MIN_ODDS_RATIO * overall_rate * clean_count
    )
    return (
        map_text_batches(
            examples, count_texts_per_term, "term long, toxic long, texts long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter(
            (toxic_count >= _MIN_TOXIC_TEXTS)
            & has_high_odds_ratio
            & (evidence >= _MIN_EVIDENCE)
        )
        .orderBy(evidence.desc(), "term")
        .select("term", log_lift.alias("lift"))
    )


def _build_sentence_bags(
    examples: DataFrame, splitter: WordSplitter, vocabulary: np.ndarray
) -> SentenceBags:
    def extract_features(batch: pa.RecordBatch) -> list:
        sentences = SentenceBatch.of(batch["text"], splitter)
        sentence_indices, term_indices = sentences.occurrences(vocabulary)
        order = np.argsort(sentence_indices, kind="stable")
        matched_sentences, inverse_indices = np.unique(
            sentence_indices[order], return_inverse=True
        )
        terms_by_sentence = lists_by_row(
            term_indices[order], inverse_indices, len(matched_sentences)
        )
        unmatched_counts = np.bincount(
            np.delete(sentences.rows, matched_sentences), minlength=len(batch)
        )
        sentences_by_text = lists_by_row(
            terms_by_sentence, sentences.rows[matched_sentences], len(batch)
        )
        return [batch["label"], unmatched_counts, sentences_by_text]

    features = map_text_batches(
        examples, extract_features, "label int, plain long, marked array<array<int>>"
    )
    # Sort so that the floating-point sums, and therefore the model, are deterministic across runs.
    table = features.withColumn("order", F.xxhash64("*")).toArrow().sort_by("order")
    sentences_by_text = table["marked"].combine_chunks()
    return SentenceBags(
        labels=table["label"].to_numpy(),
        plain=table["plain"].to_numpy(),
        documents=pc.list_parent_indices(sentences_by_text).to_numpy(),
        sentences=pc.list_parent_indices(sentences_by_text.flatten()).to_numpy(),
        terms=sentences_by_text.flatten().flatten().to_numpy(),
    )
