"""Tests for toxicity scoring against a reference implementation and held-out labels. The insults are made up."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapehouse.llm import queries
from tapehouse.llm.toxicity.noisy_or import SentenceBags, NoisyOrModel
from tapehouse.llm.toxicity.scoring import ToxicityModel
from tapehouse.llm.toxicity.sentences import SentenceBatch
from tapehouse.llm.toxicity.training import train_toxicity_model
from tapehouse.llm.words import make_alphanumeric_splitter
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import read_input, collect_rows, collect_sorted_tuples

WORDS = random_text("vocabulary", 60).split()
INSULTS = ("zork", "blargish", "blarging", "blarged")


def generate_sentence(rng, *extra_words):
    words = [*rng.choices(WORDS, k=rng.randrange(3, 9)), *extra_words]
    return " ".join(rng.sample(words, len(words))).capitalize()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on documents with at most one insult each, some of them mislabelled."""
    rng = random.Random(0)
    rows = []
    label_rows = [(None, 1), (5_000, 1), (1, None), (1, 7)]
    for doc_id in range(600):
        sentences = [generate_sentence(rng) for _ in range(rng.randrange(1, 30))]
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] = generate_sentence(
                rng, rng.choice(INSULTS)
            )
        rows.append((doc_id, ". ".join(sentences)))
        label_rows.append((doc_id, int((doc_id % 5 == 0) != (doc_id % 97 == 1))))
    rows += [(600, None), (601, ""), rows[0]]
    label_rows += [(600, 0), (601, 1), label_rows[-1]]
    docs_df = with_clashing_columns(documents(spark, rows), "label", "term")
    return train_toxicity_model(
        docs_df, labels(spark, label_rows), max_training_rows=500
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    rng = random.Random(1)
    padding = ". ".join(generate_sentence(rng) for _ in range(3_000))
    toxic_sentences = [
        generate_sentence(rng, "ZORK"),
        generate_sentence(rng, "blargiest"),
    ]
    texts = [
        f"İß😀 {padding}. {toxic_sentences[0]}! {generate_sentence(rng)}\n{toxic_sentences[1]}",
        padding,
    ]
    toxic_row, clean_row = sorted(
        collect_rows(model.score(documents(spark, enumerate(texts)))), key=str
    )
    assert [
        texts[0][span["start"] : span["end"]] for span in toxic_row["toxic_spans"]
    ] == toxic_sentences
    assert (
        toxic_row["score"] > 0.9
        and clean_row["score"] < 0.7
        and clean_row["toxic_spans"] == []
    )


def test_scores_match_reference_noisy_or_over_sentences(spark):
    weights = {"zork": 5.0, "bad": 1.5, "é": 0.25}
    splitter = make_alphanumeric_splitter()
    vocabulary = SentenceBatch.of(pa.array(list(weights)), splitter).terms
    model = ToxicityModel(
        vocabulary, NoisyOrModel(np.array(list(weights.values())), -4.0, -3.0)
    )
    rng = random.Random(2)
    fragments = [
        "Zork",
        "bad",
        "É",
        "fine",
        "3.5",
        ".",
        "?",
        "\n",
        ",",
        "。",
        "w " * 60,
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    for row in collect_rows(model.score(documents(spark, enumerate(texts)))):
        segments = [
            re.findall(r"\w+", s)
            for s in re.split(r"[.?]\s|[\n。]", row["text"].lower())
        ]
        sentences = [
            words[i : i + 100] for words in segments for i in range(0, len(words), 100)
        ]
        logits = [
            sum(weights.get(word, 0) for word in words) - 4 for words in sentences
        ]
        assert row["score"] == pytest.approx(
            1 - math.prod(1 / (1 + np.exp([-3, *logits])))
        )
        assert len(row["toxic_spans"]) == sum(logit >= 0 for logit in logits)


def test_gradient_matches_finite_differences():
    cases = [(1, 2, [[0, 0, 1], [1]]), (0, 5, [[1]]), (1, 0, []), (0, 1, [])]
    columns = [1, 0, 1, 0], [2, 5, 0, 1], [0, 0, 1], [0, 0, 0, 1, 2], [0, 0, 1, 1, 1]
    bags = SentenceBags(*map(np.array, columns))

    def loss(params):
        total = 0
        for label, num_without_terms, sentence_terms in cases:
            logits = [
                params[3],
                *[
                    params[2] + params[term_ids].sum()
                    for term_ids in sentence_terms + [[]] * num_without_terms
                ],
            ]
            clean_probability = math.prod(1 / (1 + np.exp(logits)))
            total -= math.log(1 - clean_probability if label else clean_probability)
        return total

    params = np.array([0.7, 1.2, -2.0, -3.0])
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert NoisyOrModel(params[:2], *params[2:]).gradient(bags) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scores_edge_case_documents(spark, model):
    long_sentence = f"{random_text(1, 100_000)} zork"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Zork"),
        (None, "Zork"),
        (4, long_sentence),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "score", "toxic_spans")
    scored_rows = collect_rows(model.score(docs_df))
    assert [row["score"] > 0.7 for row in scored_rows] == [False] * 3 + [True] * 3
    assert (
        0
        < scored_rows[0]["score"]
        == scored_rows[1]["score"]
        == scored_rows[2]["score"]
        < 0.1
    )
    assert scored_rows[5]["toxic_spans"][0]["end"] == len(long_sentence)
    assert_clashing_columns_passed_through(scored_rows)
    assert collect_sorted_tuples(model.score(documents(spark, []))) == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_trains_with_empty_or_single_class_labels(spark, marks):
    docs_df = documents(spark, [(1, "One. Two."), (2, "One. Three.")])
    scores = collect_sorted_tuples(
        train_toxicity_model(docs_df, labels(spark, marks)).score(docs_df), "score"
    )
    assert [score > 0.5 for (score,) in scores] == [(1, 1) in marks] * 2


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    columns = "doc_id", "held_out", "predicted", "score"
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_input(data_dir, "labels")
    }
    scored_rows = collect_sorted_tuples(
        queries.toxicity_scores(spark, data_dir), *columns
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, held_out, *_ in scored_rows
    )
    held_out_results = [
        (labels_by_id[i], predicted)
        for i, held_out, predicted, _ in scored_rows
        if held_out and i in labels_by_id
    ]
    assert np.mean([predicted for label, predicted in held_out_results if label]) > 0.8
    assert (
        np.mean([predicted for label, predicted in held_out_results if not label])
        < 0.01
    )

    held_out_ids = {doc_id for doc_id, held_out, *_ in scored_rows if held_out}
    flipped_labels = [
        {"doc_id": i, "toxic": label ^ (i in held_out_ids)}
        for i, label in labels_by_id.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_sorted_tuples(rescored_df, *columns) == scored_rows
