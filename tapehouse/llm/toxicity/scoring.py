"""Score documents for toxicity and locate their toxic sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import (
    limit_arrow_batches,
    lists_by_row,
    iter_text_slices,
    sanitize_text,
    expand_struct,
)
from tapehouse.llm.toxicity.noisy_or import NoisyOrModel, sigmoid
from tapehouse.llm.toxicity.sentences import SentenceBatch
from tapehouse.llm.words import make_alphanumeric_splitter

_SCORE_RESULT_TYPE = "struct<score: double, toxic_spans: array<struct<start: int, end: int, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A `vocabulary` of hashed terms and the noisy-OR model that holds their weights."""

    vocabulary: np.ndarray
    noisy_or: NoisyOrModel

    def score(self, documents: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `toxic_spans`, without a shuffle.

        Each span holds the `start`, `end` and `score` of a sentence that reaches the threshold. It runs
        from the first word to the last, in zero-based code points with an exclusive end. Texts with no
        words, including null and empty ones, score the model's leak probability. See the package
        documentation for how other malformed input is handled.
        """
        limit_arrow_batches(documents.sparkSession)
        splitter = make_alphanumeric_splitter()

        @F.arrow_udf(_SCORE_RESULT_TYPE)
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = (texts[text_slice] for text_slice in iter_text_slices(texts))
            return pa.concat_arrays(
                self._judged(
                    SentenceBatch.of(batch, splitter), len(batch), sentence_threshold
                )
                for batch in batches
            )

        return expand_struct(documents, score_texts(sanitize_text()))

    def _judged(
        self, sentences: SentenceBatch, text_count: int, threshold: float
    ) -> pa.Array:
        logits = self.noisy_or.logits(
            *sentences.occurrences(self.vocabulary), len(sentences.rows)
        )
        document_scores = -np.expm1(
            -self.noisy_or.hazards(logits, sentences.rows, text_count)
        )
        sentence_scores = sigmoid(logits)
        is_toxic = sentence_scores >= threshold
        offsets = (
            positions[is_toxic].astype(np.int32)
            for positions in (sentences.starts, sentences.ends)
        )
        spans = pa.StructArray.from_arrays(
            [*offsets, sentence_scores[is_toxic]], ["start", "end", "score"]
        )
        return pa.StructArray.from_arrays(
            [
                document_scores,
                lists_by_row(spans, sentences.rows[is_toxic], text_count),
            ],
            ["score", "toxic_spans"],
        )
