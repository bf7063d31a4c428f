"""Learn word vectors by random indexing in a single pass over the corpus.

Each word has a sparse random index vector for each position relative to a neighbouring word. A
word's context vector is the sum of its neighbours' index vectors over the corpus (Sahlgren, "An
Introduction to Random Indexing", 2005). Words are hashed into a fixed number of buckets, so the
table size is independent of the vocabulary and the table can be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapehouse.llm.frames import limit_arrow_batches, iter_text_slices, sanitize_text
from tapehouse.llm.words import (
    WordBatch,
    WordSplitter,
    mix64,
    make_alphanumeric_symbol_splitter,
)

NUM_BUCKETS = 2**15
DIMENSIONS = 64
_LAGS = (1, 2, 3, 4, 6, 12)
NUM_FEATURES = 2 * DIMENSIONS + len(_LAGS)
_WORDS_PER_BATCH = 2**14
_NONZEROS = 2
# The table of partial sums is split into this many equal-sized blocks for the shuffle.
_NUM_BLOCKS = 1_024
_BLOCK_SCHEMA = "block int, sums binary"


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash bucket. Words are case-sensitive, and symbol runs count as words."""

    table: np.ndarray
    split: WordSplitter

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into a feature vector, or zeros if it has no words.

        The features are the mean and standard deviation of each dimension, plus the mean cosine
        similarity between words at each lag. The lag features capture local repetition, which the
        order-independent statistics miss.
        """
        pooled = np.zeros((len(texts), NUM_FEATURES), np.float32)
        for text_slice in iter_text_slices(texts):
            words = self.split(texts[text_slice].to_pylist())
            buckets = _hash_to_buckets(words)
            for row, (start, end) in enumerate(
                pairwise(words.bounds), text_slice.start
            ):
                if start < end:
                    pooled[row] = self._pool_words(buckets[start:end])
        return pooled

    def _pool_words(self, buckets: np.ndarray) -> np.ndarray:
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        weights = (counts / len(buckets)).astype(np.float32)
        unique_vectors = self.table[unique_buckets]
        mean = weights @ unique_vectors
        cosine_sums = np.zeros(len(_LAGS))
        for start in range(0, len(buckets), _WORDS_PER_BATCH):
            vectors = self.table.take(
                buckets[start : start + _WORDS_PER_BATCH + max(_LAGS)], axis=0
            )
            for lag_index, lag in enumerate(_LAGS):
                shifted = vectors[lag : lag + _WORDS_PER_BATCH]
                cosine_sums[lag_index] += np.vdot(vectors[: len(shifted)], shifted)
        std = np.sqrt(weights @ (unique_vectors - mean) ** 2)
        return np.concatenate([mean, std, cosine_sums / len(buckets)])


def learn_word_vectors(documents: DataFrame) -> WordVectors:
    """Learn vectors by summing word contexts. Integer sums make the result order-independent."""
    limit_arrow_batches(documents.sparkSession)
    splitter = make_alphanumeric_symbol_splitter()

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(NUM_BUCKETS * DIMENSIONS, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                _accumulate_contexts(
                    sums, splitter(batch["text"][text_slice].to_pylist())
                )
        yield _serialise_blocks(sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialise_blocks(_sum_blocks(batches))

    blocks = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(sum_contexts, _BLOCK_SCHEMA)
        .repartition("block")
        .mapInArrow(merge_partial_sums, _BLOCK_SCHEMA)
    )
    contexts = _sum_blocks(blocks.toArrow().to_batches()).reshape(
        NUM_BUCKETS, DIMENSIONS
    )
    # Frequent neighbours bias all vectors in the same direction; mean-centring removes that bias.
    unit_vectors = _l2_normalise(contexts.astype(np.float32))
    nonzero_mask = unit_vectors.any(axis=1)
    unit_vectors[nonzero_mask] -= unit_vectors.sum(axis=0) / max(nonzero_mask.sum(), 1)
    return WordVectors(_l2_normalise(unit_vectors), splitter)


def _hash_to_buckets(words: WordBatch) -> np.ndarray:
    return (words.hashes % NUM_BUCKETS).astype(np.int32)


def _accumulate_contexts(sums: np.ndarray, words: WordBatch) -> None:
    """Add the index vectors of the previous and next words to each word's row in `sums`."""
    left = words.window_starts(2)
    row_offsets = _hash_to_buckets(words) * DIMENSIONS
    # Each byte of a word's mixed hash encodes the index and sign of one non-zero entry.
    hash_bytes = mix64(words.hashes).view(np.uint8).reshape(-1, 8)
    for side, (word, neighbour) in enumerate([(left, left + 1), (left + 1, left)]):
        for byte_index in range(side * _NONZEROS, (side + 1) * _NONZEROS):
            entry = hash_bytes[:, byte_index].take(neighbour).astype(np.int64)
            np.add.at(
                sums, row_offsets.take(word) + entry % DIMENSIONS, 1 - 2 * (entry >> 7)
            )


def _serialise_blocks(sums: np.ndarray) -> pa.RecordBatch:
    blocks = sums.reshape(_NUM_BLOCKS, -1)
    nonzero_ids = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    payloads = pa.array(
        [blocks[block_id].tobytes() for block_id in nonzero_ids], pa.binary()
    )
    return pa.record_batch({"block": nonzero_ids, "sums": payloads})


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    blocks = np.zeros((_NUM_BLOCKS, NUM_BUCKETS * DIMENSIONS // _NUM_BLOCKS), np.int64)
    for batch in batches:
        for block_id, payload in zip(
            batch["block"].to_pylist(), batch["sums"].to_pylist()
        ):
            blocks[block_id] += np.frombuffer(payload, np.int64)
    return blocks.ravel()


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
