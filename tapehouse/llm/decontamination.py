"""Finding benchmark items inside training documents.

A window of an item's size slides over every document, one word at a time, and its SimHash is
looked up in a multi-index of the items' fingerprints. Each hit is then verified by exact weighted
shingles. The index is broadcast, so the corpus is only scanned, and only once. A benchmark too
large for one index is searched in blocks, over just the texts that pass a sieve of all its items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.benchmark_items import BenchmarkItem, ItemBlocks, SimilaritySketch
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    map_text_batches,
    join_findings,
)
from tapehouse.llm.hamming_index import HammingIndex
from tapehouse.llm.words import WordBatch, WordSplitter, make_alphanumeric_splitter
from tapehouse.sources.tables import materialized

_LEAK_FIELDS = ("start", "end", "item_id", "similarity")
_LEAK_SCHEMA = "start int, end int, item_id long, similarity double"
# Fingerprint word bigrams: with unigrams, all prose would look alike.
_FEATURE_WORDS = 2
_WINDOWS_PER_BATCH = 2**15
# The sketch uses a few one-byte cells per byte of benchmark text, capped so it can be broadcast.
_SKETCH_CELLS_PER_BYTE = 3
_MAX_SKETCH_CELLS = 2**27


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for the benchmark leak search.

    An item has leaked if a window of the same length contains at least `min_similarity` of its
    shingle weight. A shingle shared by n items has weight 1/n, which downweights common phrasing.

    Window sizes follow a roughly geometric sequence with steps `size_tolerance` apart. Each item is
    indexed at the largest size that fits the item and the largest that fits its shortest qualifying
    excerpt. A qualifying verbatim quote, full or partial, therefore always has a fingerprint at
    Hamming distance zero. All fingerprints within `radius` bits are verified; a radius of 7 is
    several times faster on large benchmarks but misses some edited copies. Each index covers about
    `block_bytes` of item text.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    size_tolerance: float = 0.25
    block_bytes: int = 2**20

    def window_words(self, max_words: int) -> int:
        """Return the largest window size in the sequence that does not exceed `max_words`."""
        size = 1
        while (
            next_size := max(size + 1, int(size / (1 - self.size_tolerance)))
        ) <= max_words:
            size = next_size
        return size


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of `start`, `end`, `item_id` and `similarity`.

    `benchmark` must have `item_id` and `text` columns. Spans are 0-based, end-exclusive code point
    offsets. Words are runs of letters and digits, compared case-insensitively, so punctuation and
    line breaks do not affect matching. An item shorter than one shingle must match in full, and an
    item with no words never matches. Duplicate items are reported once per id. Empty documents are
    never flagged, and an empty benchmark flags nothing. See the package docstring for other edge
    cases.
    """
    texts, split = select_keyed_texts(documents), make_alphanumeric_splitter()
    blocks = ItemBlocks(benchmark, split, config.shingle_words, config.block_bytes)
    if len(blocks) > 1:
        texts = _prefilter_candidates(texts, blocks, split, config.min_similarity)
    schema = f"{DOC_KEY_SCHEMA}, {_LEAK_SCHEMA}"
    leaks_per_block = [
        materialized(
            map_text_batches(texts, _BlockMatcher(items, split, config).leaks, schema)
        )[0]
        for items in blocks
    ]
    findings = (
        reduce(DataFrame.unionByName, leaks_per_block)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct(*_LEAK_FIELDS))).alias("leaks"))
    )
    return join_findings(documents, findings).withColumns(
        {"contaminated": F.isnotnull("leaks"), "leaks": F.coalesce("leaks", F.array())}
    )


def window_fingerprints(
    features: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHashes of all sliding windows of each size, using shared per-bit prefix sums."""
    # Counters are summed eight bytes at a time. They overflow, but their differences are exact.
    counter_dtype = np.min_scalar_type(max(sizes))
    prefix_sums = np.zeros((len(features) + 1, 64), counter_dtype)
    prefix_sums[1:] = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    packed = prefix_sums.view(np.uint64)
    np.cumsum(packed, axis=0, out=packed)
    for size in sizes:
        bit_counts = (packed[size:] - packed[:-size]).view(counter_dtype)
        yield np.packbits(bit_counts.ravel() > size // 2).view(np.uint64)


def _prefilter_candidates(
    texts: DataFrame, blocks: ItemBlocks, split: WordSplitter, min_similarity: float
) -> DataFrame:
    """Return the texts that may contain an item from any block."""
    sketch = SimilaritySketch(
        blocks, min(_SKETCH_CELLS_PER_BYTE * blocks.text_bytes, _MAX_SKETCH_CELLS)
    )

    def filter_batch(batch: pa.RecordBatch) -> list:
        is_candidate = sketch.passes(
            _split_casefolded_words(split, batch["text"]), min_similarity
        )
        return batch.filter(is_candidate).columns

    return materialized(
        map_text_batches(texts, filter_batch, f"{DOC_KEY_SCHEMA}, text string")
    )[0]


def _split_casefolded_words(split: WordSplitter, texts: pa.Array) -> WordBatch:
    return split([text.casefold() for text in texts.to_pylist()])


class _BlockMatcher:
    """Indexes one block of benchmark items and matches batches of documents against it."""

    def __init__(
        self, items: list[BenchmarkItem], split: WordSplitter, config: LeakSearchConfig
    ) -> None:
        self._items = items
        self._split = split
        self._search = config
        entries_by_window = defaultdict(list)
        for item_index, item in enumerate(items):
            words = split([item.text.casefold()])
            min_quote_words = item.shortest_quote(words, config.min_similarity)
            small_window = config.window_words(min_quote_words)
            large_window = config.window_words(item.length)
            # Even at this stride, every qualifying quote contains at least one small window.
            for window, stride in {
                small_window: min_quote_words - small_window + 1,
                large_window: 1,
            }.items():
                feature_words = min(window, _FEATURE_WORDS)
                features = words.shingles(feature_words)
                size = window - feature_words + 1
                (fingerprints,) = window_fingerprints(features, [size])
                entries_by_window[window].append((item_index, fingerprints[::stride]))
        self._indexes = {
            window: self._indexed(entries)
            for window, entries in entries_by_window.items()
        }

    def leaks(self, batch: pa.RecordBatch) -> list:
        """Return the `DOC_KEY_COLUMNS` and leak fields of every verified leak in a batch of texts."""
        words = _split_casefolded_words(self._split, batch["text"])
        get_shingles = cache(words.shingles)
        rows, leaks = [], []
        for row, item_index in set(self._candidates(words)):
            item = self._items[item_index]
            text_start, text_end = words.bounds[row : row + 2]
            shingles = get_shingles(item.shingle_words).view(np.int64)
            text_shingles = shingles[
                text_start : max(text_start, text_end - item.shingle_words + 1)
            ]
            for start, similarity in self._verified(item, text_shingles):
                rows.append(row)
                span = self._span(batch["text"][row].as_py(), start, item.length)
                leaks.append((*span, item.item_id, similarity))
        keys = batch.select(DOC_KEY_COLUMNS).take(pa.array(rows, pa.int64())).columns
        return [*keys, *([leak[i] for leak in leaks] for i in range(len(_LEAK_FIELDS)))]

    def _indexed(
        self, entries: list[tuple[int, np.ndarray]]
    ) -> tuple[HammingIndex, np.ndarray]:
        item_indices, fingerprints = zip(*entries)
        fingerprint_to_item = np.repeat(
            item_indices, [len(hashes) for hashes in fingerprints]
        )
        return (
            HammingIndex(np.concatenate(fingerprints), self._search.radius),
            fingerprint_to_item,
        )

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs that have fingerprints within the Hamming radius.

        Windows that cross a text boundary are excluded, so each text's result is independent.
        """
        for feature_words in {min(window, _FEATURE_WORDS) for window in self._indexes}:
            windows = [
                n for n in self._indexes if min(n, _FEATURE_WORDS) == feature_words
            ]
            sizes = [window - feature_words + 1 for window in windows]
            features = words.shingles(feature_words)
            for offset in range(0, len(features), _WINDOWS_PER_BATCH):
                chunk = features[offset : offset + _WINDOWS_PER_BATCH + max(sizes) - 1]
                for window, probes in zip(windows, window_fingerprints(chunk, sizes)):
                    index, fingerprint_to_item = self._indexes[window]
                    starts, matches = index.search(probes)
                    rows = words.rows[offset + starts]
                    within_text = rows == words.rows[offset + starts + window - 1]
                    yield from zip(
                        rows[within_text].tolist(),
                        fingerprint_to_item[matches[within_text]].tolist(),
                    )

    def _verified(
        self, item: BenchmarkItem, shingles: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the start word and similarity of the best window in each run of matching windows."""
        similarities = item.similarities(shingles, item.window)
        is_match = similarities >= self._search.min_similarity
        run_bounds = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        for start, end in run_bounds.reshape(-1, 2):
            best = int(start + similarities[start:end].argmax())
            yield best, float(similarities[best])

    def _span(self, text: str, first_word: int, length: int) -> tuple[int, int]:
        """Return a word range's offsets in the original text, as case folding can change its length."""
        words = self._split([text])
        start = words.starts.take(first_word, mode="clip")
        return int(start), int(words.ends.take(first_word + length - 1, mode="clip"))
