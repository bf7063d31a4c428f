"""Weighted shingle sets for benchmark items, and a sketch that prefilters candidate texts."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import map_text_batches, sanitize_text
from tapehouse.llm.words import WordBatch, WordSplitter, mix64
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

_SKETCH_PROBES = 3
_SKETCH_LEVELS = 255


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item with its sorted, distinct `shingles` and their normalized `weights`.

    `length` is the word count. An item shorter than the shingle size forms a single shingle.
    """

    item_id: int | None
    text: str
    length: int
    shingle_words: int
    shingles: np.ndarray
    weights: np.ndarray

    @property
    def window(self) -> int:
        """The number of shingles in a window of the same length as the item."""
        return self.length - self.shingle_words + 1

    def similarities(self, shingles: np.ndarray, window: int) -> np.ndarray:
        """Return the fraction of item weight matched by each sliding `window` of shingles."""
        indices = np.searchsorted(self.shingles, shingles)
        positions = np.flatnonzero(self.shingles.take(indices, mode="clip") == shingles)
        positions = positions[np.argsort(indices[positions], kind="stable")]
        indices = indices[positions]
        # Count a match only in windows that contain no earlier match of the same shingle.
        previous = np.where(
            np.diff(indices, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        deltas = np.zeros(len(shingles) + 1)
        np.add.at(
            deltas, np.maximum(previous, positions - window) + 1, self.weights[indices]
        )
        np.subtract.at(deltas, positions + 1, self.weights[indices])
        return np.cumsum(deltas[:-1]).round(9)

    def shortest_quote(self, item_words: WordBatch, min_similarity: float) -> int:
        """Return the word count of the item's shortest excerpt that reaches `min_similarity`."""
        hashes = item_words.shingles(self.shingle_words).view(np.int64)
        max_failing_window = bisect_left(
            range(1, self.window),
            min_similarity,
            key=lambda n: self.similarities(hashes, n).max(),
        )
        return max_failing_window + self.shingle_words


class ItemBlocks:
    """A benchmark split into bounded-size blocks. A shingle shared by n items has weight 1/n."""

    def __init__(
        self,
        benchmark: DataFrame,
        split: WordSplitter,
        shingle_words: int,
        block_bytes: int,
    ) -> None:
        def add_shingles(batch: pa.RecordBatch) -> list:
            item_words = [
                split([text.casefold()]) for text in batch["text"].to_pylist()
            ]
            lengths = [len(words.hashes) for words in item_words]
            sizes = np.clip(lengths, 1, shingle_words).tolist()
            shingle_sets = [
                np.unique(words.shingles(size).view(np.int64))
                for words, size in zip(item_words, sizes)
            ]
            return [*batch.columns, lengths, sizes, shingle_sets]

        schema = "item_id long, text string, length int, shingle_words int, shingles array<long>"
        texts = benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        )
        items, metrics = materialized(
            map_text_batches(texts.distinct(), add_shingles, schema).filter(
                F.col("length") > 0
            ),
            size=F.zeroifnull(F.sum(F.octet_length("text"))),
        )
        self.text_bytes = metrics["size"]
        self._count = max(1, math.ceil(self.text_bytes / block_bytes))
        items = items.withColumn("wording", F.xxhash64("text"))
        item_shingles = items.select(
            "wording", F.explode("shingles").alias("shingle")
        ).distinct()
        shared_shingles, _ = materialized(
            item_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        shingle_counts = (
            spread_join(item_shingles, shared_shingles, ["shingle"], counted="count")
            .groupBy("wording")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("shingle", "count"))).alias(
                    "holders"
                )
            )
        )
        self._items, _ = materialized(items.join(shingle_counts, "wording", "left"))

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator[list[BenchmarkItem]]:
        for block_id in range(self._count):
            block = self._items.filter(
                F.pmod("wording", F.lit(self._count)) == block_id
            )
            yield [
                _build_weighted_item(**row)
                for row in block.drop("wording").toArrow().to_pylist()
            ]


class SimilaritySketch:
    """A fixed-size sketch that gives an upper bound on a text's similarity to any item.

    As in a count-min sketch, each shingle hashes to several cells, each holding at least its
    maximum weight in any item. Saturation adds false positives but never false negatives.
    """

    def __init__(self, blocks: Iterable[list[BenchmarkItem]], cells: int) -> None:
        self._levels = np.zeros(cells, np.uint8)
        self._longest_windows: dict[int, int] = {}
        for items in filter(None, blocks):
            weights = np.concatenate([item.weights for item in items])
            levels = np.ceil(weights * _SKETCH_LEVELS).astype(np.uint8)
            for indices in self._cells(
                np.concatenate([item.shingles for item in items])
            ):
                np.maximum.at(self._levels, indices, levels)
            for item in items:
                current_max = self._longest_windows.get(item.shingle_words, 0)
                self._longest_windows[item.shingle_words] = max(
                    current_max, item.window
                )

    def passes(self, words: WordBatch, min_similarity: float) -> np.ndarray:
        """Return a mask of the texts in which a window may reach `min_similarity` to an item."""
        is_candidate = np.zeros(words.text_count, bool)
        for shingle_words, window in self._longest_windows.items():
            starts = words.window_starts(shingle_words)
            shingles, rows = words.shingles(shingle_words)[starts], words.rows[starts]
            upper_bounds = np.min(
                [self._levels[indices] for indices in self._cells(shingles)], axis=0
            )
            prefix_sums = np.append(0, np.cumsum(upper_bounds, dtype=np.int64))
            ends = np.minimum(
                np.arange(len(rows)) + window, np.searchsorted(rows, rows, "right")
            )
            is_candidate[
                rows[
                    prefix_sums[ends] - prefix_sums[:-1]
                    >= int(min_similarity * _SKETCH_LEVELS)
                ]
            ] = True
        return is_candidate

    def _cells(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(_SKETCH_PROBES):
            yield mix64(shingles.view(np.uint64) + probe) % len(self._levels)


def _build_weighted_item(
    shingles: list[int], holders: list[tuple[int, int]] | None, **item_fields
) -> BenchmarkItem:
    counts = dict(holders or ())
    weights = 1 / np.array([counts.get(shingle, 1) for shingle in shingles])
    return BenchmarkItem(
        **item_fields, shingles=np.array(shingles), weights=weights / weights.sum()
    )
