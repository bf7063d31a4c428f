"""A hierarchical index for Hamming-distance search over a bounded set of 64-bit fingerprints.

Based on the HA-Index of Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_QUERIES_PER_BATCH = 128


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray sequence (adjacent codes differ in one bit)."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over Gray-ordered fingerprints, where each node stores the bits its subtree shares.

    Each bit is stored once, in the highest node where it is shared. The distance accumulated from
    the root is therefore a lower bound for a whole subtree, and the exact distance at a leaf.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        ones = self.fingerprints
        zeros = ~self.fingerprints
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, _FANOUT)[: len(ones)]
            self._levels.append(((ones | zeros) & ~parent_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self._levels.append((ones | zeros, ones))

    def neighbours(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all index pairs i < j of `fingerprints` within `radius` bits."""
        for start in range(0, len(self.fingerprints), _QUERIES_PER_BATCH):
            stop = min(start + _QUERIES_PER_BATCH, len(self.fingerprints))
            yield self._search(np.arange(start, stop), radius)

    def _search(
        self, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros_like(queries)
        distances = np.zeros(len(queries), np.uint8)
        for height, (masks, patterns) in reversed(list(enumerate(self._levels))):
            children = nodes[:, None] * _FANOUT + np.arange(_FANOUT)
            diff_bits = self.fingerprints[queries, None] ^ patterns.take(
                children, mode="clip"
            )
            diff_bits &= masks.take(children, mode="clip")
            child_dists = distances[:, None] + np.bitwise_count(diff_bits)
            ends_after_query = (children + 1) * _FANOUT**height > queries[:, None] + 1
            candidates = np.flatnonzero(
                (child_dists <= radius) & ends_after_query & (children < len(masks))
            )
            queries = queries[candidates // _FANOUT]
            nodes = children.take(candidates)
            distances = child_dists.take(candidates)
        return queries, nodes
