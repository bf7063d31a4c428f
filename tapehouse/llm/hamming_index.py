"""Multi-index hashing: exact Hamming-radius search for a stream of 64-bit fingerprints.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import numpy as np

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16


class HammingIndex:
    """An index for finding all stored fingerprints within `radius` bits of a query.

    Fingerprints are split into four 16-bit blocks, and any match differs by at most radius // 4
    bits in at least one of them. Each block is indexed under every value within that distance, so
    four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._fingerprints = fingerprints
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            offsets = np.concatenate([[0], np.cumsum(bucket_sizes)]).astype(np.int32)
            self._tables.append((bucket_sizes > 0, offsets, entries))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of queries and their matches. A pair may appear once per block."""
        matches = [np.empty((2, 0), np.intp)]
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            keys = block.astype(np.intp)
            active = np.flatnonzero(is_occupied.take(keys))
            keys = keys.take(active)
            cursors = offsets.take(keys)
            ends = offsets.take(keys + 1)
            while len(active):
                candidates = entries.take(cursors)
                distances = np.bitwise_count(
                    queries.take(active) ^ self._fingerprints.take(candidates)
                )
                hits = np.flatnonzero(distances <= self._radius)
                if len(hits):
                    matches.append(np.stack([active[hits], candidates[hits]]))
                cursors += 1
                pending = np.flatnonzero(cursors < ends)
                active = active.take(pending)
                cursors = cursors.take(pending)
                ends = ends.take(pending)
        query_indices, match_indices = np.concatenate(matches, axis=1)
        return query_indices, match_indices


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
