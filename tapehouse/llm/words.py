"""Vectorised tokenisation of a batch of texts into hashed words and shingles."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# A word is a run of characters of the same class; each ideograph is a separate word.
_GAP, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)
# Kana and the CJK ideograph blocks: scripts that are written without spaces.
_IDEOGRAPH_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
_ASCII_SPACE = " \t\n\x0b\x0c\r"
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


class _RollingHasher:
    """Computes polynomial hashes of arbitrary subarrays from a single prefix-sum pass."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(values), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values + 1, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order.

    Per word: `hashes`, its hash; `rows`, the index of its text; and `starts` and `ends`, its code
    point offsets in that text. Text i contains the words from `bounds[i]` to `bounds[i + 1]`;
    `line_bounds` divides the words into lines in the same way.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    line_bounds: np.ndarray
    _hasher: _RollingHasher
    _points: np.ndarray
    _origins: np.ndarray

    @property
    def text_count(self) -> int:
        return len(self.bounds) - 1

    def shingles(self, length: int) -> np.ndarray:
        """Hash every window of `length` words, including windows that cross text boundaries."""
        count = max(len(self.hashes) - length + 1, 0)
        return self._hasher(self.hashes, slice(count), slice(length, length + count))

    def beginnings(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least `prefix_length` characters."""
        word_indices = np.flatnonzero(self.ends - self.starts >= prefix_length)
        starts = (self._origins + self.starts)[word_indices]
        return word_indices, self._hasher(self._points, starts, starts + prefix_length)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the `length`-word windows that lie within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


class WordSplitter:
    """Tokenises texts into a `WordBatch` using a lookup table from code point to character class."""

    def __init__(self, class_table: np.ndarray) -> None:
        """Code points beyond the end of `class_table` take the class of its last entry."""
        self._classes = class_table
        self._hasher = _RollingHasher()

    def __call__(self, texts: Sequence[str]) -> WordBatch:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        classes = self._classes.take(code_points, mode="clip")
        run_starts = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH))
            + 1
        )
        word_runs = np.flatnonzero(classes[run_starts] != _GAP)
        starts = run_starts[word_runs]
        ends = run_starts[word_runs + 1]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
        text_offsets = text_starts[rows]
        return WordBatch(
            hashes=self._hasher(code_points, starts, ends),
            rows=rows,
            starts=starts - text_offsets,
            ends=ends - text_offsets,
            bounds=bounds,
            line_bounds=np.searchsorted(
                starts, np.flatnonzero(code_points == ord("\n"))
            ),
            _hasher=self._hasher,
            _points=code_points,
            _origins=text_offsets,
        )


def make_whitespace_splitter() -> WordSplitter:
    """Create a splitter that splits on ASCII whitespace."""
    class_table = np.full(128, _LETTER, np.uint8)
    class_table[list(map(ord, _ASCII_SPACE))] = _GAP
    return WordSplitter(class_table)


def make_alphanumeric_symbol_splitter() -> WordSplitter:
    """Create a splitter that emits alphanumeric runs and punctuation or symbol runs as words."""
    return WordSplitter(_build_unicode_class_table())


def make_alphanumeric_splitter() -> WordSplitter:
    """Create a splitter that emits alphanumeric runs and treats punctuation and symbols as delimiters."""
    class_table = _build_unicode_class_table()
    return WordSplitter(np.where(class_table == _SYMBOL, _GAP, class_table))


@cache
def _build_unicode_class_table() -> np.ndarray:
    class_by_category = {
        "L": _LETTER,
        "M": _LETTER,
        "N": _LETTER,
        "P": _SYMBOL,
        "S": _SYMBOL,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_table = np.fromiter(
        (class_by_category.get(category[0], _GAP) for category in categories), np.uint8
    )
    for first, last in _IDEOGRAPH_RANGES:
        block = class_table[first : last + 1]
        block[block == _LETTER] = _IDEOGRAPH
    return class_table
