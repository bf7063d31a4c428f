"""Split a batch of texts into sentences and extract the terms used as model features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.words import WordSplitter, concat_ranges

# Longer sentences are split into chunks so that toxic spans can still be located within them.
MAX_SENTENCE_WORDS = 100
# Each word's prefix of this length is an additional term, shared by its inflected forms.
STEM_LENGTH = 5


@dataclass(frozen=True)
class SentenceBatch:
    """The sentences and term occurrences of a batch of texts.

    Per sentence: `rows`, the index of its text, and `starts` and `ends`, its code point offsets.
    Per term occurrence: `terms`, its hash, and `owners`, the index of its sentence.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, splitter: WordSplitter) -> SentenceBatch:
        """Split texts into sentences at line breaks, full stops, question marks and exclamation marks."""
        # Each step preserves character positions, so offsets remain valid for the original texts.
        lines = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"([.!?…])\s|[。！？]", "\\1\n"
        )
        words = splitter(lines.to_pylist())
        bounds = np.unique(words.line_bounds)
        lengths = np.diff(bounds)
        is_sentence_start = (
            concat_ranges(np.zeros_like(lengths), lengths) % MAX_SENTENCE_WORDS == 0
        )
        first_word_indices = np.flatnonzero(is_sentence_start)
        sentence_indices = np.cumsum(is_sentence_start) - 1
        stemmed_indices, stem_hashes = words.beginnings(STEM_LENGTH)
        return cls(
            rows=words.rows[first_word_indices],
            starts=words.starts[first_word_indices],
            ends=words.ends[np.roll(first_word_indices, -1) - 1],
            terms=np.concatenate([words.hashes, ~stem_hashes]).view(np.int64),
            owners=np.concatenate(
                [sentence_indices, sentence_indices[stemmed_indices]]
            ),
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index of each occurrence of a `vocabulary` term."""
        term_indices = (
            pc.index_in(self.terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return self.owners[term_indices >= 0], term_indices[term_indices >= 0]
