"""Detect exact duplicate passages across documents, regardless of where they start and end.

Shuffling a hash for every sliding window of words would move more data than the corpus itself.
Instead, each window first gets a single-row MinHash band: the minimum hash of its shingles.
Adjacent windows usually share a band, and identical windows always do. Only windows whose bands
collide are compared in full. Both bands and windows are represented as fingerprints: a hash and
the word position where it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let
from tapehouse.llm.frames import DOC_KEY_COLUMNS, lists_by_row
from tapehouse.llm.words import WordBatch, concat_ranges
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

FINGERPRINT_SCHEMA = "hashes array<long>, positions array<int>"


def compute_band_fingerprints(words: WordBatch, window_size: int) -> list[pa.ListArray]:
    """Return one fingerprint for each run of consecutive windows that share a band, per text."""
    starts, _, bands = _find_band_runs(words, window_size)
    return _group_fingerprints_by_text(words, starts, bands)


def compute_window_fingerprints(
    words: WordBatch, positions: pa.ListArray, window_size: int
) -> list[pa.ListArray]:
    """Return a fingerprint for every window in the runs starting at `positions`, per text.

    `positions` must come from `compute_band_fingerprints`.
    """
    run_starts, run_lengths, _ = _find_band_runs(words, window_size)
    row_indices = pc.list_parent_indices(positions).to_numpy()
    candidate_starts = words.bounds[row_indices] + positions.flatten().to_numpy()
    starts = concat_ranges(
        candidate_starts, run_lengths[np.searchsorted(run_starts, candidate_starts)]
    )
    return _group_fingerprints_by_text(
        words, starts, words.shingles(window_size)[starts]
    )


def find_shared_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Return each fingerprint whose hash occurs in multiple documents, with their `first_doc`."""
    exploded_df = fingerprints_df.select(
        *DOC_KEY_COLUMNS, F.inline(F.arrays_zip("hashes", "positions"))
    )
    exploded_df = exploded_df.toDF(*DOC_KEY_COLUMNS, "hash", "position")
    shared_hashes_df, _ = materialized(
        exploded_df.groupBy("hash")
        .agg(
            F.min("doc_key").alias("first_doc"),
            F.max("doc_key").alias("last_doc"),
            F.count("*").alias("uses"),
        )
        .filter(F.col("first_doc") < F.col("last_doc"))
        .drop("last_doc")
    )
    return spread_join(exploded_df, shared_hashes_df, ["hash"], counted="uses")


def find_repeated_passages(fingerprints_df: DataFrame, window_size: int) -> DataFrame:
    """Find word ranges whose fingerprinted windows also occur in a document with a smaller key.

    Returns `DOC_KEY_COLUMNS`, `first_word`, `end_word` and the `first_doc` containing the range.
    """
    repeats_df = (
        find_shared_fingerprints(fingerprints_df)
        .filter(F.col("doc_key") > F.col("first_doc"))
        .groupBy(*DOC_KEY_COLUMNS, "first_doc")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )
    word_ranges = let(
        F.col("positions"),
        lambda starts: _merge_consecutive_windows(starts, window_size),
    )
    return repeats_df.select(*DOC_KEY_COLUMNS, F.inline(word_ranges), "first_doc")


def _find_band_runs(
    words: WordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, window count and band of each run of windows sharing a band."""
    shingle_words = (window_size + 1) // 2
    min_hashes = words.shingles(shingle_words)
    covered = 1
    shingles_per_window = window_size - shingle_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    starts = words.window_starts(window_size)
    min_hashes = min_hashes[starts]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
        np.diff(words.rows[starts]) != 0
    )
    run_offsets = np.flatnonzero(is_run_start)
    return (
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)),
        min_hashes[run_offsets],
    )


def _group_fingerprints_by_text(
    words: WordBatch, starts: np.ndarray, hashes: np.ndarray
) -> list[pa.ListArray]:
    """Group `hashes` and `starts` by text, making the word positions relative to each text."""
    row_indices = words.rows[starts]
    columns = (
        hashes.view(np.int64),
        (starts - words.bounds[row_indices]).astype(np.int32),
    )
    return [lists_by_row(column, row_indices, words.text_count) for column in columns]


def _merge_consecutive_windows(starts: Column, window_size: int) -> Column:
    """Merge each run of consecutive windows into a single word range."""

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            starts, lambda start, i: ~F.get(starts, i + step).eqNullSafe(start + step)
        )

    return F.zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: F.struct(
            first.alias("first_word"), (last + window_size).alias("end_word")
        ),
    )
