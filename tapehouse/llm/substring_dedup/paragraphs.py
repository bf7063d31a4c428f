"""Near-duplicate paragraph detection using MinHash LSH, exact Jaccard and connected components."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import DOC_KEY_COLUMNS, lists_by_row
from tapehouse.llm.groups import find_duplicate_groups
from tapehouse.llm.words import WordBatch, mix64, concat_ranges
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

SKETCH_SCHEMA = "paragraphs array<struct<first_word int, end_word int, node long, bands array<long>>>"
SHINGLE_SETS_SCHEMA = "sets array<struct<node long, shingles array<long>>>"

_LOCATION_COLUMNS = [*DOC_KEY_COLUMNS, "first_word", "end_word"]


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters, including the similarity threshold and target candidate recall."""

    shingle_words: int = 5
    min_jaccard: float = 0.8
    min_recall: float = 0.999
    max_hashes: int = 64

    def shape(self) -> tuple[int, int]:
        """Return the (bands, rows) with the most rows that meets `min_recall` at `min_jaccard`."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.min_jaccard**rows) ** bands >= self.min_recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.min_recall}"
        )


def sketch_paragraphs(
    words: WordBatch, min_words: int, lsh_config: LshConfig
) -> pa.ListArray:
    """Return each long paragraph's word range, content hash (`node`) and LSH `bands`, per text."""
    lengths = np.diff(words.line_bounds)
    is_long = lengths >= min_words
    starts = words.line_bounds[:-1][is_long]
    lengths = lengths[is_long]
    shingle_counts = lengths - lsh_config.shingle_words + 1
    shingles = words.shingles(lsh_config.shingle_words)[
        concat_ranges(starts, shingle_counts)
    ]
    offsets = np.cumsum(shingle_counts) - shingle_counts
    bands = _compute_band_hashes(shingles, offsets, lsh_config.shape()).view(np.int64)
    row_indices = words.rows[starts]
    first_words = starts - words.bounds[row_indices]
    fields = {
        "first_word": first_words,
        "end_word": first_words + lengths,
        "node": np.add.reduceat(shingles, offsets).view(np.int64),
        "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
    }
    return lists_by_row(
        pa.record_batch(fields).to_struct_array(), row_indices, words.text_count
    )


def deduplicate_nodes(paragraphs: DataFrame) -> DataFrame:
    """Return each `node` with its `copies` and first location, so only distinct text is compared."""
    return (
        paragraphs.groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*_LOCATION_COLUMNS, "bands")).alias("first"),
        )
        .select("node", "copies", "first.*")
    )


def find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return each `node` in a multi-node `bucket`, with the bucket's most frequent node as `pivot`.

    Buckets from different bands that have identical members are deduplicated.
    """
    members = nodes.select("node", "copies", F.explode("bands").alias("bucket"))
    buckets_df, _ = materialized(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions_df, _ = materialized(
        spread_join(members, buckets_df, ["bucket"], spread_by="node", counted="count")
    )
    distinct_buckets_df, _ = materialized(
        collisions_df.groupBy("bucket", "count")
        .agg(
            F.max_by("node", "copies").alias("pivot"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .dropDuplicates(["all"])
    )
    return spread_join(
        collisions_df.select("bucket", "node"),
        distinct_buckets_df,
        ["bucket"],
        spread_by="node",
        counted="count",
    ).select("bucket", "node", "pivot")


def build_shingle_sets(
    words: WordBatch, candidates: pa.ListArray, shingle_words: int
) -> pa.ListArray:
    """Return the `node` and distinct `shingles` of each candidate paragraph, per text."""
    shingles = words.shingles(shingle_words).view(np.int64)
    row_indices = pc.list_parent_indices(candidates).to_numpy()
    paragraphs = candidates.flatten()
    starts = words.bounds[row_indices] + paragraphs.field("first_word").to_numpy()
    ends = (
        words.bounds[row_indices]
        + paragraphs.field("end_word").to_numpy()
        - shingle_words
        + 1
    )
    shingle_sets = [np.unique(shingles[start:end]) for start, end in zip(starts, ends)]
    fields = {
        "node": paragraphs.field("node"),
        "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
    }
    return lists_by_row(
        pa.record_batch(fields).to_struct_array(), row_indices, words.text_count
    )


def find_repeated_paragraphs(
    paragraphs: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Find paragraphs whose duplicate cluster has a member in a document with a smaller key.

    Returns `DOC_KEY_COLUMNS`, `first_word`, `end_word` and the cluster's `first_doc`.
    """
    first_docs_df = nodes.select("node", "copies", F.col("doc_key").alias("first_doc"))
    groups = find_duplicate_groups(first_docs_df, edges)
    clustered_df = spread_join(paragraphs, groups, ["node"], counted="copies")
    return clustered_df.filter(F.col("doc_key") > F.col("first_doc")).select(
        *_LOCATION_COLUMNS, "first_doc"
    )


def _compute_band_hashes(
    shingles: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute each paragraph's MinHash signature and reduce it to one hash per band."""
    seeds = (
        mix64(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)).reshape(shape) | 1
    )
    shingles_u32 = shingles.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(shingles_u32 * seed, offsets)
        for seed in seeds.astype(np.uint32).ravel()
    ]
    signatures = np.stack(min_hashes, axis=1).reshape(len(offsets), *shape)
    return mix64(signatures + seeds).sum(axis=2)
