"""Run the paragraph and passage searches together so they share two passes over the texts.

The first pass is a scan that computes MinHash bands for every text. The second selects the texts
whose bands collide, in a single shuffle, and extracts the features needed for exact verification.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import DOC_KEY_COLUMNS, DOC_KEY_SCHEMA, map_text_batches
from tapehouse.llm.substring_dedup.paragraphs import (
    SHINGLE_SETS_SCHEMA,
    SKETCH_SCHEMA,
    LshConfig,
    find_colliding_nodes,
    deduplicate_nodes,
    find_repeated_paragraphs,
    build_shingle_sets,
    sketch_paragraphs,
)
from tapehouse.llm.substring_dedup.passages import (
    FINGERPRINT_SCHEMA,
    compute_band_fingerprints,
    find_repeated_passages,
    find_shared_fingerprints,
    compute_window_fingerprints,
)
from tapehouse.llm.substring_dedup.verification import verify_candidate_pairs
from tapehouse.llm.words import make_whitespace_splitter
from tapehouse.operators.joins import prefilter_by_keys
from tapehouse.sources.tables import keeping_only, materialized


def find_repeats(texts: DataFrame, min_words: int, lsh_config: LshConfig) -> DataFrame:
    """Find word ranges that have an exact or near duplicate in a document with a smaller key.

    Expects `DOC_KEY_COLUMNS` and `text`. Returns `DOC_KEY_COLUMNS`, `first_word`, `end_word` and
    the `first_doc` containing the range. Ranges may overlap.
    """
    # Bands make up most of the intermediate data and are not needed after candidate generation.
    with keeping_only(texts.sparkSession) as retain:
        sketches_df, _ = materialized(_sketch_texts(texts, min_words, lsh_config))
        sketched_paragraphs = sketches_df.select(
            *DOC_KEY_COLUMNS, F.inline("paragraphs")
        )
        sketched_nodes, _ = materialized(deduplicate_nodes(sketched_paragraphs))
        paragraphs = retain(sketched_paragraphs.drop("bands"))
        nodes = retain(sketched_nodes.drop("bands"))
        collisions_df = retain(find_colliding_nodes(sketched_nodes))
        candidates_df = retain(
            _select_candidates(
                nodes.join(collisions_df, "node", "left_semi"),
                find_shared_fingerprints(sketches_df),
            )
        )
    features_df, _ = materialized(
        _compute_candidate_features(texts, candidates_df, min_words, lsh_config)
    )
    edges = verify_candidate_pairs(
        collisions_df, features_df.select(F.inline("sets")), lsh_config.min_jaccard
    )
    repeated_paragraphs = find_repeated_paragraphs(paragraphs, nodes, edges)
    return repeated_paragraphs.unionByName(
        find_repeated_passages(features_df, min_words)
    )


def _sketch_texts(texts: DataFrame, min_words: int, lsh_config: LshConfig) -> DataFrame:
    """Compute LSH bands for each text's long `paragraphs` and band fingerprints for its windows."""
    tokenize = make_whitespace_splitter()

    def sketch_batch(batch: pa.RecordBatch) -> list:
        words = tokenize(batch["text"].to_pylist())
        return [
            *batch.select(DOC_KEY_COLUMNS).columns,
            sketch_paragraphs(words, min_words, lsh_config),
            *compute_band_fingerprints(words, min_words),
        ]

    return map_text_batches(
        texts, sketch_batch, f"{DOC_KEY_SCHEMA}, {SKETCH_SCHEMA}, {FINGERPRINT_SCHEMA}"
    )


def _select_candidates(nodes: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Collect the `paragraphs` and window `positions` to verify for each text with a collision."""
    paragraph = F.struct("node", "first_word", "end_word")
    return (
        nodes.select(*DOC_KEY_COLUMNS, paragraph.alias("paragraph"))
        .unionByName(
            fingerprints_df.select(*DOC_KEY_COLUMNS, "position"),
            allowMissingColumns=True,
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_list("paragraph").alias("paragraphs"),
            F.sort_array(F.collect_set("position")).alias("positions"),
        )
    )


def _compute_candidate_features(
    texts: DataFrame, candidates_df: DataFrame, min_words: int, lsh_config: LshConfig
) -> DataFrame:
    """Compute paragraph shingle `sets` and window fingerprints once per candidate text."""
    tokenize = make_whitespace_splitter()

    def extract_features(batch: pa.RecordBatch) -> list:
        words = tokenize(batch["text"].to_pylist())
        return [
            *batch.select(DOC_KEY_COLUMNS).columns,
            build_shingle_sets(words, batch["paragraphs"], lsh_config.shingle_words),
            *compute_window_fingerprints(words, batch["positions"], min_words),
        ]

    candidate_texts = (
        prefilter_by_keys(texts, candidates_df, ["doc_key"])
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidates_df, DOC_KEY_COLUMNS)
    )
    return map_text_batches(
        candidate_texts,
        extract_features,
        f"{DOC_KEY_SCHEMA}, {SHINGLE_SETS_SCHEMA}, {FINGERPRINT_SCHEMA}",
    )
