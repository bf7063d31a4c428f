"""Queries that apply each corpus operator to a full table. Each takes (spark, data_dir)."""

from __future__ import annotations

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import bpe
from tapehouse.llm.decontamination import flag_contaminated
from tapehouse.llm.html_text.extraction import extract_text
from tapehouse.llm.inputs import read_table, load_default_tokenizer
from tapehouse.llm.licenses.scanning import scan_licenses
from tapehouse.llm.licenses.training import train_license_model
from tapehouse.llm.quality_classifier.classifier import train_quality_classifier
from tapehouse.llm.quality_rules import apply_quality_rules
from tapehouse.llm.sharding import assign_hilbert_shards, write_shards
from tapehouse.llm.simhash_dedup import find_near_duplicates
from tapehouse.llm.substring_dedup.removal import remove_repeats
from tapehouse.llm.toxicity.training import train_toxicity_model
from tapehouse.sources.files import create_scratch_folder

QUALITY_VERDICTS_SQL = (files(__name__) / "quality_verdicts.sql").read_text(
    encoding="utf-8"
)

_QUALITY_THRESHOLD = 0.3
_QUALITY_FOLDS = 5
_TOXICITY_THRESHOLD = 0.7
_TOXICITY_FOLDS = 3
_NUM_SHARDS = 8
_SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % _QUALITY_FOLDS
    labels = read_table(spark, data_dir, "labels").filter(fold != 0)
    classifier = train_quality_classifier(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return classifier.score(documents).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    documents = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % _TOXICITY_FOLDS
    labels = read_table(spark, data_dir, "labels").filter(fold != 1)
    model = train_toxicity_model(
        documents, labels.select("doc_id", F.col("toxic").alias("label"))
    )
    return model.score(documents).select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "score",
        (F.col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that already appear in an earlier document."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    removed_chars = F.zeroifnull(F.length("text") - F.length("clean_text")).cast("long")
    return cleaned.select(
        "doc_id",
        "has_repeats",
        removed_chars.alias("removed_chars"),
        "removed_spans",
        "repeated_from",
        F.col("clean_text").alias("text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it quotes benchmark items, and which ones where."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(documents, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs containing licence notices."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, train_license_model(documents))
    return scanned.select("doc_id", "license", "families", "notices")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, by language, source and length.

    The shards are written to a scratch directory, and the result is read back from those files.
    A document's size is its UTF-8 byte length plus one for a separator; null text counts as empty.
    `grown_shard` is null because, with equal row counts, a ninth shard would move every boundary.
    This balancing policy also cannot keep identical texts together, so duplicates may span shards.
    """
    sharded = assign_hilbert_shards(
        read_table(spark, data_dir, "documents"), _SHARD_DIMENSIONS, _NUM_SHARDS
    )
    written = write_shards(sharded, (create_scratch_folder(spark) / "shards").path)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_words",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenizer = load_default_tokenizer()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _token_ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _token_ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 hex digest of token IDs serialised as little-endian uint32 values."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        buffers = (ids.astype("<u4") for ids in id_lists.to_numpy(zero_copy_only=False))
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    return hash_token_ids(token_ids)
