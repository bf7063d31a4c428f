"""Corpus pipeline: quality filtering, near and substring deduplication, decontamination, encoding.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. All but the last
preserve their input columns, including extra ones, and update `n_chars` when the text changes.
The quality rules drop null and empty texts, near deduplication drops duplicate rows, and empty
input gives empty output. A stage run on its own handles such rows as its operator does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm import bpe
from tapehouse.llm.decontamination import flag_contaminated
from tapehouse.llm.frames import sanitize_text
from tapehouse.llm.inputs import read_table, load_default_tokenizer
from tapehouse.llm.quality_rules import apply_quality_rules
from tapehouse.llm.simhash_dedup import drop_near_duplicates
from tapehouse.llm.substring_dedup.removal import remove_repeats
from tapehouse.sources.tables import materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that fail the quality rules."""
    evaluated_df = apply_quality_rules(_nest_documents(docs), host="source")
    return _unnest_documents(evaluated_df.filter("kept"), "clean_text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings found in earlier documents and drop any document this leaves empty."""
    cleaned_df = remove_repeats(_nest_documents(docs))
    is_fully_duplicated = F.col("has_repeats") & (F.col("clean_text") == "")
    return _unnest_documents(cleaned_df.filter(~is_fully_duplicated), "clean_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table."""
    flagged_df = flag_contaminated(
        _nest_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_documents(flagged_df.filter(~F.col("contaminated")), "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and whether the encoding round-trips."""
    tokenizer = load_default_tokenizer()
    # Compare digests so the full texts stay out of the shuffle that attaches the token ids.
    texts_df = docs.select(
        "doc_id", "text", F.sha2(sanitize_text(), 256).alias("digest")
    )
    return bpe.decode(bpe.encode(texts_df, tokenizer), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = materialized(stage(spark, docs, sf_dir))
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the rest in `document` to avoid name collisions."""
    document = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "source", document.alias("document"))


def _unnest_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten the `document` struct, taking the text from `text_col` and updating `n_chars`."""
    document = F.col("document")
    is_unchanged = F.col(text_col).eqNullSafe(F.col("text"))
    n_chars = F.when(is_unchanged, document["n_chars"]).otherwise(F.length(text_col))
    updated = document.withField("text", F.col(text_col)).withField("n_chars", n_chars)
    return df.select(updated.alias("document")).select("document.*")
