"""Remove duplicate paragraphs and passages from all but the first document containing them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tapehouse.functions.names import unique_column_name
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    select_keyed_texts,
    sanitize_text,
    expand_struct,
    join_findings,
)
from tapehouse.llm.substring_dedup.paragraphs import LshConfig
from tapehouse.llm.substring_dedup.search import find_repeats
from tapehouse.llm.words import WordBatch, make_whitespace_splitter
from tapehouse.operators.joins import MAX_BROADCAST_KEYS
from tapehouse.sources.tables import materialize_with_cleanup

_REMOVAL_RESULT_TYPE = (
    "struct<removed_spans: array<struct<start: int, end: int>>, clean_text: string>"
)


def remove_repeats(
    documents: DataFrame, min_words: int = 50, lsh_config: LshConfig = LshConfig()
) -> DataFrame:
    """Add `has_repeats`, `removed_spans` (`start`, `end`) and `clean_text` without those spans.

    A paragraph (a line) of at least `min_words` words is removed if its near-duplicate cluster has
    a member in a document with a smaller ID. Any sequence of at least `min_words` words that occurs
    verbatim in such a document is also removed. Words are split on ASCII whitespace. Spans are
    zero-based, end-exclusive code point offsets; the whitespace on one side of a span is removed
    with it. `repeated_from` lists the IDs of the documents where the removed text first occurred.

    Repeats within a document, or across rows with the same ID, are kept. Null and short texts are
    unchanged, and a fully duplicated text becomes empty. See the package docstring for other edge
    cases.
    """
    if min_words < lsh_config.shingle_words:
        raise ValueError("min_words must be at least the length of a shingle")
    findings = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _aggregate_repeats_by_document(
            find_repeats(select_keyed_texts(documents), min_words, lsh_config)
        ),
    )
    base_df = documents.drop("removed_spans", "repeated_from", "clean_text")
    affected_df, unaffected_df = _split_affected_documents(base_df, findings)
    has_repeats = F.isnotnull("removed_spans")
    removal_result = _make_span_removal_udf()(
        F.when(has_repeats, sanitize_text()), "removed_spans"
    )
    cleaned_df = expand_struct(join_findings(affected_df, findings), removal_result)
    return cleaned_df.unionByName(unaffected_df, allowMissingColumns=True).withColumns(
        {
            "has_repeats": has_repeats,
            "removed_spans": F.coalesce("removed_spans", F.array()),
            "repeated_from": F.coalesce("repeated_from", F.array()),
            "clean_text": F.coalesce("clean_text", "text"),
        }
    )


def _aggregate_repeats_by_document(repeats_df: DataFrame) -> DataFrame:
    return repeats_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("removed_spans"),
        F.sort_array(F.collect_set("first_doc")).alias("repeated_from"),
    )


def _split_affected_documents(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those that may have findings and those that can skip the shuffle join.

    This is only an optimization: with too many IDs to broadcast, all documents count as affected.
    """
    if findings.count() > MAX_BROADCAST_KEYS:
        return documents, documents.limit(0)
    key_col, (doc_key, _) = unique_column_name(documents, "found"), key_columns()
    keys_df = F.broadcast(findings.select("doc_key").toDF(key_col))
    join_condition = doc_key == F.col(key_col)
    return documents.join(keys_df, join_condition, "semi"), documents.join(
        keys_df, join_condition, "anti"
    )


def _make_span_removal_udf():
    """Build a UDF that removes word ranges from a text, returning null if the ranges are null."""
    tokenize = make_whitespace_splitter()
    arrow_type = to_arrow_type(DataType.fromDDL(_REMOVAL_RESULT_TYPE))

    @F.arrow_udf(_REMOVAL_RESULT_TYPE)
    def remove_spans(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        results = [
            (
                _remove_word_ranges(text, tokenize([text]), ranges.values)
                if ranges.is_valid
                else None
            )
            for text, ranges in zip(texts.to_pylist(), word_ranges)
        ]
        return pa.array(results, arrow_type)

    return remove_spans


def _remove_word_ranges(
    text: str, words: WordBatch, ranges: pa.StructArray
) -> tuple[list[tuple[int, int]], str]:
    """Merge overlapping word ranges and remove them, preserving an adjacent line break."""
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(coverage_deltas, ranges.field("first_word").to_numpy(), 1)
    np.subtract.at(coverage_deltas, ranges.field("end_word").to_numpy(), 1)
    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    gap_starts = np.append(0, words.ends)
    gap_ends = np.append(words.starts, len(text))
    segments, position = [], 0
    for start, end in zip(starts, ends):
        segments.append(text[position : gap_starts[start]])
        position = gap_ends[end]
        if start > 0 and end < len(words.starts):
            gap_before, gap_after = (
                text[gap_starts[gap] : gap_ends[gap]] for gap in (start, end)
            )
            segments.append(gap_before if "\n" in gap_before else gap_after)
    spans = list(zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist()))
    return spans, "".join(segments) + text[position:]
