"""Rule-based quality filtering, implemented entirely with Spark SQL functions.

Two sets of rules apply. The base rules reject individual texts that are too short or mostly
repetitive. The line rule works per host: lines that appear in many of the host's documents are
removed as boilerplate, and documents that consist mostly of boilerplate are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let
from tapehouse.llm.frames import (
    DOC_KEY_COLUMNS,
    key_columns,
    sanitize_text,
    expand_struct,
    join_findings,
)
from tapehouse.operators.joins import spread_join
from tapehouse.sources.tables import materialized

_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than `max_line_documents` of its host's documents
    and in more than `max_line_percent` of them. The count avoids false positives on small hosts;
    the percentage keeps the body of a widely copied article from being flagged on large hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_percent: float = 1.0
    max_removed_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, boilerplate-free text and a pass/fail flag to each document.

    Words are runs of characters other than ASCII whitespace. The added columns are:

    * `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and #*$%&|<> chars.
    * `n_dup_lines`: number of non-blank lines that duplicate an earlier line in the text.
    * `n_repeat_words`: number of words in a three-word window that occurs at least twice.
    * `base_failed`: whether the text has too few words or too many repeated words.
    * `removed_lines` (zero-based), `n_removed_words` and `clean_text`: output of the line rule.
    * `kept`: whether the text passes the base rules and stays within `max_removed_percent`.

    Line comparison ignores case, spacing and numeric values. Documents with identical text count
    once, so duplicate rows never make a line frequent. Rows with a null host are grouped as one
    host. A null or empty text has all-zero metrics, fails the base rules and is left unchanged.
    See the package documentation for other edge cases.
    """
    with_metrics = expand_struct(documents, _compute_text_metrics(sanitize_text()))
    with_boilerplate = join_findings(
        with_metrics, _find_boilerplate_lines(documents, host, thresholds), host
    )
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    exceeds_removal_limit = (
        100 * n_removed_words > thresholds.max_removed_percent * n_words
    )
    return with_boilerplate.withColumns(
        {
            "base_failed": base_failed,
            "removed_lines": F.coalesce("removed_lines", F.array()),
            "n_removed_words": n_removed_words,
            "clean_text": _remove_lines(F.col("text"), F.col("removed_lines")),
            "kept": ~base_failed & ~exceeds_removal_limit,
        }
    )


def _find_boilerplate_lines(
    documents: DataFrame, host: str, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    hashed, _ = materialized(
        documents.select(
            *key_columns(host),
            F.xxhash64(host).alias("host"),
            F.transform(F.split(sanitize_text(), "\n"), _hash_line).alias("lines"),
        )
    )
    lines = hashed.select(*DOC_KEY_COLUMNS, "host", F.inline("lines")).filter(
        F.col("words") > 0
    )
    host_sizes = hashed.groupBy("host").agg(
        F.count_distinct("text_key").alias("host_documents")
    )
    candidate_lines, _ = materialized(
        lines.groupBy("host", "line")
        .agg(
            F.count_distinct("text_key").alias("documents"), F.count("*").alias("uses")
        )
        .filter(F.col("documents") > thresholds.max_line_documents)
    )
    boilerplate_lines, _ = materialized(
        spread_join(candidate_lines, host_sizes, ["host"])
        .filter(
            100 * F.col("documents")
            > thresholds.max_line_percent * F.col("host_documents")
        )
        .select("host", "line", "uses")
    )
    return (
        spread_join(lines, boilerplate_lines, ["host", "line"], counted="uses")
        .select(*DOC_KEY_COLUMNS, "number", "words")
        .distinct()
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _hash_line(line: Column, number: Column) -> Column:
    return let(
        _split_words(F.regexp_replace(F.lower(line), "[0-9]+", "0")),
        lambda words: F.struct(
            number.alias("number"),
            F.xxhash64(words).alias("line"),
            F.size(words).alias("words"),
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(
                _sorted_window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_split_words(text), build_metrics)


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _sorted_window_hashes(words: Column) -> Column:
    """Return the hash and start index of each window, sorted so that duplicates are adjacent."""

    def hash_window(first_word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, _WINDOW_WORDS))
        return F.struct(
            F.xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    num_windows = F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    return F.sort_array(F.transform(F.slice(words, 1, num_windows), hash_window))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(windows, index + offset)["hash"] for offset in (-1, 1)
        )
        return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

    covered_positions = F.transform(
        F.filter(windows, has_duplicate),
        lambda window: F.array(
            *(window["start"] + offset for offset in range(_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
