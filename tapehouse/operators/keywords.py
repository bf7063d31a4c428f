"""Exact keyword matching, including overlapping matches, for dictionaries of any size.

A dictionary within the size limits is broadcast as an Aho-Corasick automaton, which needs no
shuffle and scans each text once. A larger one stays distributed and is matched with equi-joins.
"""

from __future__ import annotations

from collections import defaultdict
from typing import Protocol

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapehouse.functions.evaluation import evaluate_once
from tapehouse.operators.joins import spread_join
from tapehouse.operators.ranking import keep_first
from tapehouse.sources.files import checkpoint_to_storage

MAX_BROADCAST_ENTRIES = 500_000
MAX_BROADCAST_BYTES = 8 * 2**20


class KeywordMatcher(Protocol):
    def with_hits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add an array column of the entries whose keyword occurs in `text`.

        `text` must be non-null. The array may contain duplicates.
        """


def build_matcher(
    entries: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
) -> KeywordMatcher:
    """Build a matcher from a table with a `keyword` column. Matches include all its columns."""
    entries = entries.filter(F.col("keyword") != "")
    entry_count, size_bytes = entries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("keyword")))
    ).first()
    if entry_count <= max_broadcast_entries and size_bytes <= MAX_BROADCAST_BYTES:
        return AhoCorasickMatcher(entries)
    return JoinMatcher(entries)


class AhoCorasickMatcher:
    """Runs an Aho-Corasick automaton over Arrow batches, at a cost independent of dictionary size.

    Spark has no built-in multi-pattern search. A regex over all keywords, or a broadcast join on
    n-grams, returns the same matches but takes about eight times as long.
    """

    def __init__(self, entries: DataFrame) -> None:
        entries_table = entries.toArrow()
        indices_by_keyword = defaultdict(list)
        for index, keyword in enumerate(entries_table["keyword"].to_pylist()):
            indices_by_keyword[keyword].append(index)
        automaton = ahocorasick.Automaton()
        for keyword, indices in indices_by_keyword.items():
            automaton.add_word(keyword, indices)
        automaton.make_automaton()
        columns = [column.combine_chunks() for column in entries_table.columns]
        broadcast_state = entries.sparkSession.sparkContext.broadcast(
            (automaton, pa.StructArray.from_arrays(columns, entries.columns))
        )

        @F.arrow_udf(ArrayType(entries.schema))
        def find_keywords(texts: pa.Array) -> pa.Array:
            matcher, entry_structs = broadcast_state.value
            matches = (
                matcher.iter(text) if matcher else () for text in texts.to_pylist()
            )
            matched_indices = [
                [i for _, indices in text_matches for i in indices]
                for text_matches in matches
            ]
            index_lists = pa.array(matched_indices, pa.list_(pa.int32()))
            return pa.ListArray.from_arrays(
                index_lists.offsets, entry_structs.take(index_lists.values)
            )

        self._find_keywords = find_keywords

    def with_hits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        return df.withColumn(output_col, evaluate_once(self._find_keywords(text)))


class JoinMatcher:
    """Matches keywords with equi-joins on distinct tokens, which are far fewer than the texts.

    A keyword can only match if its rarest token (`piece`) is a substring of a token in the text.
    The join key (`anchor`) is that token's prefix of 1, 2, 4, 8, ... characters, always more than
    half its length, so a few prefix lengths cover all tokens. Candidate matches are then verified
    against the full text.
    """

    def __init__(self, entries: DataFrame) -> None:
        tokens = entries.select(
            "keyword", F.explode(_distinct_tokens(F.col("keyword"))).alias("piece")
        )
        token_counts = spread_join(tokens, tokens.groupBy("piece").count(), ["piece"])
        selectivity_order = [
            F.col("piece") == " ",
            "count",
            F.desc(F.length("piece")),
            "piece",
        ]
        prefix_length = F.pow(F.lit(2), F.length(F.bin(F.length("piece"))) - 1).cast(
            "int"
        )
        self._anchored = checkpoint_to_storage(
            keep_first(token_counts, ["keyword"], selectivity_order)
            .join(entries.select("keyword", F.struct("*").alias("entry")), "keyword")
            .select(F.left("piece", prefix_length).alias("anchor"), "piece", "entry")
        )
        self._widths = self._anchored.agg(F.collect_set(F.length("anchor"))).first()[0]

    def with_hits(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        keyed_df = checkpoint_to_storage(
            df.withColumn("_text_id", F.unhex(F.sha1(text)))
        )
        tokens = keyed_df.select(
            "_text_id", F.explode(_distinct_tokens(text)).alias("word")
        )
        substrings = F.concat(
            *[_candidate_substrings(F.col("word"), length) for length in self._widths]
        )
        token_matches = (
            tokens.select("word")
            .distinct()
            .select("word", F.inline(substrings))
            .join(self._anchored, "anchor")
            .filter(F.startswith("window", "piece"))
        )
        candidates = (
            spread_join(tokens, token_matches, ["word"])
            .groupBy("_text_id")
            .agg(F.collect_set("entry").alias(output_col))
        )
        verified_matches = F.filter(
            output_col, lambda entry: text.contains(entry["keyword"])
        )
        joined_df = spread_join(keyed_df, candidates, ["_text_id"], "left").drop(
            "_text_id"
        )
        return joined_df.withColumn(output_col, F.coalesce(verified_matches, F.array()))


def _distinct_tokens(text: Column) -> Column:
    """Return the distinct space-delimited tokens, plus the space itself, which can be a keyword."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[^ ]+| "), 0))


def _candidate_substrings(text: Column, prefix_length: int) -> Column:
    """Return the substrings that could start with a keyword token of the given anchor length."""
    # The negative lookahead prevents a match from starting inside a surrogate pair, e.g. an emoji.
    pattern = F.lit(
        rf"(?s)(?![\x{{DC00}}-\x{{DFFF}}])(?=(.{{{prefix_length},{2 * prefix_length - 1}}}))"
    )
    return F.transform(
        F.array_distinct(F.regexp_extract_all(text, pattern, 1)),
        lambda match: F.struct(
            F.left(match, F.lit(prefix_length)).alias("anchor"), match.alias("window")
        ),
    )
