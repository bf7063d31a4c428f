"""Tag headlines with companies, sectors, countries, topics, impact and authority."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import evaluate_once
from tapehouse.functions.text import WORD_CHARACTER, empty_if_null
from tapehouse.operators.keywords import (
    MAX_BROADCAST_ENTRIES,
    AhoCorasickMatcher,
    build_matcher,
)

# A tagger takes articles with `title`, `source` and `source_type` and adds the eight columns of
# `schemas.TAGS`. Every job takes its tagger as an argument, so any such function can be swapped in.
Tagger = Callable[[DataFrame], DataFrame]

BASE_WEIGHT = 1
LEGAL_WEIGHT = 2

# Maps each keyword kind to its output tag column.
_TAG_COLUMNS = {
    "company": "companies",
    "sector": "sectors",
    "country": "countries",
    "topic": "topics",
}
_CATEGORIES = ("company", "sector", "country")


def build_keyword_dictionary(ticker_book: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build one row per keyword and tag, with the tag in the column named after its kind."""
    kind, code = F.col("kind"), F.col("code")
    tags = {
        "sector": code,
        "country": code,
        "topic": code,
        "positive": F.lit(True),
        "negative": F.lit(True),
        "authority": F.col("weight"),
    }
    lookup_keywords = (
        lookups.filter(kind.isin(*tags))
        .withColumn("code", F.explode_outer("codes"))
        .withColumns({name: F.when(kind == name, tag) for name, tag in tags.items()})
        .select(F.col("term").alias("keyword"), *tags)
    )
    company_keywords = ticker_book.select(
        F.explode("keywords").alias("keyword"), F.col("ticker").alias("company")
    )
    return lookup_keywords.unionByName(company_keywords, allowMissingColumns=True)


class KeywordTagger:
    """Tag articles by substring matching of keywords against the lower-cased title.

    With `whole_words`, keywords only match at word boundaries. Authority terms are also matched
    against the source name. The keyword dictionary is read once, when the tagger is constructed.
    """

    def __init__(
        self,
        ticker_book: DataFrame,
        lookups: DataFrame,
        whole_words: bool = False,
        max_broadcast: int = MAX_BROADCAST_ENTRIES,
    ) -> None:
        self._whole_words = whole_words
        entries = build_keyword_dictionary(ticker_book, lookups)
        if whole_words:
            entries = entries.filter(F.col("keyword").rlike(WORD_CHARACTER))
            entries = entries.withColumn("keyword", _pad_words(F.col("keyword")))
        self._matcher = build_matcher(entries, max_broadcast)

    @property
    def in_place(self) -> bool:
        """Whether tagging runs without shuffling the articles."""
        return isinstance(self._matcher, AhoCorasickMatcher)

    def __call__(self, articles: DataFrame) -> DataFrame:
        title = empty_if_null("title")
        search_text = self._searchable(F.concat_ws(" ", title, "source"))
        title_hits = F.filter("_hits", lambda hit: F.contains("_title", hit["keyword"]))
        matched = (
            self._matcher.with_hits(articles, search_text, "_hits")
            .withColumn("_title", evaluate_once(self._searchable(title)))
            .withColumn("_in_title", evaluate_once(title_hits))
        )
        has_positive, has_negative = (
            F.array_max(f"_in_title.{kind}") for kind in ("positive", "negative")
        )
        impact = (
            F.when(has_positive & has_negative, "mixed")
            .when(has_positive, "positive")
            .when(has_negative, "negative")
        )
        is_legal = F.col("source_type").eqNullSafe("legal")
        min_weight = F.when(is_legal, LEGAL_WEIGHT).otherwise(BASE_WEIGHT)
        tags = {
            **{
                column: _join_distinct_codes(f"_in_title.{kind}")
                for kind, column in _TAG_COLUMNS.items()
            },
            "impact": impact.otherwise("unknown"),
            "weight": F.greatest(min_weight, F.array_max("_hits.authority")),
            "is_legal": is_legal,
        }
        categories = [
            F.when(F.col(_TAG_COLUMNS[kind]) != "", kind) for kind in _CATEGORIES
        ]
        tagged = matched.withColumns(tags).drop("_title", "_hits", "_in_title")
        return tagged.withColumn("category", F.coalesce(*categories, F.lit("general")))

    def _searchable(self, text: Column) -> Column:
        return _pad_words(F.lower(text)) if self._whole_words else F.lower(text)


def _pad_words(text: Column) -> Column:
    """Delimit every word with single spaces so that substring matches are whole-word matches."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.regexp_replace(padded, f"[^{WORD_CHARACTER}]+", " ")


def _join_distinct_codes(codes: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(codes)), ",")
