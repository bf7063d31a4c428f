"""Paragraph splitting and word n-gram features in Spark SQL, shared by training and scanning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import let
from tapehouse.llm.frames import key_columns, sanitize_text

# Split at lines that contain no words, or at a line break that ends a sentence. Other line breaks
# are treated as hard wrapping within a paragraph.
PARAGRAPH_BREAK = (
    r"\n(?:(?:[^\p{L}\p{N}\n]*+\n)++|(?<=[.!?。][ \t\r]{0,2}\n)(?![\p{Ll}\p{N}]))"
)
# Minimum number of n-grams for a paragraph to match as a fragment of a longer template.
_FRAGMENT_NGRAMS = 15


def split_paragraphs(
    documents: DataFrame, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Return one row per paragraph with `DOC_KEY_COLUMNS`, a 0-based `paragraph` index and `text`."""
    paragraphs = F.posexplode(F.split(sanitize_text(), paragraph_break))
    return documents.select(*key_columns(), paragraphs.alias("paragraph", "text"))


def hash_ngrams(text: Column) -> Column:
    """Hash the distinct word unigrams and bigrams in `text`, ignoring case and punctuation."""

    def add_bigrams(unigrams: Column) -> Column:
        bigram_starts = F.slice(unigrams, 1, F.greatest(F.size(unigrams) - 1, F.lit(0)))
        bigrams = F.transform(
            bigram_starts, lambda unigram, i: F.xxhash64(unigram, unigrams[i + 1])
        )
        return F.array_union(unigrams, bigrams)

    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), add_bigrams)


def template_similarity(paragraph: Column, template: Column) -> Column:
    """Return the fraction of the template's n-grams that occur in the paragraph.

    For a fragment of a longer template, return the fraction of its n-grams that occur in the template.
    """
    denominator = F.least(
        F.size(template), F.greatest(F.size(paragraph), F.lit(_FRAGMENT_NGRAMS))
    )
    return F.size(F.array_intersect(paragraph, template)) / denominator
