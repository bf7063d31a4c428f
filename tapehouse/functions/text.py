"""String and URL helpers with Unicode-aware whitespace handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one Unicode whitespace character, including the no-break space.
WHITESPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
# Matches one Unicode word character.
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def strip(text: Column | str) -> Column:
    """Trim whitespace from both ends; Spark's `trim` only removes plain spaces."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE}+", " "))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms."""
    return reduce(operator.or_, (text.contains(term) for term in terms))


def classify_by_keywords(
    text: Column, keywords: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label, in mapping order, with a keyword in the text, else `default`."""
    labels = [
        F.when(contains_any(text, terms), label) for label, terms in keywords.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def split_distinct(text: Column | str) -> Column:
    """Split a comma-separated string into its distinct non-empty values."""
    return F.array_distinct(F.array_remove(F.split(text, ","), ""))


def get_url_origin(url: Column | str) -> Column:
    """Extract the scheme and host of a URL, e.g. https://example.org."""
    return F.regexp_extract(url, r"\A[^:/?#]+://[^/?#]*", 0)


def resolve_non_http_link(link: Column, page_url: Column | str) -> Column:
    """Prepend the page's origin unless the link starts with 'http'."""
    return F.when(link.startswith("http"), link).otherwise(
        F.concat(get_url_origin(page_url), link)
    )


def resolve_root_relative_link(link: Column, page_url: Column | str) -> Column:
    """Prepend the page's origin only if the link starts with '/'."""
    return F.when(
        link.startswith("/"), F.concat(get_url_origin(page_url), link)
    ).otherwise(link)
