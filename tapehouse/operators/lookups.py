"""Helpers for the configuration lookup table, which has a fixed size of a few hundred rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labels(
    lookups: DataFrame, kind: str, term_alias: str, label_alias: str
) -> DataFrame:
    """Return the terms and labels of one lookup kind, aliased for joining.

    Spark broadcasts the result automatically based on the table's size on disk.
    """
    return lookups.filter(F.col("kind") == kind).select(
        F.col("term").alias(term_alias), F.col("label").alias(label_alias)
    )


def terms(lookups: DataFrame, kind: str) -> Column:
    """Return the distinct terms of one lookup kind as an array-valued scalar subquery."""
    return lookups.filter(F.col("kind") == kind).agg(F.collect_set("term")).scalar()


def contains_term(text: Column, term_array: Column | str) -> Column:
    """Return whether the text contains any of the terms in an array column."""
    return F.exists(term_array, lambda term: text.contains(term))
