"""Numeric helpers that return null instead of failing on missing values or division by zero."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def null_if_zero(value: Column) -> Column:
    """Replace zero with null."""
    return F.when(value != 0, value)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`."""
    return F.try_divide(part, total) * 100


def percent_change(start: Column, end: Column) -> Column:
    """Return the percentage change from `start` to `end`."""
    return percent(end - start, start)


def bucketize(value: Column, buckets: Mapping[float, str], default: str) -> Column:
    """Return the label of the lowest bound above the value, else `default`. Null stays null."""
    labels = [F.when(value < bound, buckets[bound]) for bound in sorted(buckets)]
    return F.coalesce(*labels, F.when(value.isNotNull(), default))
