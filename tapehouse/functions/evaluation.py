"""Helpers that stop Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a one-row generator, for top-level use in `select` or `withColumn`.

    Predicate pushdown inlines a plain expression into every filter that references it, so each
    row gets parsed or searched several times. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in array lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
