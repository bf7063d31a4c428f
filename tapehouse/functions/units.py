"""Scale conversions for the free-text units used in financial reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapehouse.functions.text import normalize_whitespace


def units_per_billion(units: Column | str) -> Column:
    """Return the divisor that converts an amount to billions.

    Null units default to millions, the usual reporting scale. Unknown units are treated as unscaled.
    """
    name = F.lower(units)
    return (
        F.when(name.contains("thousand") | name.isin("тыс", "тысяч"), 1e6)
        .when(name.isNull() | name.contains("million") | (name == "млн"), 1e3)
        .when(name.contains("billion") | (name == "млрд"), 1.0)
        .otherwise(1e9)
    )


def convert_units(
    amount: Column, from_units: Column | str, to_units: Column | str
) -> Column:
    """Convert an amount between units, using each unit's first word and defaulting to millions."""
    return amount * _unit_multiplier(from_units) / _unit_multiplier(to_units)


def _unit_multiplier(units: Column | str) -> Column:
    first_word = F.lower(F.substring_index(normalize_whitespace(units), " ", 1))
    return (
        F.when(first_word == "thousands", 1e3)
        .when(first_word == "billions", 1e9)
        .otherwise(1e6)
    )
