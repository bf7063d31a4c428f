"""Cleaning, fact and dimension tables, and views for annual country indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.numbers import null_if_non_finite, null_if_zero
from tapehouse.functions.text import empty_if_null
from tapehouse.operators.lookups import labels
from tapehouse.operators.paging import WILDCARD, get_latest_rows_in_range
from tapehouse.operators.ranking import (
    keep_first,
    latest_arrival_order,
    add_global_row_number,
)
from tapehouse.operators.requests import filter_by_endpoint

POINT_KEY = ["country", "indicator_name", "year"]
DEFAULT_COUNTRIES = ("KZ", "RU", "US")
MAX_SERIES_ROWS = 2_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep the data points that have a country, indicator name, valid year and finite value."""
    year = F.regexp_extract("date", r"\A *(\d{4}) *\z", 1).try_cast("int")
    return lines.select(
        "line_id",
        "run_date",
        "is_backfill",
        "country",
        "indicator_name",
        year.alias("year"),
        "indicator_code",
        null_if_non_finite(F.col("value")).alias("value"),
    ).dropna(subset=[*POINT_KEY, "value"])


def deduplicate_points_per_run(cleaned_df: DataFrame) -> DataFrame:
    """Keep the last ingested record for each run date and data point."""
    return keep_first(cleaned_df, ["run_date", *POINT_KEY], [F.desc("line_id")])


def compute_indicator_coverage(points: DataFrame) -> DataFrame:
    """Return the row count, countries and year range for each run date and indicator."""
    return points.groupBy("run_date", "indicator_name").agg(
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def build_country_dimension(points: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the distinct countries in the data points, with their names where available."""
    country_names = labels(lookups, "country_name", "country", "country_name")
    return points.select("country").distinct().join(country_names, "country", "left")


def build_macro_facts(points: DataFrame) -> DataFrame:
    """Return the latest revision of each data point, from cleaned lines or silver rows."""
    return keep_first(points, POINT_KEY, latest_arrival_order(points)).select(
        F.col("country").alias("country_code"),
        "indicator_name",
        "year",
        "value",
        "run_date",
    )


def get_series_for_requests(requests: DataFrame, fact_macro: DataFrame) -> DataFrame:
    """Return the latest data points for each macro request, ignoring null, empty or zero filters."""
    request_params = filter_by_endpoint(requests, "macro").select(
        "request_id",
        empty_if_null("indicator").alias("asked_indicator"),
        empty_if_null(F.upper("country")).alias("asked_country"),
        null_if_zero(F.col("from_year")).alias("from_period"),
        null_if_zero(F.col("to_year")).alias("to_period"),
        F.lit(MAX_SERIES_ROWS).alias("row_limit"),
    )
    return get_latest_rows_in_range(
        fact_macro.select("indicator_name", "country_code", "year", "value"),
        request_params,
        filters={
            "asked_indicator": F.array("indicator_name"),
            "asked_country": F.array("country_code"),
        },
        period=F.col("year"),
        order=["indicator_name", "country_code"],
        max_rows=MAX_SERIES_ROWS,
        one_per_period=(F.col("asked_indicator") != WILDCARD)
        & (F.col("asked_country") != WILDCARD),
    )


def pivot_by_country(
    fact_macro: DataFrame, country_codes: Sequence[str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Pivot to one row per indicator and year, with a column per lowercase country code."""
    return (
        fact_macro.filter(F.col("country_code").isin(*country_codes))
        .groupBy("indicator_name", "year")
        .pivot("country_code", list(country_codes))
        .agg(F.first("value"))
        .withColumnsRenamed({code: code.lower() for code in country_codes})
    )


def build_indicator_dimension(fact_macro: DataFrame) -> DataFrame:
    """Return the distinct indicator names, numbered in sorted order."""
    indicator_names = fact_macro.select("indicator_name").distinct()
    numbered_df = add_global_row_number(
        indicator_names, ["indicator_name"], "indicator_position"
    )
    return numbered_df.select("indicator_name", F.col("indicator_position").cast("int"))


def get_latest_points(fact_macro: DataFrame) -> DataFrame:
    """Return the latest year and value for each indicator and country."""
    latest_df = keep_first(
        fact_macro, ["indicator_name", "country_code"], [F.desc("year")]
    )
    return latest_df.join(
        build_indicator_dimension(fact_macro), "indicator_name"
    ).select("indicator_name", "country_code", "indicator_position", "year", "value")
