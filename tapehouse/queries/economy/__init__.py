"""Macro indicators by country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import macro
from tapehouse.queries.views import Views


def macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 points matching each macro request's indicator, country and years."""
    views = Views(spark, data_dir)
    return macro.get_series_for_requests(views["api_requests"], views.fact_macro())


def macro_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot macro values by country for the default countries, per indicator and year."""
    return macro.pivot_by_country(Views(spark, data_dir).fact_macro())


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all indicator names, numbered in sorted order, for use in a selection list."""
    return macro.build_indicator_dimension(Views(spark, data_dir).fact_macro())


def macro_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year and value for each indicator and country."""
    return macro.get_latest_points(Views(spark, data_dir).fact_macro())
