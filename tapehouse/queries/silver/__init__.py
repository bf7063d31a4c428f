"""Queries for the silver tables, as written by the silver jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import macro, news
from tapehouse.plans import silver
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import NEWS, LoadType
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.schemas import LANDING_COLUMNS, TAGS


def silver_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price bars from both feeds for all daily runs."""
    lake = Lakehouse.temporary(spark)
    silver.load_prices(Views(spark, data_dir).bronze(), lake)
    return lake.silver_prices.read().drop(*LANDING_COLUMNS)


def silver_prices_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest revision of each price bar in the backfill files."""
    lake = Lakehouse.temporary(spark)
    silver.backfill_prices(Views(spark, data_dir).bronze(), lake)
    bars = lake.silver_prices.read().drop(*LANDING_COLUMNS)
    return bars.select(*bars.drop("run_date").columns, "run_date")


def silver_companies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company profiles for all runs."""
    lake = Lakehouse.temporary(spark)
    silver.load_companies(Views(spark, data_dir).bronze(), lake)
    return lake.silver_companies.read().drop("is_stub")


def silver_companies_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill company profiles for all runs, adding stubs for local tickers missing from the feed."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.backfill_companies(views.bronze(), lake, views["ticker_book"])
    return lake.silver_companies.read()


def silver_macro_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the macro observations for all daily runs."""
    lake = Lakehouse.temporary(spark)
    silver.load_macro(Views(spark, data_dir).bronze(), lake)
    return lake.silver_macro.read().drop(*LANDING_COLUMNS)


def silver_macro_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the macro history and report country and year coverage per run and indicator."""
    lake = Lakehouse.temporary(spark)
    silver.load_macro(Views(spark, data_dir).bronze(), lake, load=LoadType.BACKFILL)
    return macro.compute_indicator_coverage(lake.silver_macro.read())


def silver_news_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and tag the articles from all feeds for the latest run."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.load_news(views.bronze(), lake, views.tagger(), views.last_run_date(NEWS))
    return lake.silver_news.read()


def silver_news_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, deduplicate and tag the articles from all feeds for all runs."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.backfill_news(views.bronze(), lake, views.tagger())
    return lake.silver_news.read()


def tag_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline tags for each bronze news record."""
    views = Views(spark, data_dir)
    return views.tagger()(news.normalize(views["bronze_news"])).select(
        "line_id", *TAGS.names
    )
