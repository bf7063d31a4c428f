"""The star schema tables written by the gold jobs.

The three incremental queries start from the table's state before the latest run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators import companies, news, prices
from tapehouse.plans import bootstrap, gold, silver
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import COMPANIES, NEWS, PRICES
from tapehouse.sources.lakehouse import Lakehouse


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, flagging the dates that have price bars."""
    lake = Lakehouse.temporary(spark)
    gold.rebuild_dim_date(lake)
    bars = prices.clean_lines_in_calendar(Views(spark, data_dir)["bronze_prices"])
    trading_dates = bars.select("date", F.lit(True).alias("has_bars")).distinct()
    dim_date = lake.dim_date.read()
    return (
        dim_date.join(trading_dates, "date", "left")
        .select(*dim_date.columns, "has_bars")
        .fillna(False)
    )


def gold_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that have macro data, with their names."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.load_macro(views.bronze(), lake, load=None)
    gold.rebuild_dim_country(lake, views["lookups"])
    return lake.dim_country.read()


def gold_fact_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision for each country, indicator and year."""
    lake = Lakehouse.temporary(spark)
    silver.load_macro(Views(spark, data_dir).bronze(), lake, load=None)
    gold.rebuild_fact_macro(lake)
    return lake.fact_macro.read()


def gold_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of each company's profile."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.backfill_companies(views.bronze(), lake, views["ticker_book"])
    gold.rebuild_dim_company(lake)
    return lake.dim_company.read()


def gold_dim_company_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company history after merging the latest run, with each version's merge action."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    run_date = views.last_run_date(COMPANIES)
    bootstrap.dim_company(views.bronze(before=run_date), lake, views["ticker_book"])

    silver.load_companies(views.bronze(), lake, run_date)
    gold.merge_dim_company(lake, run_date)
    return companies.with_merge_action(lake.dim_company.read(), run_date)


def gold_fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bar per ticker and calendar day, across all runs and both feeds."""
    lake = Lakehouse.temporary(spark)
    silver.load_prices(Views(spark, data_dir).bronze(), lake, load=None)
    gold.rebuild_fact_prices(lake)
    return lake.fact_prices.read().drop("month_key")


def quarantined_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars excluded from `fact_prices` because their date is outside the calendar."""
    lake = Lakehouse.temporary(spark)
    gold.rebuild_quarantine(
        lake, prices.clean_lines(Views(spark, data_dir)["bronze_prices"])
    )
    return lake.quarantined_bars.read()


def gold_fact_prices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's bars with their upsert action: inserted, updated or unchanged."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    run_date = views.last_run_date(PRICES)
    bootstrap.fact_prices(views.bronze(before=run_date), lake)

    silver.load_prices(views.bronze(), lake, run_date)
    changes = gold.upsert_fact_prices(lake, run_date).rows
    return changes.select(
        "date_key", "ticker", *prices.BAR_VALUE_COLUMNS, "action", "stored_close"
    )


def gold_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated articles, keeping the first landed version of each."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    silver.backfill_news(views.bronze(), lake, views.tagger())
    gold.rebuild_news(lake)
    return news.get_original_articles(lake.news_articles.read())


def gold_news_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles appended by the latest run, flagging duplicates of earlier articles."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    run_date = views.last_run_date(NEWS)
    tagger = views.tagger()
    bootstrap.news_articles(views.bronze(before=run_date), lake, tagger)

    silver.load_news(views.bronze(), lake, tagger, run_date)
    gold.append_news(lake, run_date)
    return news.get_articles_appended_on(lake.news_articles.read(), run_date)
