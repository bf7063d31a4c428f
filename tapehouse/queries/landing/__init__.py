"""Bronze records that the landing jobs parse from raw payloads and write to the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators.landing import market_data
from tapehouse.operators.landing.articles import NEWS_FEEDS, LINEAGE_COLUMNS
from tapehouse.plans import landing
from tapehouse.sources.bronze import MACRO, NEWS, PRICES
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse


def land_local_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land price bars from the local exchange's chart responses."""
    bars = market_data.parse_local_bars(_read_payloads(spark, data_dir))
    return landing.land(Lakehouse.temporary(spark), PRICES, "local", bars).rows


def land_global_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land price bars from the global provider's wide-format downloads."""
    bars = market_data.parse_global_bars(_read_payloads(spark, data_dir))
    return landing.land(Lakehouse.temporary(spark), PRICES, "global", bars).rows


def land_macro_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land macro points from paginated indicator responses."""
    inputs = Inputs(spark, data_dir)
    points = market_data.parse_macro_points(inputs["raw_payloads"], inputs["lookups"])
    return landing.land(Lakehouse.temporary(spark), MACRO, "indicators", points).rows


def land_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each year's closing base rate from the central bank's decision tables."""
    rates = market_data.policy_rates(_read_payloads(spark, data_dir))
    return landing.land(Lakehouse.temporary(spark), MACRO, "policy_rates", rates).rows


def land_rss_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from per-ticker RSS feeds."""
    return _land_news_feed(spark, data_dir, "rss")


def land_card_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from a news site's paginated article cards."""
    return _land_news_feed(spark, data_dir, "cards")


def land_section_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from section pages, taking each date from the preceding header."""
    return _land_news_feed(spark, data_dir, "sections")


def land_exchange_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from the exchange's listing pages."""
    return _land_news_feed(spark, data_dir, "exchange")


def land_legal_acts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land legal acts from the legal register's listing pages."""
    return _land_news_feed(spark, data_dir, "legal")


def land_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's messages from finance chat channels as articles."""
    return _land_news_feed(spark, data_dir, "channels")


def run_news_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all news feeds and return payload and article counts per feed and day."""
    return landing.land_news(
        Lakehouse.temporary(spark), _read_payloads(spark, data_dir)
    ).rows


def news_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of archived articles, partitioned by publication date."""
    return landing.backfill_news_archive(
        Lakehouse.temporary(spark), _read_payloads(spark, data_dir)
    ).rows


def price_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both feeds' price history and summarize the bars, tickers and days in each file."""
    return landing.backfill_price_archive(
        Lakehouse.temporary(spark), _read_payloads(spark, data_dir)
    ).rows


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered price file and report its corrupt and valid records."""
    return landing.validate_price_files(
        Lakehouse.temporary(spark), _read_payloads(spark, data_dir)
    ).rows


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["raw_payloads"]


def _land_news_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    articles = NEWS_FEEDS[feed].parse(_read_payloads(spark, data_dir))
    return landing.land(Lakehouse.temporary(spark), NEWS, feed, articles).rows.drop(
        *LINEAGE_COLUMNS
    )
