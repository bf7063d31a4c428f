"""Queries for companies, quotes, price history and the drivers of price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators import calendar, causality, companies, quotes, signals
from tapehouse.operators.prices import BAR_KEY, BAR_VALUE_COLUMNS
from tapehouse.queries.views import Views


def companies_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile of each company."""
    return companies.get_current_companies(Views(spark, data_dir).dim_company())


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company request, return the latest profile or the one valid on the requested date."""
    views = Views(spark, data_dir)
    return companies.get_profiles_for_requests(
        views["api_requests"], views.dim_company()
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote board: each ticker's latest bar, price change, name and sector."""
    views = Views(spark, data_dir)
    return quotes.build_quote_board(views.latest_bars(), views["ticker_book"])


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close and daily change for the tickers in each watchlist."""
    views = Views(spark, data_dir)
    return quotes.get_watchlist_quotes(views["api_requests"], views.latest_bars())


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each price request, return the latest 2,000 bars for its ticker and date range."""
    views = Views(spark, data_dir)
    bars = views.bars(reread=[*BAR_KEY, *BAR_VALUE_COLUMNS])
    return quotes.get_histories_for_requests(views["api_requests"], bars)


def range_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return over each requested date range, falling back to the latest daily return."""
    views = Views(spark, data_dir)
    bars = views.bars_around(quotes.get_required_return_dates(views["api_requests"]))
    return quotes.compute_returns_for_requests(
        views["api_requests"], bars, views.latest_bars()
    )


def timeframe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's trailing month, quarter, year and all-time charts as of the latest run."""
    views = Views(spark, data_dir)
    return quotes.build_timeframe_charts(
        views.bars(), views["bronze_prices"].agg(F.max("run_date")).scalar()
    )


def rolling_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high and low per ticker and trading day."""
    return quotes.compute_trailing_year_ranges(Views(spark, data_dir).bars())


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the traded period, with each day's tickers and volume."""
    return quotes.summarize_trading_days(
        Views(spark, data_dir).bars(), calendar.dim_date(spark)
    )


def causality_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each causality request, return the as-of bar and its change from the previous bar."""
    views = Views(spark, data_dir)
    bars = views.bars_around(causality.get_required_price_dates(views["api_requests"]))
    return causality.get_prices_for_requests(views["api_requests"], bars)


def causality_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each causality request, return the 20 latest articles within three days either side."""
    views = Views(spark, data_dir)
    return causality.get_news_for_requests(views["api_requests"], views.articles())


def causality_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine price, news and macro data for a ticker and date into one record per request."""
    views = Views(spark, data_dir)
    bars = views.bars_around(causality.get_required_price_dates(views["api_requests"]))
    return causality.build_bundles_for_requests(
        views["api_requests"], bars, views.articles(), views.fact_macro()
    )


def price_moves_with_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its price change, nearby article counts and top-ranked article."""
    views = Views(spark, data_dir)
    return causality.join_price_moves_with_news(views.bars(), views.articles())


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth and market-cap-weighted returns per sector."""
    views = Views(spark, data_dir)
    return signals.compute_sector_returns(views.bars(), views.dim_company())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and year."""
    views = Views(spark, data_dir)
    return signals.compute_return_quantiles(views.bars(), views["ticker_book"])


def news_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily returns on same-day news sentiment for each sector."""
    views = Views(spark, data_dir)
    sentiment = signals.compute_daily_sentiment(views.articles())
    return signals.fit_sentiment_regression(
        views.bars(), sentiment, views["ticker_book"]
    )
