"""Financial statements and the ratios derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapehouse.operators import ratios, statements
from tapehouse.queries.views import Views


def statements_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's statement history from its reports, falling back to the ticker book."""
    return statements.build_statement_histories(Views(spark, data_dir).statements())


def statement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine key figures of each annual and quarterly statement, in its reported units."""
    return statements.build_summary_table(Views(spark, data_dir).statements())


def annual_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's annual income, balance-sheet and cash-flow figures in billions."""
    return Views(spark, data_dir).financials()


def fundamentals_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers have extracted statements and for which years they have income flows."""
    views = Views(spark, data_dir)
    return statements.compute_extraction_coverage(
        views.readings(), views.flows(), views["ticker_book"]
    )


def margin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EBITDA, operating and net margins for each ticker and year."""
    views = Views(spark, data_dir)
    return ratios.compute_margins(views.financials(), views["ticker_book"])


def metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tickers in each watchlist by metric and year."""
    views = Views(spark, data_dir)
    return ratios.compare_watchlists(views["api_requests"], views.annual_statements())


def leverage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt-to-EBITDA ratio and risk band for every ticker and year combination."""
    views = Views(spark, data_dir)
    return ratios.build_leverage_grid(views.financials(), views["ticker_book"])


def growth_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest revenue growth, EBITDA margin and assets."""
    views = Views(spark, data_dir)
    return ratios.compute_growth_and_margin(views.financials(), views["ticker_book"])


def revenue_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by compound annual revenue growth."""
    return ratios.rank_by_revenue_cagr(Views(spark, data_dir).financials())


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap, P/E, P/B, dividend yield and EV/EBITDA for each company."""
    views = Views(spark, data_dir)
    return ratios.compute_valuations(
        views.latest_bars(), views.financials(), views["ticker_book"]
    )


def sector_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sector KPIs as labelled rows."""
    views = Views(spark, data_dir)
    return ratios.build_labelled_kpis(views["ticker_book"], views["lookups"])
