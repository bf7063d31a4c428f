"""Compute margins, leverage, growth and valuation ratios from annual financials in billions.

The inputs have one row per ticker and fiscal year, so per-ticker groups are always small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import bucketize, null_if_zero, percent, percent_change
from tapehouse.functions.units import units_per_billion
from tapehouse.operators.lookups import labels
from tapehouse.operators.quotes import INSTRUMENT_SECTORS
from tapehouse.operators.ranking import add_global_row_number
from tapehouse.operators.requests import deliver, parse_watchlist_requests
from tapehouse.operators.statements import ticker_book_annual_entries, top_line_revenue

# Debt-to-EBITDA bands, keyed by exclusive upper bound.
LEVERAGE_BANDS = {0: "negative", 1: "under_1", 2: "under_2", 3: "under_3", 4: "under_4"}
TOP_LEVERAGE_BAND = "4_or_more"
# Monetary metrics available for company comparisons, in addition to EPS and net margin.
COMPARISON_METRICS = (
    "revenue",
    "gross_profit",
    "operating_profit",
    "ebitda",
    "net_income",
    "free_cash_flow",
    "operating_cash_flow",
    "total_assets",
    "total_debt",
    "total_equity",
    "cash_and_equivalents",
    "capex",
    "net_interest_income",
)


def compute_margins(financials: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Compute EBITDA, operating and net margins in percent, flagging estimated EBITDA."""
    return _with_earnings(financials, ticker_book).select(
        "ticker",
        "fiscal_year",
        percent("earnings", "revenue_bn").alias("ebitda_margin"),
        percent("operating_profit_bn", "revenue_bn").alias("operating_margin"),
        percent("net_income_bn", "revenue_bn").alias("net_margin"),
        (F.isnull("ebitda_bn") & F.isnotnull("earnings")).alias("ebitda_estimated"),
    )


def build_leverage_grid(financials: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Compute debt-to-EBITDA and its band for every ticker in every year reported by any ticker."""
    all_years = financials.agg(F.collect_set("fiscal_year")).scalar()
    leverage_entry = F.struct("fiscal_year", F.try_divide("total_debt_bn", "earnings"))
    leverage = F.try_element_at("by_year", "fiscal_year")
    return (
        _with_earnings(financials, ticker_book)
        .groupBy("ticker")
        .agg(F.map_from_entries(F.collect_list(leverage_entry)).alias("by_year"))
        .withColumn("all_years", all_years)
        .withColumn("fiscal_year", F.explode("all_years"))
        .select(
            "ticker",
            "fiscal_year",
            leverage.alias("leverage"),
            bucketize(F.round(leverage, 2), LEVERAGE_BANDS, TOP_LEVERAGE_BAND).alias(
                "band"
            ),
        )
    )


def compute_growth_and_margin(
    financials: DataFrame, ticker_book: DataFrame
) -> DataFrame:
    """Compute each ticker's latest EBITDA margin and revenue growth over the prior reported year."""
    ticker_window = Window.partitionBy("ticker").orderBy("fiscal_year")
    revenue = null_if_zero(F.col("revenue_bn"))
    with_growth = financials.withColumns(
        {
            "previous_year": F.lag("fiscal_year").over(ticker_window),
            "revenue_growth": percent_change(
                F.lag(revenue).over(ticker_window), revenue
            ),
        }
    )
    return (
        _with_earnings(with_growth.filter("is_latest"), ticker_book)
        .select(
            "ticker",
            "fiscal_year",
            "previous_year",
            percent("earnings", "revenue_bn").alias("ebitda_margin"),
            "revenue_growth",
            F.coalesce("total_assets_bn", F.lit(1.0)).alias("assets_bn"),
        )
        .dropna(subset=["ebitda_margin", "revenue_growth"])
    )


def rank_by_revenue_cagr(financials: DataFrame) -> DataFrame:
    """Rank tickers by compound annual revenue growth between their first and last fiscal years."""
    revenue_spans = financials.groupBy("ticker").agg(
        F.min("fiscal_year").alias("from_year"),
        F.max("fiscal_year").alias("to_year"),
        F.min_by("revenue_bn", "fiscal_year").alias("first"),
        F.max_by("revenue_bn", "fiscal_year").alias("last"),
    )
    num_years = F.col("to_year") - F.col("from_year")
    cagr_pct = (F.pow(F.col("last") / F.col("first"), 1 / num_years) - 1) * 100
    growth_rates = revenue_spans.filter(
        (num_years > 0) & (F.col("first") > 0) & (F.col("last") > 0)
    ).select(
        "ticker",
        "from_year",
        "to_year",
        num_years.alias("years"),
        cagr_pct.alias("cagr_pct"),
    )
    return add_global_row_number(
        growth_rates, [F.desc("cagr_pct"), "ticker"], "position"
    )


def compute_valuations(
    latest_bars: DataFrame, financials: DataFrame, ticker_book: DataFrame
) -> DataFrame:
    """Compute each company's market cap and valuation multiples from its latest bar and fiscal year."""
    latest_annual_entry = F.array_max(ticker_book_annual_entries())
    companies = ticker_book.filter(~F.col("sector").isin(*INSTRUMENT_SECTORS)).select(
        "ticker",
        "shares_outstanding",
        latest_annual_entry["book_value_ps"].alias("book_value_ps"),
        latest_annual_entry["dps"].alias("dps"),
    )
    price = null_if_zero(F.col("close"))
    ebitda = F.col("ebitda_bn")
    market_cap = price * null_if_zero(F.col("shares_outstanding")) / 1e9
    enterprise_value = (
        market_cap + F.zeroifnull("total_debt_bn") - F.zeroifnull("cash_bn")
    )
    return (
        companies.join(latest_bars.select("ticker", "close"), "ticker")
        .join(financials.filter("is_latest"), "ticker")
        .select(
            "ticker",
            "fiscal_year",
            F.col("close").alias("price"),
            market_cap.alias("market_cap_bn"),
            F.try_divide(price, "eps").alias("pe"),
            F.try_divide(price, "book_value_ps").alias("pb"),
            percent(null_if_zero(F.col("dps")), price).alias("dividend_yield_pct"),
            F.when(ebitda > 0, enterprise_value / ebitda).alias("ev_ebitda"),
        )
    )


def compare_watchlists(requests: DataFrame, annual_statements: DataFrame) -> DataFrame:
    """Return one row per watchlist, metric and year, with the tickers' values in watchlist order.

    `annual_statements` must be as reported, since metrics are compared without fallback values.
    """
    divisor = F.col("divisor")
    metrics = {
        **{name: F.col(name) / divisor for name in COMPARISON_METRICS},
        "eps": F.col("eps"),
        "net_margin": percent(
            F.col("net_income") / divisor, top_line_revenue() / divisor
        ),
    }
    ticker_metrics = annual_statements.withColumn(
        "divisor", units_per_billion("units")
    ).select("ticker", "fiscal_year", F.array(*metrics.values()).alias("figures"))
    watchlists = parse_watchlist_requests(requests)
    entries = watchlists.select("request_id", F.explode("tickers").alias("ticker"))
    metrics_by_year = (
        deliver(entries, ticker_metrics, ["ticker"])
        .groupBy("request_id", "fiscal_year")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("ticker", "figures"))).alias(
                "by_ticker"
            )
        )
    )
    ordered_metrics = F.transform(
        "tickers", lambda ticker: F.try_element_at("by_ticker", ticker)
    )
    return (
        metrics_by_year.join(watchlists, "request_id")
        .withColumn("figures", ordered_metrics)
        .select("*", F.posexplode(F.lit(list(metrics))).alias("index", "metric"))
        .select(
            "request_id",
            "metric",
            "fiscal_year",
            "tickers",
            F.transform("figures", lambda values: F.get(values, "index")).alias(
                "metric_values"
            ),
        )
    )


def build_labelled_kpis(ticker_book: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per company and sector KPI, with the display label defaulting to the KPI name."""
    kpis = ticker_book.select(
        "ticker", F.posexplode("sector_kpis").alias("position", "entry"), "sector"
    ).select("ticker", "position", "sector", "entry.kpi", "entry.value")
    return (
        kpis.filter(F.isnotnull("kpi"))
        .join(labels(lookups, "kpi", "kpi", "label"), "kpi", "left")
        .withColumn("label", F.coalesce("label", "kpi"))
        .select("ticker", "position", "sector", "kpi", "label", "value")
    )


def _with_earnings(financials: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Add `earnings`: EBITDA, falling back to operating profit for non-banks."""
    banks = ticker_book.filter("is_bank").select("ticker", "is_bank")
    ebitda_fallback = F.when(F.isnull("is_bank"), F.col("operating_profit_bn"))
    with_bank_flag = financials.join(banks, "ticker", "left")
    return with_bank_flag.withColumn(
        "earnings", F.coalesce("ebitda_bn", ebitda_fallback)
    )
