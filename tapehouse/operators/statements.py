"""Company financial statements and annual figures normalized to a common unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.units import units_per_billion
from tapehouse.operators.ranking import keep_first, add_row_number_per_key
from tapehouse.sources.schemas import STATEMENT_METRICS

# Maps statement metrics to their field names in the ticker book, where it has them.
TICKER_BOOK_FIELDS = {
    "revenue": "revenue_bn",
    "ebitda": "ebitda_bn",
    "net_income": "net_income_bn",
    "eps": "eps",
    "total_assets": "total_assets_bn",
    "total_equity": "total_equity_bn",
    "total_debt": "total_debt_bn",
    "cash_and_equivalents": "cash_bn",
    "capex": "capex_bn",
}
# Summary table columns that follow top-line revenue.
SUMMARY_METRICS = (
    "net_income",
    "ebitda",
    "total_assets",
    "total_liabilities",
    "total_equity",
    "total_debt",
    "capex",
    "operating_cash_flow",
)

_METADATA_COLUMNS = [
    "source",
    "report_id",
    "fiscal_year",
    "quarter",
    "currency",
    "units",
]


def get_latest_extractions(extractions: DataFrame) -> DataFrame:
    """Return the latest extraction of each report."""
    return keep_first(extractions, ["report_id"], [F.desc("extracted_at")])


def get_current_statements(extractions: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Return each report's latest extraction, or ticker book data for tickers that have none."""
    latest_extractions = get_latest_extractions(extractions)
    unmatched_tickers = ticker_book.join(
        extractions.select("ticker").distinct(), "ticker", "left_anti"
    )
    static_statements = unmatched_tickers.select(
        "ticker", F.inline(ticker_book_annual_entries())
    ).select(
        "ticker",
        F.lit("static").alias("source"),
        F.col("year").alias("fiscal_year"),
        F.lit("KZT").alias("currency"),
        F.lit("billions").alias("units"),
        *[F.col(field).alias(metric) for metric, field in TICKER_BOOK_FIELDS.items()],
    )
    return (
        latest_extractions.withColumn("source", F.lit("extracted"))
        .unionByName(static_statements, allowMissingColumns=True)
        .select("ticker", *_METADATA_COLUMNS, *STATEMENT_METRICS)
    )


def ticker_book_annual_entries() -> Column:
    """Return a ticker book row's annual entries, dropping null years and keeping the first per year."""
    return F.filter(
        "annual",
        lambda entry, index: F.array_position("annual.year", entry["year"])
        == index + 1,
    )


def build_statement_histories(statements: DataFrame) -> DataFrame:
    """Number each ticker's statements newest first, with annual after quarterly within a year."""
    order = [F.desc("fiscal_year"), F.desc_nulls_last("quarter"), "report_id"]
    return add_row_number_per_key(statements, ["ticker"], order, "position").select(
        "ticker", "position", *_METADATA_COLUMNS, *STATEMENT_METRICS
    )


def build_summary_table(statements: DataFrame) -> DataFrame:
    """Select the nine headline metrics of each statement, in their reported units."""
    return statements.select(
        "ticker",
        *_METADATA_COLUMNS,
        top_line_revenue().alias("revenue"),
        *SUMMARY_METRICS,
    )


def annual_statements(statements: DataFrame) -> DataFrame:
    """Return one full-year statement per ticker and fiscal year."""
    full_year_statements = statements.filter(F.isnull("quarter"))
    return keep_first(full_year_statements, ["ticker", "fiscal_year"], ["report_id"])


def top_line_revenue() -> Column:
    """Return net interest income where reported (banks), otherwise revenue."""
    return F.coalesce("net_interest_income", "revenue")


def convert_to_billions(annual: DataFrame) -> DataFrame:
    """Convert annual amounts to billions so they are comparable across years and companies."""
    amounts = {
        "revenue_bn": top_line_revenue(),
        "operating_profit_bn": F.col("operating_profit"),
        "ebitda_bn": F.col("ebitda"),
        "net_income_bn": F.col("net_income"),
        "total_assets_bn": F.col("total_assets"),
        "total_liabilities_bn": F.col("total_liabilities"),
        "total_equity_bn": F.col("total_equity"),
        "total_debt_bn": F.col("total_debt"),
        "cash_bn": F.col("cash_and_equivalents"),
        "capex_bn": F.col("capex"),
        "operating_cash_flow_bn": F.col("operating_cash_flow"),
        # Capital expenditure is reported as a negative amount.
        "free_cash_flow_bn": F.coalesce(
            "free_cash_flow", F.col("operating_cash_flow") + F.col("capex")
        ),
    }
    latest_year = F.max("fiscal_year").over(Window.partitionBy("ticker"))
    return annual.withColumn("divisor", units_per_billion("units")).select(
        "ticker",
        "fiscal_year",
        "source",
        "currency",
        *[(amount / F.col("divisor")).alias(name) for name, amount in amounts.items()],
        "eps",
        (F.col("fiscal_year") == latest_year).alias("is_latest"),
    )


def compute_extraction_coverage(
    extractions: DataFrame, flows: DataFrame, ticker_book: DataFrame
) -> DataFrame:
    """Return each ticker's extracted report count, years with flows and ticker picker availability.

    The picker offers tickers with extracted reports, or local tickers if there are no extractions.
    """
    report_counts = extractions.groupBy("ticker").agg(
        F.count_distinct("report_id").alias("reports")
    )
    flow_years = flows.groupBy("ticker").agg(
        F.sort_array(F.collect_set("fiscal_year"), asc=False).alias("flow_years")
    )
    local_tickers = ticker_book.filter(F.col("market") == "local").select(
        "ticker", "market"
    )
    is_offered = (
        F.isnotnull("market") if extractions.isEmpty() else F.isnotnull("reports")
    )
    return (
        report_counts.join(flow_years, "ticker", "full")
        .join(local_tickers, "ticker", "full")
        .select(
            "ticker",
            F.zeroifnull("reports").alias("reports"),
            F.coalesce("flow_years", F.array()).alias("flow_years"),
            is_offered.alias("offered"),
        )
    )
