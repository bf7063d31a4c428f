"""Queries for the financial report catalog and extracted figures, as written by the report jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators import catalog, extraction
from tapehouse.plans import reports
from tapehouse.queries.views import Views
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse


def run_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run indexing, extraction and the EBITDA backfill, then return all reports."""
    inputs = Inputs(spark, data_dir)
    return reports.load_reports(
        Lakehouse.temporary(spark), inputs, inputs["raw_payloads"]
    ).rows


def setup_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three report tables and count their rows, reports and tickers per fiscal year."""
    _, lake = _setup_lakehouse(spark, data_dir, *reports.REPORT_TABLES)
    keys = ("fiscal_year", "report_id", "ticker")
    table_dfs = (
        getattr(lake, name).read().select(F.lit(name).alias("table_name"), *keys)
        for name in reports.REPORT_TABLES
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "fiscal_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("report_id").alias("reports"),
            F.count_distinct("ticker").alias("tickers"),
        )
    )


def index_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the annual reports in the exchange's filing lists, flagging those new to the catalog."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_reports")
    discovered_reports = catalog.reports_in_filings(
        inputs["raw_payloads"], inputs["lookups"]
    )
    return reports.index_reports(lake, discovered_reports).rows


def index_issuer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the annual reports on issuer web pages, flagging those new to the catalog."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_reports")
    discovered_reports = catalog.reports_on_issuer_pages(
        inputs["raw_payloads"], inputs["lookups"]
    )
    return reports.index_reports(lake, discovered_reports).rows.drop("filing_date")


def extract_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load financial statements from the extraction responses for pending reports."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_reports", "fin_statements")
    return reports.load_statements(lake, inputs["raw_payloads"]).rows


def extract_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load income statement flows from the extraction responses for pending reports."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_flows")
    return reports.load_flows(
        lake, inputs["raw_payloads"], _extract_pending_statements(inputs)
    ).rows


def mark_reports_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after an extraction run, with each pending report's queue position."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_reports")
    updated_catalog = reports.mark_extracted(
        lake, _extract_pending_statements(inputs)
    ).rows
    queue = catalog.build_extraction_queue(lake.fin_reports.read()).select(
        "report_id", "queue_position"
    )
    output_columns = [
        "report_id",
        "ticker",
        "fiscal_year",
        "extracted",
        "stored_path",
        "updated",
    ]
    return updated_catalog.select(output_columns).join(queue, "report_id", "left")


def backfill_ebitda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing EBITDA and return the affected statements with the method used."""
    inputs, lake = _setup_lakehouse(spark, data_dir, "fin_reports", "fin_statements")
    return reports.backfill_ebitda(lake, inputs["raw_payloads"]).rows


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statement extractions whose balance sheet does not reconcile."""
    return extraction.find_balance_mismatches(Views(spark, data_dir).readings())


def _setup_lakehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[Inputs, Lakehouse]:
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    reports.create_tables(lake, inputs, names)
    return inputs, lake


def _extract_pending_statements(inputs: Inputs) -> DataFrame:
    pending_reports = catalog.get_pending_reports(inputs["fin_reports"])
    return extraction.parse_statement_replies(pending_reports, inputs["raw_payloads"])
