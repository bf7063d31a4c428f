"""Discover issuers' annual reports and track their extraction status in the catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.dates import parse_date_prefix
from tapehouse.functions.evaluation import let
from tapehouse.functions.text import (
    WORD_CHARACTER,
    resolve_non_http_link,
    normalize_whitespace,
    contains_any,
)
from tapehouse.operators.lookups import contains_term, terms
from tapehouse.operators.payloads import each, explode_json_records, filter_by_kind
from tapehouse.operators.ranking import keep_first, add_global_row_number

ANNUAL_DOC_TYPE = "annual_ifrs"
# The exchange's category id for financial statements.
STATEMENTS_CATEGORY = 3
# Substrings that identify a consolidated report in exchange links and issuer website links.
FILING_CONSOLIDATED_MARKER = "консолидированной"
ISSUER_LINK_CONSOLIDATED_MARKER = "konsolidirovan"
ISSUER_YEARS = (2018, 2025)

QUEUE_ORDER = ["ticker", "fiscal_year", "report_id"]


def reports_in_filings(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one audited annual report per issuer and fiscal year from the exchange's filing lists."""
    top_level, results, data = (
        variants.records("body", field) for field in (None, "results", "data")
    )
    filings = F.coalesce(
        top_level,
        let(results, lambda records: F.when(F.size(records) > 0, records)),
        data,
    )
    issuer_statements = (
        explode_json_records(payloads, "filings", filings, "filing")
        .withColumn("link", variants.text("filing", "$.link"))
        .filter(variants.text("filing", "$.org_code") == F.col("subject"))
        .filter(variants.number("filing", "$.category_id") == STATEMENTS_CATEGORY)
        .filter(F.lower("link").endswith(".pdf"))
    )
    filings = keep_first(
        issuer_statements, ["payload_id", "link"], ["position"]
    ).withColumns(
        {
            "name": F.lower(normalize_whitespace(variants.text("filing", "$.name"))),
            "filing_date": parse_date_prefix(variants.text("filing", "$.date0")),
            "audit_terms": terms(lookups, "audit_name"),
            "interim_terms": terms(lookups, "interim_name"),
        }
    )
    name = F.col("name")
    year_pattern = rf"(?<!{WORD_CHARACTER})20\d\d(?!{WORD_CHARACTER})"
    year_in_name = F.regexp_extract(name, year_pattern, 0).try_cast("int")
    # A report filed in the first half of the year it names cannot audit that year, so it covers the prior one.
    covers_prior_year = (F.year("filing_date") == year_in_name) & (
        F.month("filing_date") <= 6
    )
    annual_reports = filings.filter(
        contains_term(name, "audit_terms") & ~contains_term(name, "interim_terms")
    ).withColumns(
        {
            "fiscal_year": F.when(covers_prior_year, year_in_name - 1).otherwise(
                year_in_name
            ),
            "language": F.when(contains_any(name, ["english", " en "]), "en").otherwise(
                "ru"
            ),
        }
    )
    return _deduplicate_by_year(
        annual_reports.filter(F.isnotnull("fiscal_year")), FILING_CONSOLIDATED_MARKER
    )


def reports_on_issuer_pages(
    payloads: DataFrame, lookups: DataFrame, years: tuple[int, int] = ISSUER_YEARS
) -> DataFrame:
    """Return one annual report per issuer and fiscal year from the PDF links on its investor pages."""
    issuer_pages = filter_by_kind(payloads, "issuer_page").filter(
        F.isnotnull("subject")
    )
    pdf_links = F.regexp_extract_all("body", F.lit(r'(?i)href="([^"]+\.pdf)"'), 1)
    links = each(issuer_pages, pdf_links, "link").withColumns(
        {
            "fiscal_year": F.regexp_extract("link", r"20\d\d", 0).try_cast("int"),
            "filing_date": F.lit(None).cast("date"),
            "language": F.lit("en"),
            "annual_terms": terms(lookups, "annual_link"),
            "excluded_terms": terms(lookups, "excluded_link"),
        }
    )
    link = F.lower("link")
    annual_reports = links.filter(
        contains_term(link, "annual_terms")
        & ~contains_term(link, "excluded_terms")
        & F.col("fiscal_year").between(*years)
    )
    return _deduplicate_by_year(annual_reports, ISSUER_LINK_CONSOLIDATED_MARKER)


def flag_new_reports(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `inserted`, which is true for reports not yet in the catalog."""
    existing_reports = catalog.select("report_id", F.lit(False).alias("inserted"))
    return reports.join(existing_reports, "report_id", "left").fillna(
        {"inserted": True}
    )


def to_catalog_rows(reports: DataFrame, indexed_at: datetime) -> DataFrame:
    """Convert discovered reports to catalog entries pending extraction."""
    return reports.withColumns(
        {
            "doc_type": F.lit(ANNUAL_DOC_TYPE),
            "quarter": F.lit(None),
            "stored_path": F.lit(None),
            "extracted": F.lit(False),
            "indexed_at": F.lit(indexed_at),
        }
    )


def get_pending_reports(
    catalog: DataFrame,
    ticker: str | None = None,
    year: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return reports pending extraction, optionally filtered by ticker or year and capped at `limit`."""
    pending = catalog.filter(~F.col("extracted"))
    if ticker is not None:
        pending = pending.filter(F.col("ticker") == ticker)
    if year is not None:
        pending = pending.filter(F.col("fiscal_year") == year)
    return pending if limit is None else pending.orderBy(QUEUE_ORDER).limit(limit)


def build_report_overview(
    reports: DataFrame, statements: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return each flagged report with its extraction and flow row counts and latest extracted figures."""
    extraction_stats = statements.groupBy("report_id").agg(
        F.count_distinct("extracted_at").alias("readings"),
        F.max_by(F.struct("units", "revenue", "ebitda"), "extracted_at").alias(
            "latest"
        ),
    )
    flow_counts = flows.groupBy("report_id").agg(F.count("*").alias("flow_rows"))
    report_columns = [
        "ticker",
        "fiscal_year",
        "source_url",
        "extracted",
        "stored_path",
        "inserted",
    ]
    count_columns = [
        F.zeroifnull(name).alias(name) for name in ("readings", "flow_rows")
    ]
    joined = reports.join(extraction_stats, "report_id", "left").join(
        flow_counts, "report_id", "left"
    )
    return joined.select("report_id", *report_columns, *count_columns, "latest.*")


def as_extracted(catalog: DataFrame, loaded_reports: DataFrame) -> DataFrame:
    """Return the pending entries for the loaded reports, marked as extracted and with `stored_path` set."""
    path = F.format_string(
        "reports/%1$s/%1$s_%2$d_%3$s.pdf", "ticker", "fiscal_year", "doc_type"
    )
    entries = get_pending_reports(catalog).join(
        loaded_reports, "report_id", "left_semi"
    )
    return entries.withColumns({"extracted": F.lit(True), "stored_path": path})


def flag_updated(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Add `updated`, which is true for entries present in `updates`."""
    update_flags = updates.select("report_id", F.lit(True).alias("updated"))
    return catalog.join(update_flags, "report_id", "left").fillna({"updated": False})


def build_extraction_queue(catalog: DataFrame) -> DataFrame:
    """Return the pending reports with `queue_position`, the order in which they will be extracted."""
    return add_global_row_number(
        get_pending_reports(catalog), QUEUE_ORDER, "queue_position"
    )


def report_id(ticker: Column | str, fiscal_year: Column | str, doc_type: str) -> Column:
    """Return a deterministic report id that does not depend on the report's source."""
    return F.substring(
        F.sha2(F.concat_ws(":", ticker, fiscal_year, F.lit(doc_type)), 256), 1, 16
    )


def _deduplicate_by_year(links: DataFrame, consolidated_marker: str) -> DataFrame:
    """Keep one report per issuer and year, preferring the earliest payload, then consolidated reports."""
    is_consolidated = F.lower("link").contains(consolidated_marker)
    order_by = ["fetched_at", "payload_id", is_consolidated.desc(), "position"]
    return keep_first(links, ["subject", "fiscal_year"], order_by).select(
        report_id("subject", "fiscal_year", ANNUAL_DOC_TYPE).alias("report_id"),
        F.col("subject").alias("ticker"),
        "fiscal_year",
        resolve_non_http_link(F.col("link"), "url").alias("source_url"),
        "filing_date",
        "language",
    )
