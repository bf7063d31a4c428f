"""Parse LLM extractions from reports into typed statements, flows and EBITDA figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.numbers import null_if_zero, percent
from tapehouse.functions.units import convert_units
from tapehouse.operators.joins import spread_join
from tapehouse.operators.replies import get_latest_reply_per_report, parse_replies
from tapehouse.sources.schemas import STATEMENT_METRICS

# Identifies one extraction of one report. Statement rows that share this key are duplicates.
EXTRACTION_KEY = ["report_id", "extracted_at"]
BALANCE_TOLERANCE_PCT = 1.0


def parse_statement_replies(reports: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one statement per report with a usable reply. Metrics must be JSON numbers."""
    return reports.join(
        get_latest_reply_per_report(payloads, "statement_reply"), "report_id"
    ).select(
        "report_id",
        "ticker",
        "fiscal_year",
        "quarter",
        *_currency_and_units_columns(),
        *[
            variants.number("doc", f"$.{metric}").alias(metric)
            for metric in STATEMENT_METRICS
        ],
        F.col("fetched_at").alias("extracted_at"),
    )


def unusable_replies(reports: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the statement replies for the given reports that contain no usable JSON."""
    invalid_replies = parse_replies(payloads, "statement_reply").filter(
        ~F.col("is_usable")
    )
    with_report_id = invalid_replies.select(
        "payload_id", F.col("subject").alias("report_id"), "fetched_at"
    )
    return with_report_id.join(reports, "report_id", "left_semi")


def parse_flow_replies(reports: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the complete links in each report's latest flow reply, with absolute amounts."""
    return (
        reports.select("report_id", "ticker", "fiscal_year")
        .join(get_latest_reply_per_report(payloads, "flows_reply"), "report_id")
        .select("*", *_currency_and_units_columns())
        .select(
            "*",
            F.posexplode(variants.items("doc", "$.flows")).alias("position", "link"),
        )
        .select(
            "report_id",
            "position",
            "ticker",
            "fiscal_year",
            variants.string("link", "$.source").alias("source_label"),
            variants.string("link", "$.target").alias("target_label"),
            F.abs(variants.number("link", "$.value")).alias("value"),
            "currency",
            "units",
            F.col("fetched_at").alias("extracted_at"),
        )
        .filter(
            (F.col("source_label") != "")
            & (F.col("target_label") != "")
            & F.isnotnull("value")
        )
    )


def find_balance_mismatches(statements: DataFrame) -> DataFrame:
    """The readings whose assets differ from equity plus liabilities by more than the tolerance."""
    implied_assets = null_if_zero(F.col("total_equity")) + null_if_zero(
        F.col("total_liabilities")
    )
    gap_pct = percent(F.abs(F.col("total_assets") - implied_assets), "total_assets")
    return (
        statements.filter(gap_pct > BALANCE_TOLERANCE_PCT)
        .select(
            *EXTRACTION_KEY,
            "ticker",
            "fiscal_year",
            "total_assets",
            implied_assets.alias("implied_assets"),
            gap_pct.alias("gap_pct"),
        )
        .distinct()
    )


def select_ebitda_candidates(
    statements: DataFrame,
    catalog: DataFrame,
    ticker: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return extractions that lack EBITDA but have an operating profit and a stored report."""
    missing_ebitda = statements.filter(
        F.isnull("ebitda") & F.isnotnull("operating_profit")
    )
    if ticker is not None:
        missing_ebitda = missing_ebitda.filter(F.col("ticker") == ticker)
    candidates = (
        missing_ebitda.select(
            *EXTRACTION_KEY, "ticker", "fiscal_year", "units", "operating_profit"
        )
        .distinct()
        .join(catalog.filter(F.col("stored_path") != ""), "report_id", "left_semi")
    )
    if limit is None:
        return candidates
    return candidates.orderBy("ticker", "fiscal_year", *EXTRACTION_KEY).limit(limit)


def parse_ebitda_replies(candidates: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each candidate's EBITDA in its own units, with the `method` used to obtain it.

    The method is 'direct' if the follow-up reply states EBITDA, 'derived' if it gives depreciation
    and amortization to add to the operating profit, and 'skipped' otherwise.
    """
    replies = get_latest_reply_per_report(payloads, "ebitda_reply").select(
        "report_id",
        variants.text("doc", "$.units").alias("reply_units"),
        variants.number("doc", "$.ebitda").alias("stated"),
        variants.number("doc", "$.depreciation_amortization").alias("written_off"),
    )
    direct_ebitda = convert_units(F.col("stated"), "reply_units", "units")
    depreciation_amortization = convert_units(
        F.col("written_off"), "reply_units", "units"
    )
    derived_ebitda = F.col("operating_profit") + depreciation_amortization
    method = F.when(direct_ebitda.isNotNull(), "direct").when(
        derived_ebitda.isNotNull(), "derived"
    )
    return spread_join(candidates, replies, ["report_id"], "left").select(
        *EXTRACTION_KEY,
        "ticker",
        "fiscal_year",
        "units",
        F.coalesce(direct_ebitda, derived_ebitda).alias("ebitda"),
        method.otherwise("skipped").alias("method"),
    )


def fill_ebitda(statements: DataFrame, ebitda_results: DataFrame) -> DataFrame:
    """Backfill null EBITDA, returning only the extractions with a value in `ebitda_results`."""
    fill_values = ebitda_results.groupBy(EXTRACTION_KEY).agg(
        F.max("ebitda").alias("found")
    )
    matched = statements.join(fill_values.filter(F.isnotnull("found")), EXTRACTION_KEY)
    return matched.withColumn("ebitda", F.coalesce("ebitda", "found")).select(
        statements.columns
    )


def _currency_and_units_columns() -> list[Column]:
    return [
        variants.text("doc", f"$.{name}").alias(name) for name in ("currency", "units")
    ]
