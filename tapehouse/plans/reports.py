"""Report jobs: create the report tables, index new reports and load their extracted data.

With `dry_run`, a job returns the rows it would store and writes nothing to the lakehouse.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import catalog, extraction, flow_audit
from tapehouse.operators.extraction import EXTRACTION_KEY
from tapehouse.operators.flows import DIAGRAM_KEY
from tapehouse.parallel import run_in_parallel
from tapehouse.plans.outcome import JobResult, finish_job, log
from tapehouse.sources.files import checkpoint_to_storage
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import Metrics, materialized

REPORT_TABLES = ("fin_reports", "fin_statements", "fin_flows")


def load_reports(
    lake: Lakehouse,
    inputs: Inputs,
    payloads: DataFrame,
    ticker: str | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Index new reports, load their extracted data and backfill missing EBITDA in one run.

    Each step depends on the previous step's writes, so a dry run uses a temporary copy of the
    tables. The result's rows summarize every report in the final catalog.
    """
    if dry_run:
        source_lake = lake
        lake = Lakehouse.temporary(lake.spark)
        for name in REPORT_TABLES:
            if getattr(source_lake, name).exists():
                getattr(lake, name).replace(getattr(source_lake, name).read())
    filing_reports = catalog.reports_in_filings(payloads, inputs["lookups"])
    issuer_reports = catalog.reports_on_issuer_pages(payloads, inputs["lookups"])
    metrics = {
        **create_tables(lake, inputs).metrics,
        "filings": index_reports(lake, filing_reports, ticker).metrics,
        "issuer_pages": index_reports(lake, issuer_reports, ticker).metrics,
        **extract_reports(lake, payloads, ticker).metrics,
        "ebitda": backfill_ebitda(lake, payloads, ticker).metrics,
    }
    reports = catalog.flag_new_reports(lake.fin_reports.read(), inputs["fin_reports"])
    overview = catalog.build_report_overview(
        reports, lake.fin_statements.read(), lake.fin_flows.read()
    )
    return JobResult(metrics, overview)


def create_tables(
    lake: Lakehouse, inputs: Inputs, names: Sequence[str] = REPORT_TABLES
) -> JobResult:
    """Create each missing report table from the input of the same name. Skip existing tables."""

    def create_table(name: str) -> int:
        return getattr(lake, name).replace(inputs[name])["rows"]

    missing = [name for name in names if not getattr(lake, name).exists()]
    return finish_job(
        "report tables", {"created": run_in_parallel(lake.spark, missing, create_table)}
    )


def index_reports(
    lake: Lakehouse, found: DataFrame, ticker: str | None = None, dry_run: bool = False
) -> JobResult:
    """Insert the reports in `found` that are missing from the catalog, as pending extraction."""
    if ticker is not None:
        found = found.filter(F.col("ticker") == ticker)

    def append_new_reports(table: KeyedTable) -> JobResult:
        flagged = checkpoint_to_storage(catalog.flag_new_reports(found, table.read()))
        new_rows = catalog.to_catalog_rows(
            flagged.filter("inserted"), indexed_at=datetime.now(UTC)
        )
        return finish_job(
            "fin_reports",
            {"rows": _append_unless_dry_run(table, new_rows, dry_run)},
            flagged,
        )

    return lake.fin_reports.transact(append_new_reports)


def extract_reports(
    lake: Lakehouse,
    payloads: DataFrame,
    ticker: str | None = None,
    year: int | None = None,
    limit: int | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Load the statements and flows of pending reports, then mark those reports as extracted.

    The catalog is updated last, so unfinished reports stay pending if the run is interrupted.
    """
    statements = load_statements(lake, payloads, ticker, year, limit, dry_run)
    flows = load_flows(lake, payloads, statements.rows, dry_run)
    marked_count = (
        0 if dry_run else mark_extracted(lake, statements.rows).metrics["marked"]
    )
    metrics = {
        "statements": statements.metrics,
        "flows": flows.metrics,
        "marked": marked_count,
    }
    return JobResult(metrics, statements.rows)


def load_statements(
    lake: Lakehouse,
    payloads: DataFrame,
    ticker: str | None = None,
    year: int | None = None,
    limit: int | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Append a statement for each pending report that has a valid model reply."""
    pending = catalog.get_pending_reports(lake.fin_reports.read(), ticker, year, limit)
    statements = checkpoint_to_storage(
        extraction.parse_statement_replies(pending, payloads)
    )

    def append_new_statements(table: KeyedTable) -> int:
        new_rows = statements.join(table.find(statements), EXTRACTION_KEY, "left_anti")
        return _append_unless_dry_run(
            table, new_rows.withColumn("model", F.lit(None)), dry_run
        )

    unbalanced = extraction.find_balance_mismatches(statements)
    invalid_replies = extraction.unusable_replies(pending, payloads)
    metrics = {
        "rows": lake.fin_statements.transact(append_new_statements),
        "unbalanced": _log_problem_rows(
            unbalanced, "Statements whose assets are not equity plus liabilities"
        ),
        "unusable_replies": _log_problem_rows(
            invalid_replies, "Replies without usable JSON"
        ),
    }
    return finish_job("fin_statements", metrics, statements)


def load_flows(
    lake: Lakehouse, payloads: DataFrame, reports: DataFrame, dry_run: bool = False
) -> JobResult:
    """Append the income-statement links of the given reports, skipping stored extractions.

    If a stored extraction contains only a subset of the parsed links, it is treated as a partial
    write and the missing links are appended.
    """
    links = checkpoint_to_storage(extraction.parse_flow_replies(reports, payloads))

    def append_new_links(table: KeyedTable) -> int:
        existing = table.find(links.select(EXTRACTION_KEY).distinct())
        # Links can repeat, so use a multiset difference to exclude those an interrupted run wrote.
        incoming, existing = (df.select(table.schema.names) for df in (links, existing))
        new_rows = incoming.exceptAll(existing).join(
            existing.exceptAll(incoming), EXTRACTION_KEY, "left_anti"
        )
        return _append_unless_dry_run(table, new_rows, dry_run)

    return finish_job(
        "fin_flows", {"rows": lake.fin_flows.transact(append_new_links)}, links
    )


def mark_extracted(lake: Lakehouse, loaded_reports: DataFrame) -> JobResult:
    """Mark the loaded reports as extracted in the catalog, writing only their entries.

    The result's rows are the updated catalog.
    """

    def update_catalog(table: KeyedTable) -> tuple[DataFrame, Metrics]:
        entries = checkpoint_to_storage(
            catalog.as_extracted(table.find(loaded_reports), loaded_reports)
        )
        return entries, {"marked": table.revise(entries)["rows"]}

    updates, metrics = lake.fin_reports.transact(update_catalog)
    return finish_job(
        "fin_reports", metrics, catalog.flag_updated(lake.fin_reports.read(), updates)
    )


def backfill_ebitda(
    lake: Lakehouse,
    payloads: DataFrame,
    ticker: str | None = None,
    limit: int | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Backfill missing EBITDA from a second extraction pass, writing only the updated statements.

    The result's rows are the backfill candidates.
    """
    statements = lake.fin_statements.read()
    candidates = extraction.select_ebitda_candidates(
        statements, lake.fin_reports.read(), ticker, limit
    )
    parsed_ebitda = checkpoint_to_storage(
        extraction.parse_ebitda_replies(candidates, payloads)
    )
    counts = parsed_ebitda.agg(
        F.count("ebitda").alias("filled"), F.count("*").alias("candidates")
    )
    metrics = counts.first().asDict()
    if metrics["filled"] and not dry_run:
        lake.fin_statements.transact(partial(_backfill_ebitda, parsed_ebitda))
    return finish_job("ebitda", metrics, parsed_ebitda)


def audit_flows(stored_flows: DataFrame, readings: DataFrame) -> JobResult:
    """Log warnings for flow diagrams with possible extraction errors. No table is modified.

    The result's rows contain the audit results for every diagram, including those that pass.
    """
    failure_conditions = flow_audit.get_audit_failure_conditions()
    counts = {
        name: F.count_if(condition) for name, condition in failure_conditions.items()
    }
    audited, metrics = materialized(
        flow_audit.audit_flow_diagrams(stored_flows, readings), **counts
    )
    for name, condition in failure_conditions.items():
        if metrics[name]:
            example = (
                audited.filter(condition).agg(F.min(F.struct(*DIAGRAM_KEY))).first()[0]
            )
            log.warning(
                "Diagrams with %s: %d, for instance %s %s",
                name,
                metrics[name],
                *example,
            )
    return finish_job("flow audit", metrics, audited)


def _backfill_ebitda(found: DataFrame, statements: KeyedTable) -> None:
    statements.revise(
        checkpoint_to_storage(extraction.fill_ebitda(statements.find(found), found))
    )


def _append_unless_dry_run(table: KeyedTable, rows: DataFrame, dry_run: bool) -> int:
    return 0 if dry_run else table.append(rows)["rows"]


def _log_problem_rows(rows: DataFrame, message: str) -> int:
    """Return the row count and, if it is nonzero, log a warning with an example report ID."""
    count, example = rows.agg(F.count("*"), F.min("report_id")).first()
    if count:
        log.warning("%s: %d, for instance of report %s", message, count, example)
    return count
