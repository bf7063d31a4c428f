"""Reference end-to-end pipelines that run each step in order on a copy of the input tables."""

import tempfile
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tapehouse.queries.plain_sql import load_sql
from tapehouse.sources.inputs import INPUT_SCHEMAS
from tests.brute_force import landing, reports
from tests.brute_force.common import select_fields
from tests.support import make_arrow_table, read_input, run_sql, write_inputs

_FEEDS = {
    "prices": {
        "global": landing.land_global_prices,
        "local": landing.land_local_prices,
    },
    "macro": {
        "indicators": landing.land_macro_pages,
        "rates": landing.land_policy_rates,
    },
    "news": {
        "rss": landing.land_rss_news,
        "cards": landing.land_card_news,
        "sections": landing.land_section_news,
        "exchange": landing.land_exchange_news,
        "legal": landing.land_legal_acts,
        "channels": landing.land_channel_messages,
    },
}
_LAYERS = {
    "prices": ("silver_prices_daily", "gold_fact_prices", "close"),
    "macro": ("silver_macro_daily", "gold_fact_macro", "value"),
    "news": ("silver_news_backfill", "gold_news", "weight"),
}


def run_payloads_to_gold(folder):
    fetched_at = {
        row["payload_id"]: row["fetched_at"]
        for row in read_input(folder, "raw_payloads")
    }

    def fetch_order_key(row):
        return (
            fetched_at.get(row.get("payload_id")),
            row.get("payload_id"),
            row.get("position"),
        )

    bronze = {
        dataset: [
            {**row, "feed": feed, "is_backfill": False, "date": str(row.get("date"))}
            for feed, parse in feeds.items()
            for row in sorted(parse(folder), key=fetch_order_key)
        ]
        for dataset, feeds in _FEEDS.items()
    }
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_inputs(
            Path(tmp_dir),
            bronze_prices=bronze["prices"],
            bronze_macro=[
                row for row in bronze["macro"] if row["indicator_name"] is not None
            ],
            bronze_news=bronze["news"],
            **{name: read_input(folder, name) for name in ("ticker_book", "lookups")},
        )
        for dataset, (*tables, measure) in _LAYERS.items():
            silver, gold = (
                _group_by(run_sql(tmp_dir, load_sql(t)).to_pylist(), "run_date")
                for t in tables
            )
            for run_date, bronze_rows in _group_by(bronze[dataset], "run_date").items():
                yield {
                    "dataset": dataset,
                    "run_date": run_date,
                    "bronze_rows": len(bronze_rows),
                    "silver_rows": len(silver[run_date]),
                    "gold_rows": len(gold[run_date]),
                    "gold_total": float(
                        sum(abs(row[measure]) for row in gold[run_date])
                    ),
                }


def run_report_load(folder):
    tables = {
        name: read_input(folder, name) for name in INPUT_SCHEMAS if "bronze" not in name
    }
    catalog = tables["fin_reports"]
    statements = tables["fin_statements"]
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_inputs(Path(tmp_dir), **tables)

        def append_and_write(table, rows):
            tables[table] += rows
            pq.write_table(
                make_arrow_table(table, tables[table]), f"{tmp_dir}/{table}.parquet"
            )

        for index in (reports.index_reports, reports.index_issuer_reports):
            defaults = {"doc_type": "annual_ifrs", "extracted": False}
            append_and_write(
                "fin_reports",
                [row | defaults for row in index(tmp_dir) if row["inserted"]],
            )
        for table, extract in [
            ("fin_statements", reports.extract_statements),
            ("fin_flows", reports.extract_flows),
        ]:
            existing_keys = set(map(_extraction_key, tables[table]))
            append_and_write(
                table,
                [
                    row
                    for row in extract(tmp_dir)
                    if _extraction_key(row) not in existing_keys
                ],
            )
        status_updates = {
            row["report_id"]: row for row in reports.mark_reports_extracted(tmp_dir)
        }
        for report in catalog:
            report |= status_updates[report["report_id"]]
        append_and_write("fin_reports", [])
        backfilled_ebitda = {
            _extraction_key(row): row["ebitda"]
            for row in reports.backfill_ebitda(tmp_dir)
        }

    extractions = _group_by(statements, "report_id")
    flows = _group_by(tables["fin_flows"], "report_id")
    for report in catalog:
        report_extractions = extractions[report["report_id"]]
        latest = max(
            report_extractions, key=_extraction_key, default=defaultdict(lambda: None)
        )
        yield {
            **select_fields(report, "report_id", "ticker", "fiscal_year", "source_url"),
            **select_fields(report, "extracted", "stored_path"),
            "inserted": report.get("inserted", False),
            "readings": len(set(map(_extraction_key, report_extractions))),
            "flow_rows": len(flows[report["report_id"]]),
            **select_fields(latest, "units", "revenue"),
            "ebitda": backfilled_ebitda.get(_extraction_key(latest), latest["ebitda"]),
        }


def _extraction_key(row):
    return row["report_id"], row["extracted_at"]


def _group_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups
