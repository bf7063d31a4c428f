"""Reference implementations of report indexing and data extraction from LLM replies."""

import hashlib
import re

from tapehouse.queries.plain_sql import load_sql
from tapehouse.sources.schemas import STATEMENT_METRICS
from tests.brute_force.common import (
    get_path,
    parse_iso_date,
    labels,
    as_list,
    number,
    parse_json,
    payloads,
    select_fields,
    get_base_url,
)
from tests.support import read_input, run_sql


def index_reports(folder):
    include_terms = labels(folder, "audit_name")
    exclude_terms = labels(folder, "interim_name")
    candidates = []
    for payload_index, payload in enumerate(payloads(folder, "filings")):
        body = parse_json(payload["body"])
        filings = (
            as_list(body)
            or as_list(get_path(body, "results"))
            or as_list(get_path(body, "data"))
        )
        filings_by_link = {}
        for filing in filings:
            issuer = get_path(filing, "org_code")
            issuer_matches = issuer is not None and issuer == payload["subject"]
            is_pdf = (get_path(filing, "link") or "").lower().endswith(".pdf")
            if issuer_matches and is_pdf and filing.get("category_id") == 3:
                filings_by_link.setdefault(filing["link"], filing)
        for position, (link, filing) in enumerate(filings_by_link.items()):
            name = " ".join((filing.get("name") or "").lower().split())
            years = re.findall(r"\b20\d\d\b", name)
            if (
                years
                and _contains_any(name, include_terms)
                and not _contains_any(name, exclude_terms)
            ):
                filing_date = parse_iso_date(filing.get("date0"))
                year = int(years[0])
                year -= bool(
                    filing_date and filing_date.year == year and filing_date.month <= 6
                )
                language = "en" if _contains_any(name, ["english", " en "]) else "ru"
                rank = (
                    payload_index,
                    "консолидированной" not in link.lower(),
                    position,
                )
                candidates.append(
                    (
                        rank,
                        payload,
                        year,
                        link,
                        {"filing_date": filing_date, "language": language},
                    )
                )
    return _select_best_per_year(folder, candidates)


def index_issuer_reports(folder):
    include_terms = labels(folder, "annual_link")
    exclude_terms = labels(folder, "excluded_link")
    candidates = []
    for payload_index, payload in enumerate(payloads(folder, "issuer_page")):
        for position, link in enumerate(
            re.findall(r'(?i)href="([^"]*)"', payload["body"] or "")
        ):
            link_lower = link.lower()
            years = re.findall(r"20\d\d", link)
            is_annual = _contains_any(link_lower, include_terms) and not _contains_any(
                link_lower, exclude_terms
            )
            in_range = years and 2018 <= int(years[0]) <= 2025
            if (
                payload["subject"] is not None
                and link_lower.endswith(".pdf")
                and is_annual
                and in_range
            ):
                rank = (payload_index, "konsolidirovan" not in link_lower, position)
                candidates.append(
                    (rank, payload, int(years[0]), link, {"language": "en"})
                )
    return _select_best_per_year(folder, candidates)


def extract_statements(folder):
    replies = _get_latest_replies(folder, "statement_reply")
    for report in read_input(folder, "fin_reports"):
        if not report["extracted"] and report["report_id"] in replies:
            payload, reply = replies[report["report_id"]]
            yield {
                **select_fields(
                    report, "report_id", "ticker", "fiscal_year", "quarter"
                ),
                "currency": reply.get("currency"),
                "units": reply.get("units"),
                **{metric: number(reply.get(metric)) for metric in STATEMENT_METRICS},
                "extracted_at": payload["fetched_at"],
            }


def extract_flows(folder):
    replies = _get_latest_replies(folder, "flows_reply")
    for report in extract_statements(folder):
        payload, reply = replies.get(report["report_id"], (None, None))
        for position, flow in enumerate(as_list(get_path(reply, "flows"))):
            endpoints = get_path(flow, "source"), get_path(flow, "target")
            value = number(get_path(flow, "value"))
            if value is not None and all(
                isinstance(label, str) and label for label in endpoints
            ):
                yield {
                    "report_id": report["report_id"],
                    "position": position,
                    **select_fields(report, "ticker", "fiscal_year"),
                    "source_label": endpoints[0],
                    "target_label": endpoints[1],
                    "value": abs(value),
                    "currency": reply.get("currency"),
                    "units": reply.get("units"),
                    "extracted_at": payload["fetched_at"],
                }


def mark_reports_extracted(folder):
    extracted_ids = {row["report_id"] for row in extract_statements(folder)}
    reports = read_input(folder, "fin_reports")
    pending_count = 0
    for report in sorted(
        reports, key=lambda r: (r["ticker"], r["fiscal_year"], r["report_id"])
    ):
        updated = report["report_id"] in extracted_ids
        extracted = updated or report["extracted"]
        pending_count += not extracted
        path = "reports/{ticker}/{ticker}_{fiscal_year}_{doc_type}.pdf".format(**report)
        yield {
            **select_fields(report, "report_id", "ticker", "fiscal_year"),
            "extracted": extracted,
            "stored_path": path if updated else report["stored_path"],
            "updated": updated,
            "queue_position": None if extracted else pending_count,
        }


def backfill_ebitda(folder):
    def get_multiplier(units):
        return {"thousands": 1e3, "billions": 1e9}.get(
            get_path((units or "").lower().split(), 0), 1e6
        )

    replies = _get_latest_replies(folder, "ebitda_reply")
    stored_ids = {
        row["report_id"]
        for row in read_input(folder, "fin_reports")
        if row["stored_path"]
    }
    extractions = {
        (r["report_id"], r["extracted_at"]): r
        for r in read_input(folder, "fin_statements")
    }
    for row in extractions.values():
        needs_backfill = row["ebitda"] is None and row["operating_profit"] is not None
        if needs_backfill and row["report_id"] in stored_ids:
            _, reply = replies.get(row["report_id"], (None, {}))
            factor = get_multiplier(reply.get("units")) / get_multiplier(row["units"])
            ebitda, method = None, "skipped"
            if (reported_ebitda := number(reply.get("ebitda"))) is not None:
                ebitda = reported_ebitda * factor
                method = "direct"
            elif (
                depreciation_amortization := number(
                    reply.get("depreciation_amortization")
                )
            ) is not None:
                ebitda = row["operating_profit"] + depreciation_amortization * factor
                method = "derived"
            fields = select_fields(
                row, "report_id", "extracted_at", "ticker", "fiscal_year", "units"
            )
            yield {**fields, "ebitda": ebitda, "method": method}


def briefing_enrich(folder):
    candidates = run_sql(folder, load_sql("briefing_candidates")).to_pylist()
    candidates_by_ref = {(row["briefing_date"], row["ref"]): row for row in candidates}
    for payload, reply in _parse_valid_replies(folder, "briefing_reply"):
        for section in ("kz", "world"):
            for position, bullet in enumerate(as_list(reply.get(f"{section}_bullets"))):
                ref = get_path(bullet, "ref")
                cited_article = (
                    candidates_by_ref.get((payload["run_date"], ref))
                    if type(ref) is int
                    else None
                )
                yield {
                    "payload_id": payload["payload_id"],
                    "section": section,
                    "position": position,
                    "briefing_date": payload["run_date"],
                    "language": payload["subject"],
                    "headline": reply.get("headline") or "",
                    "text": get_path(bullet, "text") or "",
                    "url": cited_article["url"] if cited_article else "",
                    "source": cited_article["source"] if cited_article else "",
                }


def _contains_any(text, terms):
    return any(term in text for term in terms)


def _select_best_per_year(folder, candidates):
    existing_ids = {row["report_id"] for row in read_input(folder, "fin_reports")}
    best_by_id = {}
    for _, payload, year, link, details in sorted(
        candidates, key=lambda entry: entry[0], reverse=True
    ):
        natural_key = f"{payload['subject']}:{year}:annual_ifrs"
        report_id = hashlib.sha256(natural_key.encode()).hexdigest()[:16]
        best_by_id[report_id] = {
            "report_id": report_id,
            "ticker": payload["subject"],
            "fiscal_year": year,
            "source_url": (
                link if link.startswith("http") else get_base_url(payload["url"]) + link
            ),
            **details,
            "inserted": report_id not in existing_ids,
        }
    return best_by_id.values()


def _parse_valid_replies(folder, kind):
    for payload in payloads(folder, kind):
        text = (payload["body"] or "").strip()
        if text.startswith("```"):
            text = text[3:].partition("```")[0].removeprefix("json")
        reply = parse_json(text)
        if isinstance(reply, dict) and reply:
            yield payload, reply


def _get_latest_replies(folder, kind):
    return {
        payload["subject"]: (payload, reply)
        for payload, reply in _parse_valid_replies(folder, kind)
    }
