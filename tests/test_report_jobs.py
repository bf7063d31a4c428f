"""Tests for the report jobs: stored output, dry runs, idempotency and crash recovery."""

import json

import pytest

from tapehouse.operators import briefing, catalog
from tapehouse.plans import model_calls, reports
from tapehouse.queries.views import Views
from tests.odd_tables import FLOWS, STATEMENTS
from tests.support import SimulatedCrash, inject_crash, collect_sorted_tuples


@pytest.fixture
def odd(spark, odd_dir, lake):
    views = Views(spark, odd_dir)
    reports.create_tables(lake, views)
    return views


def read_report_tables(lake):
    return [
        collect_sorted_tuples(getattr(lake, name).read())
        for name in reports.REPORT_TABLES
    ]


def test_create_tables_loads_inputs_and_skips_existing_tables(
    spark, sample_dir, odd, lake
):
    assert reports.create_tables(lake, Views(spark, sample_dir)).metrics == {
        "created": {}
    }
    assert read_report_tables(lake) == [
        collect_sorted_tuples(odd[name]) for name in reports.REPORT_TABLES
    ]


def test_indexing_inserts_each_new_report_once_as_pending(odd, lake):
    discovered_df = catalog.reports_in_filings(odd["raw_payloads"], odd["lookups"])
    before = set(collect_sorted_tuples(lake.fin_reports.read()))
    run_options = ({"dry_run": True}, {"ticker": "ABC"}, {"ticker": "AB"}, {})
    inserted_counts = [
        reports.index_reports(lake, discovered_df, **options).metrics["rows"]
        for options in run_options
    ]
    assert inserted_counts == [0, 0, 2, 0]
    assert before < set(collect_sorted_tuples(lake.fin_reports.read()))
    assert catalog.get_pending_reports(lake.fin_reports.read(), "AB", 2023).count() == 1


def test_dry_runs_write_nothing(odd, lake):
    before = read_report_tables(lake)
    result = reports.extract_reports(lake, odd["raw_payloads"], limit=2, dry_run=True)
    reports.backfill_ebitda(lake, odd["raw_payloads"], dry_run=True)
    assert collect_sorted_tuples(result.rows, "report_id") == [("r1",)]
    assert read_report_tables(lake) == before


def test_interrupted_extraction_resumes_without_duplicates(odd, lake, caplog):
    with inject_crash(reports, "mark_extracted"), pytest.raises(SimulatedCrash):
        reports.extract_reports(lake, odd["raw_payloads"])
    assert "assets are not equity plus liabilities" in caplog.text

    assert reports.extract_reports(lake, odd["raw_payloads"]).metrics == {
        "statements": {"rows": 0, "unbalanced": 1, "unusable_replies": 2},
        "flows": {"rows": 0},
        "marked": 2,
    }
    assert lake.fin_statements.read().count() == len(STATEMENTS) + 2
    assert lake.fin_flows.read().count() == len(FLOWS) + 3
    assert collect_sorted_tuples(
        catalog.get_pending_reports(lake.fin_reports.read()), "report_id"
    ) == [("r3",), ("r5",)]


def test_partially_loaded_report_inserts_only_missing_flows(odd, lake):
    pending_df = catalog.get_pending_reports(odd["fin_reports"], "AB", 2024)
    flows_df = reports.load_flows(
        lake, odd["raw_payloads"], pending_df, dry_run=True
    ).rows
    lake.fin_flows.append(flows_df.filter("position = 1"))
    assert reports.load_flows(lake, odd["raw_payloads"], pending_df).metrics == {
        "rows": 2
    }


def test_ebitda_backfill_is_idempotent_and_preserves_other_columns(odd, lake):
    def backfill(**options):
        return reports.backfill_ebitda(lake, odd["raw_payloads"], **options).metrics

    assert backfill(ticker="AB", limit=2) == {"filled": 1, "candidates": 2}
    assert backfill() == {"filled": 2, "candidates": 3}
    assert backfill() == {"filled": 0, "candidates": 1}
    stored_df = lake.fin_statements.read()
    assert collect_sorted_tuples(stored_df.drop("ebitda")) == collect_sorted_tuples(
        odd["fin_statements"].drop("ebitda")
    )
    assert collect_sorted_tuples(stored_df.filter("report_id = 'r2'"), "ebitda") == [
        (3005.0,)
    ]


def test_downloaded_reports_are_sent_to_model_and_extracted(odd, lake):
    # Stub the downloader and the model with synthetic responses.
    def fake_download(url):
        return {"r1.pdf": b"%PDF 41", "r3.pdf": b"<html>Not found"}.get(
            url.rpartition("/")[2]
        )

    def fake_model(prompt, pdf):
        return None if '"flows"' in prompt else json.dumps({"revenue": int(pdf[5:])})

    pending_df = catalog.get_pending_reports(lake.fin_reports.read())
    download_metrics = [
        model_calls.download_reports(lake, pending_df, fake_download).metrics
        for _ in range(2)
    ]
    extraction_metrics = [
        model_calls.extract_reports(lake, pending_df, fake_model).metrics
        for _ in range(2)
    ]
    assert download_metrics == [{"rows": 1}, {"rows": 0}]
    assert [list(counts.values()) for counts in extraction_metrics] == [[1, 0], [0, 0]]
    loaded_df = reports.extract_reports(lake, lake.model_replies.read()).rows
    assert collect_sorted_tuples(loaded_df, "report_id", "revenue") == [("r1", 41.0)]


def test_generated_briefings_cite_same_day_articles(odd, lake):
    # Stub the model with a synthetic response.
    def fake_model(prompt, _pdf):
        return json.dumps(
            {"headline": "Calm", "kz_bullets": [{"text": "Top story", "ref": 0}]}
        )

    candidates_df = briefing.select_candidate_articles(
        odd.articles(), odd["bronze_news"]
    )
    top_articles = collect_sorted_tuples(
        candidates_df.filter("ref = 0"), "briefing_date", "source"
    )
    contexts_df = briefing.build_prompt_contexts(candidates_df)
    written_counts = [
        model_calls.generate_briefings(lake, contexts_df, fake_model).metrics["rows"]
        for _ in range(2)
    ]
    assert written_counts == [2 * len(top_articles), 0]
    bullets_df = briefing.parse_bullets_with_citations(
        lake.model_replies.read(), candidates_df
    )
    assert (
        collect_sorted_tuples(
            bullets_df.filter("language = 'ru'"), "briefing_date", "source"
        )
        == top_articles
    )
