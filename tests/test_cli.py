"""End-to-end CLI tests, from raw payloads to query results."""

import json

import pytest

from tapehouse import cli
from tapehouse.plans import silver
from tapehouse.sources.lakehouse import Lakehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import parse_date, inject_crash, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_edge_case_tables(tmp_path / "site")

    def run_command(command, status=0):
        assert cli.main(["--data", data_dir, *command.split()]) == status
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_payloads_are_landed_loaded_and_served_from_gold_tables(spark, run, tmp_path):
    assert run("land-market-data --run-date 2026-01-09")["policy_rates"] == 1
    landed_counts = run("land-news --run-date 2026-01-09 --history")["articles"]
    load_metrics = run("daily --run-date 2026-01-09")
    assert landed_counts["channels"] == 3
    assert load_metrics["news_articles"]["rows"] == sum(landed_counts.values())

    run(f"query latest_quotes --output {tmp_path}/quotes")
    batch_quotes = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quotes"), "ticker", "date", "close"
    )
    assert batch_quotes == [
        ("A", parse_date("2025-12-31"), 1.5),
        ("AB", parse_date("2026-01-08"), 1.0),
        ("B", parse_date("2026-01-09"), 2.0),
    ]

    run("stream quotes")
    streamed_df = Lakehouse(spark, f"{tmp_path}/site").latest_quotes.read()
    assert collect_sorted_tuples(streamed_df, "ticker", "date", "close") == batch_quotes


def test_backfill_loads_refiled_price_history(run):
    refiled_count = run("refile-prices")["rows"]
    load_metrics = run("silver-backfill prices")
    assert load_metrics["rows"] + load_metrics["rejected"] == refiled_count
    assert run("gold-rebuild fact_prices") == {
        "rows": load_metrics["rows"],
        "quarantined": 0,
    }


def test_files_option_reads_files_as_payloads(run, tmp_path):
    def make_feature(geometry_type, coordinates):
        return {"geometry": {"type": geometry_type, "coordinates": coordinates}}

    input_dir = tmp_path / "drop"
    (input_dir / "raw/local").mkdir(parents=True)
    bar = {"ticker": "AB", "close": 1}
    # The truncated second line is synthetic corruption.
    (input_dir / "raw/local/2026-01-09.json").write_text(
        json.dumps(bar) + '\n{"ticker": "A'
    )
    (input_dir / "raw/local/sample.json").write_text(json.dumps([bar, bar], indent=1))
    rail_features = [
        make_feature("Point", [1, 2]),
        make_feature("LineString", [[1, 2], [3, 4]]),
    ]
    (input_dir / "rail.geojson").write_text(
        json.dumps({"features": rail_features}, indent=1)
    )

    assert run(f"check-price-files --files {input_dir}") == {"rows": 3, "corrupt": 1}
    assert run(f"publish-map --files {input_dir}") == {
        "assets": 2,
        "rail_lines": 1,
        "rail_hubs": 1,
    }


def test_tables_can_be_loaded_individually(run):
    run("import-lines --run-date 2026-01-01")
    assert run("preview-news --run-date 2026-01-01") == {"rows": 0}
    assert run("silver news --run-date 2026-01-01") == {"rows": 3}
    assert run("gold news --run-date 2026-01-01") == {"rows": 3}


def test_report_commands_forward_their_options(run):
    run("setup-reports")
    assert run("index-reports issuer-pages --dry-run") == {"rows": 0}
    assert run("index-reports issuer-pages --ticker AB") == {"rows": 2}
    assert run("backfill-ebitda --limit 2 --dry-run") == {"filled": 1, "candidates": 2}
    assert run("extract-reports --ticker ABC --year 2023")["marked"] == 1
    assert run("compact fin_reports")["fin_reports"]["files"] > 0
    assert run("compact")["fin_reports"] == {"rows": 0, "files": 0}
    assert any(
        "catalog/deletes/" in path for path in run("list-superseded")["superseded"]
    )


def test_load_reports_dry_run_writes_nothing_and_rerun_is_idempotent(run, tmp_path):
    dry_run_metrics = run("load-reports --ticker AB --dry-run")
    # One of the two reports on the issuer page is already indexed from the filings.
    assert (
        dry_run_metrics["issuer_pages"] == {"rows": 1}
        and not (tmp_path / "site/reports").exists()
    )
    assert run("load-reports --ticker AB") == dry_run_metrics
    rerun_metrics = run("load-reports --ticker AB")
    for step in ("filings", "issuer_pages", "statements", "flows"):
        assert rerun_metrics[step]["rows"] == 0


def test_failed_step_returns_nonzero_exit_status(run):
    with inject_crash(silver, "load_prices"):
        assert run("daily --run-date 2026-01-09", status=1) == {
            "failed": "silver_prices"
        }
