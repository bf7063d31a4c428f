"""Tests that daily jobs and streams read and write incrementally, not the full history."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapehouse.operators import catalog, news
from tapehouse.plans import bootstrap, gold, reports, silver
from tapehouse.queries.views import Views
from tapehouse.sources import sieve
from tapehouse.sources.bronze import NEWS, PRICES
from tapehouse.streaming import jobs
from tapehouse.streaming.replay import Inbox, run_until_caught_up
from tests.odd_tables import FIRST, LAST, SECOND, make_article, make_payload, make_price
from tests.support import list_table_files, make_dataframe, collect_sorted_tuples

DAYS = [FIRST + timedelta(offset) for offset in range(12)]


@pytest.fixture
def odd(spark, odd_dir):
    return Views(spark, odd_dir)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Force the small test tables to use the large-table lookup path."""
    monkeypatch.setattr(sieve, "MAX_UNSIFTED_BYTES", 0)


def count_rows_written(table, previous_manifest):
    """Return a DataFrame of the rows in data files added since `previous_manifest`."""
    new_files = table.manifest().data.keys() - previous_manifest.data.keys()
    reader = table.folder.spark.read.option("basePath", (table.folder / "data").path)
    return reader.parquet(*[(table.folder / "data" / name).path for name in new_files])


def test_quarantine_writes_only_new_bars_and_later_revisions(spark, lake):
    initial_bars = [make_price(ticker, "1999-03-03", 1.0) for ticker in "ABC"]
    later_bars = [make_price(ticker, "1999-03-03", 2.0, SECOND) for ticker in "CD"]
    lake.bronze.write(
        PRICES, make_dataframe(spark, "bronze_prices", initial_bars + later_bars)
    )
    table = lake.quarantined_bars
    for run_date in (FIRST, SECOND):
        manifest_before = table.manifest()
        silver.load_prices(lake.bronze, lake, run_date)
        gold.upsert_fact_prices(lake, run_date)
    assert collect_sorted_tuples(
        count_rows_written(table, manifest_before), "ticker"
    ) == [("C",), ("D",)]

    files_before = list_table_files(table)
    assert gold.upsert_fact_prices(lake, FIRST).metrics["quarantined"] == 3
    assert list_table_files(table) == files_before
    assert collect_sorted_tuples(table.read(), "ticker", "close") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
        ("D", 2),
    ]


@pytest.fixture
def daily_news(spark, odd, lake):
    """Seed gold with one old article from each of ten runs; return a function that appends a day."""

    def write_bronze_articles(run_dates_by_id):
        articles = [
            make_article(article_id, "Title", "2025-01-01", run_date)
            for article_id, run_date in run_dates_by_id.items()
        ]
        lake.bronze.write(NEWS, make_dataframe(spark, "bronze_news", articles))

    write_bronze_articles({f"a{index}": DAYS[index] for index in range(1, 11)})
    bootstrap.news_articles(lake.bronze, lake, odd.tagger())

    def append_day(run_date, *article_ids):
        write_bronze_articles(dict.fromkeys(article_ids, run_date))
        silver.load_news(lake.bronze, lake, odd.tagger(), run_date)
        return gold.append_news(lake, run_date).metrics["rows"]

    return append_day


def test_late_arriving_news_rewrites_only_superseded_rows(lake, daily_news):
    table = lake.news_articles
    manifest_before = lake.news_articles.manifest()
    assert daily_news(DAYS[0], "a4", "new") == 2
    assert manifest_before.data.keys() < table.manifest().data.keys()
    assert collect_sorted_tuples(
        count_rows_written(table, manifest_before),
        "article_id",
        "run_date",
        "is_repeat",
    ) == [("a4", DAYS[0], False), ("a4", DAYS[4], True), ("new", DAYS[0], False)]
    assert (table.read().count(), news.get_original_articles(table.read()).count()) == (
        12,
        11,
    )

    files_before = list_table_files(table)
    assert (
        daily_news(DAYS[0], "a4", "new") == 0
        and list_table_files(table) == files_before
    )


@pytest.fixture
def stream_news(spark, odd, lake):
    """Return a function that sends records through the new-articles stream as one micro-batch."""

    def send_batch(*records):
        batch_df = make_dataframe(spark, "bronze_news", records)
        inbox = Inbox(lake.root / "inbox", batch_df.schema)
        inbox.deliver(batch_df)
        run_until_caught_up(
            jobs.new_articles(inbox.stream(state_partitions=2), lake, odd.tagger())
        )
        return collect_sorted_tuples(lake.news_articles.read(), "article_id", "title")

    return send_batch


def test_article_stream_deduplicates_without_gold_lookups_or_state_expiry(
    lake, stream_news, monkeypatch
):
    monkeypatch.setattr(type(lake.news_articles), "find", None)
    years_later = FIRST + timedelta(4_000)
    stream_news(
        make_article("a", "First", "2026-01-01"),
        make_article("a", "Second", "2026-01-01"),
    )
    stream_news(
        make_article("b", "Other", str(years_later), years_later),
        make_article("c", None, None),
    )
    late_articles = [
        make_article(article_id, "Late", "2001-01-01", years_later)
        for article_id in "ac"
    ]
    assert stream_news(*late_articles) == [
        ("a", "First"),
        ("b", "Other"),
        ("c", "Late"),
    ]
    assert list(Path(lake.stream_progress(jobs.SEEN_ARTICLES)).rglob("*.changelog"))


def test_article_stream_writes_no_duplicates_after_batch_load_or_checkpoint_reset(
    lake, daily_news, stream_news
):
    stream_news(
        make_article("a1", "Again", None, LAST),
        make_article("x", "Streamed", None, LAST),
    )
    daily_news(DAYS[11], "y")
    stored_articles = stream_news(make_article("y", "Again", None, DAYS[11]))
    assert len(stored_articles) == 12 and "Again" not in dict(stored_articles).values()
    shutil.rmtree(lake.stream_progress(jobs.SEEN_ARTICLES))
    assert stream_news(make_article("x", "Again", None, DAYS[11])) == stored_articles


def test_mark_extracted_writes_only_newly_marked_reports(odd, lake):
    reports.create_tables(lake, odd)
    table = lake.fin_reports
    manifest_before = lake.fin_reports.manifest()
    pending_df = catalog.get_pending_reports(odd["fin_reports"], limit=1)
    assert reports.mark_extracted(lake, pending_df).metrics == {"marked": 1}
    assert collect_sorted_tuples(
        count_rows_written(table, manifest_before), "report_id", "extracted"
    ) == [(collect_sorted_tuples(pending_df, "report_id")[0][0], True)]
    assert len(table.manifest().touched()) == 1

    files_before = list_table_files(table)
    for noop_df in (pending_df, pending_df.limit(0)):
        assert reports.mark_extracted(lake, noop_df).metrics == {"marked": 0}
    assert list_table_files(table) == files_before


def test_backfill_ebitda_writes_only_updated_statement(spark, odd, lake):
    reports.create_tables(lake, odd)
    table = lake.fin_statements
    manifest_before = lake.fin_statements.manifest()
    # Synthetic model response.
    reply_df = make_dataframe(
        spark,
        "raw_payloads",
        [make_payload("ebitda_reply", json.dumps({"ebitda": 1}), "r2")],
    )
    assert reports.backfill_ebitda(lake, reply_df).metrics["filled"] == 1
    assert collect_sorted_tuples(
        count_rows_written(table, manifest_before), "report_id", F.isnull("ebitda")
    ) == [("r2", False)]

    files_before = list_table_files(table)
    assert reports.backfill_ebitda(lake, reply_df).metrics["filled"] == 0
    assert list_table_files(table) == files_before
