"""Tests that streaming output is independent of micro-batch boundaries and idempotent on replay."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tapehouse.operators import traffic
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import COMPANIES, NEWS, PRICES
from tapehouse.sources.keyed import KeyedTable
from tapehouse.streaming import jobs
from tapehouse.streaming.late_news import merge_late_news
from tapehouse.streaming.replay import Inbox, run_until_caught_up
from tests.expectations import get_expected_rows
from tests.odd_tables import (
    FIRST,
    LAST,
    SECOND,
    make_article,
    make_price,
    make_company_profile,
)
from tests.support import (
    assert_same_rows,
    parse_date,
    make_dataframe,
    collect_rows,
    inject_crash,
    collect_sorted_tuples,
)


@pytest.fixture
def odd(spark, odd_dir):
    return Views(spark, odd_dir)


def run_stream_with_crash(lake, df, in_first_batch, job):
    """Run two batches, crash between the second's write and its checkpoint commit, then restart."""
    inbox = Inbox(lake.root / "inbox", df.schema)
    inbox.deliver(df.filter(in_first_batch))
    run_until_caught_up(job(inbox.stream(), lake))
    inbox.deliver(df.filter(~in_first_batch))
    with inject_crash(KeyedTable, "edit", after=True), pytest.raises(
        StreamingQueryException
    ):
        run_until_caught_up(job(inbox.stream(), lake))
    run_until_caught_up(job(inbox.stream(), lake))


def test_latest_quotes_handles_out_of_order_batches_and_replay(odd, lake):
    is_last_run = F.col("run_date") == LAST
    run_stream_with_crash(lake, odd["bronze_prices"], is_last_run, jobs.latest_quotes)
    stored_df = lake.latest_quotes.read()
    assert_same_rows(
        collect_rows(stored_df), get_expected_rows("stream_latest_quotes", odd.root)
    )


def test_replay_does_not_double_count_aircraft_sightings(spark, sample_dir, lake):
    payloads_df = Views(spark, sample_dir)["raw_payloads"]
    has_even_id = F.col("payload_id") % 2 == 0
    run_stream_with_crash(lake, payloads_df, has_even_id, jobs.aircraft_positions)
    stored_df = traffic.with_staleness(lake.aircraft_positions.read())
    assert_same_rows(
        collect_rows(stored_df),
        get_expected_rows("stream_aircraft_positions", sample_dir),
    )


def test_replay_does_not_create_extra_company_versions(odd, lake):
    is_first_day = F.col("run_date") < SECOND
    run_stream_with_crash(
        lake, odd["bronze_companies"], is_first_day, jobs.company_history
    )
    stored_df = lake.dim_company.read().drop("company_key")
    assert_same_rows(
        collect_rows(stored_df), get_expected_rows("stream_company_history", odd.root)
    )


def test_replay_does_not_append_duplicate_articles(odd, lake):
    job = partial(jobs.new_articles, tagger=odd.tagger())
    run_stream_with_crash(lake, odd["bronze_news"], F.col("line_id") == 1, job)
    stored_df = lake.news_articles.read().drop("is_repeat")
    assert_same_rows(collect_rows(stored_df), get_expected_rows("gold_news", odd.root))


def test_late_news_handles_out_of_order_batches_and_replay(odd, lake):
    is_last_run = F.col("run_date") == LAST
    run_stream_with_crash(lake, odd["bronze_news"], is_last_run, jobs.late_news)
    stored_df = lake.news_by_day.read().drop("batch_id", "line_id", "month_key")
    assert_same_rows(
        collect_rows(stored_df), get_expected_rows("stream_late_news_merge", odd.root)
    )


def test_landing_a_day_again_counts_only_new_lines(spark, lake):
    for line_count in (1, 1, 2):
        lake.bronze.write(
            NEWS,
            make_dataframe(
                spark, "bronze_news", [make_article("a", "Title", None)] * line_count
            ),
        )
        run_until_caught_up(jobs.late_news(lake.bronze.stream(NEWS), lake))
        assert collect_sorted_tuples(lake.news_by_day.read(), "copies") == [
            (line_count,)
        ]


def new_bar(ticker, run_date):
    return make_price(ticker, str(run_date), 1.0, run_date)


def new_profile(ticker, run_date):
    return make_company_profile(ticker, run_date, sector=str(run_date))


@pytest.mark.parametrize(
    ("job", "dataset", "table", "line", "changed_rows"),
    [
        (jobs.latest_quotes, PRICES, "latest_quotes", new_bar, 1),
        (jobs.company_history, COMPANIES, "dim_company", new_profile, 2),
    ],
)
def test_single_ticker_batch_writes_only_that_tickers_rows(
    spark, lake, job, dataset, table, line, changed_rows
):
    def ingest_and_list_files(lines):
        lake.bronze.write(dataset, make_dataframe(spark, dataset.table, lines))
        run_until_caught_up(job(lake.bronze.stream(dataset), lake))
        return {
            path
            for path in getattr(lake, table).read().inputFiles()
            if "/data/" in path
        }

    files_before = ingest_and_list_files([line(f"T{i}", FIRST) for i in range(30)])
    files_after = ingest_and_list_files([line("T7", SECOND)])
    assert files_before < files_after
    assert (
        collect_sorted_tuples(spark.read.parquet(*files_after - files_before), "ticker")
        == [("T7",)] * changed_rows
    )


def test_stream_started_on_empty_source_picks_up_first_files(odd, lake):
    query = jobs.latest_quotes(lake.bronze.stream(PRICES), lake).start()
    try:
        query.processAllAvailable()
        lake.bronze.write(PRICES, odd["bronze_prices"])
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = lake.latest_quotes.read()
    assert_same_rows(
        collect_rows(stored_df), get_expected_rows("stream_latest_quotes", odd.root)
    )


def test_edited_article_moves_partition_without_rewriting_other_months(spark, lake):
    table = lake.news_by_day
    initial_articles = [
        make_article("moves", "Title", "2025-10-31"),
        make_article("stays", "Title", "2025-06-01"),
    ]
    merge_late_news(
        lake, make_dataframe(spark, "bronze_news", initial_articles), batch_id=0
    )
    june_files = table.read([202506]).inputFiles()

    edited_articles = [make_article("moves", "Edited", "2025-11-01", SECOND)]
    merge_late_news(
        lake, make_dataframe(spark, "bronze_news", edited_articles), batch_id=1
    )
    assert collect_sorted_tuples(table.read(), "article_id", "pub_day", "copies") == [
        ("moves", parse_date("2025-11-01"), 2),
        ("stays", parse_date("2025-06-01"), 1),
    ]
    assert table.read([202506]).inputFiles() == june_files
