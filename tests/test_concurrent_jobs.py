"""Tests that concurrent writes to a table produce the same result as serial execution."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tapehouse.operators import catalog, news
from tapehouse.parallel import run_in_parallel
from tapehouse.plans import gold, reports, silver
from tapehouse.queries.views import Views
from tapehouse.sources import keyed, schemas
from tapehouse.sources.bronze import NEWS, PRICES
from tapehouse.sources.keyed import KeyedTable
from tapehouse.streaming.new_articles import (
    append_new_articles,
    with_first_seen_markers,
)
from tests.odd_tables import FIRST, LAST, SECOND, make_article, make_price
from tests.support import make_dataframe, collect_sorted_tuples


@contextmanager
def overtaken(method, rival):
    """Simulate a race by running `rival` to completion before a KeyedTable method's first call."""
    original = getattr(KeyedTable, method)
    pending_jobs = [rival]

    def patched_method(*args, **kwargs):
        if pending_jobs:
            pending_jobs.pop()()
        return original(*args, **kwargs)

    with mock.patch.object(KeyedTable, method, patched_method):
        yield
    assert not pending_jobs


@pytest.fixture
def odd(spark, odd_dir):
    return Views(spark, odd_dir)


@pytest.fixture
def row(spark):
    return lambda key, value: spark.range(1).selectExpr(
        f"{key} AS id", f"{value} AS value"
    )


@pytest.fixture
def counters(lake, row):
    schema = schemas.struct(schemas.required(schemas.INT, "id", "value"))
    table = KeyedTable(lake.root / "counters", schema, key=("id",))
    table.replace(row(1, 0))
    return table


def test_concurrent_increments_have_no_lost_updates(spark, counters, row):
    def increment(table):
        table.revise(table.find(row(1, 0)).withColumn("value", F.col("value") + 1))

    run_in_parallel(spark, "abc", lambda _: counters.transact(increment))
    assert collect_sorted_tuples(counters.read()) == [(1, 3)]


def test_concurrent_upserts_of_same_key_produce_one_row(counters, row):
    with overtaken("edit", lambda: counters.upsert(row(1, 1))):
        counters.upsert(row(1, 2))
    assert collect_sorted_tuples(counters.read()) == [(1, 2)]


def test_compaction_conflict_does_not_replay_preceding_append(
    counters, row, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BATCHES", 2)
    with overtaken("_rewrite", lambda: counters.append(row(3, 0))):
        counters.append(row(2, 0))
    assert collect_sorted_tuples(counters.read(), "id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("stream_is_overtaken", [True, False])
def test_concurrent_stream_and_daily_load_do_not_duplicate_articles(
    spark, odd, lake, stream_is_overtaken
):
    def make_articles_df(*article_ids):
        return make_dataframe(
            spark,
            "bronze_news",
            [
                make_article(article_id, "Title", str(FIRST))
                for article_id in article_ids
            ],
        )

    def run_micro_batch(article_id="a", batch_id=0):
        append_new_articles(
            lake,
            with_first_seen_markers(make_articles_df(article_id)),
            tagger,
            "stream",
            batch_id,
        )

    def run_daily_load():
        gold.append_news(lake, FIRST)

    tagger = odd.tagger()
    lake.bronze.write(NEWS, make_articles_df("a", "b"))
    silver.load_news(lake.bronze, lake, tagger, FIRST)
    slow_job, fast_job = (
        (run_micro_batch, run_daily_load)
        if stream_is_overtaken
        else (run_daily_load, run_micro_batch)
    )
    with overtaken("edit", fast_job):
        slow_job()
    run_micro_batch("b", batch_id=1)
    assert collect_sorted_tuples(
        news.get_original_articles(lake.news_articles.read()), "article_id"
    ) == [("a",), ("b",)]


def test_older_run_does_not_overwrite_concurrent_newer_revision(spark, lake):
    run_dates = (FIRST, SECOND, LAST)
    bars = [
        make_price("A", "2025-03-03", float(close), run_date)
        for close, run_date in enumerate(run_dates, start=1)
    ]
    lake.bronze.write(PRICES, make_dataframe(spark, "bronze_prices", bars))
    for run_date in run_dates:
        silver.load_prices(lake.bronze, lake, run_date)
    gold.upsert_fact_prices(lake, FIRST)
    with overtaken("edit", lambda: gold.upsert_fact_prices(lake, LAST)):
        gold.upsert_fact_prices(lake, SECOND)
    for table in (lake.fact_prices, lake.latest_bars):
        assert collect_sorted_tuples(table.read(), "close", "run_date") == [(3.0, LAST)]


def test_concurrent_mark_extracted_and_compaction_do_not_duplicate_reports(odd, lake):
    def mark_and_compact():
        reports.mark_extracted(lake, report_df)
        with overtaken(
            "_rewrite",
            lambda: lake.fin_reports.upsert(lake.fin_reports.find(report_df)),
        ):
            lake.fin_reports.compact()

    reports.create_tables(lake, odd, ["fin_reports"])
    report_df = catalog.get_pending_reports(odd["fin_reports"], limit=1)
    with overtaken("edit", mark_and_compact):
        assert reports.mark_extracted(lake, report_df).metrics == {"marked": 0}
    assert collect_sorted_tuples(
        lake.fin_reports.read(), "report_id"
    ) == collect_sorted_tuples(odd["fin_reports"], "report_id")
