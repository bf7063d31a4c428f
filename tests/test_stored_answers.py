"""Tests that query results from an incrementally loaded lakehouse match those from bronze alone."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapehouse.operators import news
from tapehouse.plans import gold, runs, silver
from tapehouse.queries.listing import QUERIES
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import LoadType
from tests.expectations import check_query, get_expected_rows
from tests.odd_tables import FIRST, LAST, SECOND, write_edge_case_tables
from tests.support import assert_same_rows, physical_plan, collect_rows

SERVING_AREAS = ("market", "news", "economy")
SERVING_TABLES = [
    "asset_news",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(SERVING_AREAS)
    ),
]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build a lakehouse by backfilling all history files and earlier runs, then loading one day."""
    views = Views(spark, write_edge_case_tables(tmp_path_factory.mktemp("site")))
    runs.land_bronze_lines(views.bronze(), views.lake, LAST)
    for load_history in (silver.load_prices, silver.load_macro):
        load_history(views.bronze(), views.lake, LAST, LoadType.BACKFILL)
    runs.full_backfill(views.lake, views, views.bronze(before=LAST))
    runs.daily_load(views.lake, views, LAST)
    return views


@pytest.fixture(scope="module")
def checks(spark, site):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check_query, spark, name, site.root)
            for name in SERVING_TABLES
        }


def test_lakehouse_contains_article_edited_after_lookback_window(site):
    stored_df = site.lake.news_articles.read()
    edits_df = stored_df.filter("is_repeat").select("article_id", "title")
    assert not edits_df.subtract(
        news.get_original_articles(stored_df).select("article_id", "title")
    ).isEmpty()


@pytest.mark.parametrize("name", SERVING_TABLES)
def test_stored_result_matches_result_derived_from_bronze(checks, name):
    assert checks[name].result()


def test_articles_are_read_without_a_shuffle(site):
    assert "Exchange" not in physical_plan(site.articles())


def test_original_articles_are_served_regardless_of_append_order(site, lake):
    silver.backfill_news(site.bronze(), lake, site.tagger())
    for run_date in (LAST, FIRST, SECOND, FIRST):
        gold.append_news(lake, run_date)
    served_df = news.get_original_articles(lake.news_articles.read())
    assert_same_rows(collect_rows(served_df), get_expected_rows("gold_news", site.root))
