"""Build gold directly from bronze, so daily loads can start without backfilling years of silver.

The gold tables match those of a full backfill, but cannot be rebuilt from silver until one has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapehouse.operators import companies, news, prices
from tapehouse.operators.tagging import Tagger
from tapehouse.parallel import run_in_parallel
from tapehouse.plans import gold, silver
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.bronze import COMPANIES, NEWS, PRICES, BronzeSource
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.lakehouse import Lakehouse


def build_all_tables(
    bronze: BronzeSource, lake: Lakehouse, inputs: Inputs, tagger: Tagger
) -> JobResult:
    """Build all gold tables, running the four independent jobs in parallel."""
    jobs = {
        "dim_company": lambda: dim_company(bronze, lake, inputs["ticker_book"]),
        "fact_prices": lambda: fact_prices(bronze, lake),
        "fact_macro": lambda: build_macro_tables(bronze, lake, inputs["lookups"]),
        "news_articles": lambda: news_articles(bronze, lake, tagger),
    }
    return JobResult(
        run_in_parallel(lake.spark, jobs, lambda name: jobs[name]().metrics)
    )


def dim_company(
    bronze: BronzeSource, lake: Lakehouse, ticker_book: DataFrame
) -> JobResult:
    """Build the company dimension with its full version history."""
    snapshots = companies.build_snapshots_with_stubs(
        bronze.lines(COMPANIES), ticker_book
    )
    lake.merged_company_days.add(bronze.run_dates(COMPANIES))
    return finish_job(
        "dim_company", lake.dim_company.replace(companies.build_dimension(snapshots))
    )


def fact_prices(bronze: BronzeSource, lake: Lakehouse) -> JobResult:
    """Build the price fact table, and the date dimension if it is missing."""
    return gold.rebuild_fact_prices(lake, prices.clean_lines(bronze.lines(PRICES)))


def build_macro_tables(
    bronze: BronzeSource, lake: Lakehouse, lookups: DataFrame
) -> JobResult:
    """Build `dim_country` and `fact_macro`. Also write silver macro, which daily loads read."""
    silver.load_macro(bronze, lake, load=None)
    gold.rebuild_dim_country(lake, lookups)
    return gold.rebuild_fact_macro(lake)


def news_articles(bronze: BronzeSource, lake: Lakehouse, tagger: Tagger) -> JobResult:
    """Build the articles table, deduplicating to the earliest copy before tagging."""
    articles = tagger(news.keep_earliest_articles(news.clean_lines(bronze.lines(NEWS))))
    return finish_job(
        "news_articles", lake.news_articles.replace(news.mark_as_originals(articles))
    )
