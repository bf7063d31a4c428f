"""Silver jobs: clean bronze lines into tables partitioned by run date.

A job overwrites only the partitions it loads: one if `run_date` is given, otherwise every landed
run date. Daily and backfill rows share the same tables. Nothing is written for a run date with no
input.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import companies, macro, news, prices
from tapehouse.operators.tagging import KeywordTagger, Tagger
from tapehouse.plans.outcome import JobResult, finish_job
from tapehouse.sources.bronze import (
    COMPANIES,
    MACRO,
    NEWS,
    PRICES,
    BronzeSource,
    LoadType,
    with_stored_line_id,
)
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import observe_metrics


def load_prices(
    bronze: BronzeSource,
    lake: Lakehouse,
    run_date: date | None = None,
    load: LoadType | None = LoadType.DAILY,
) -> JobResult:
    """Load each run's price bars. If `load` is None, include both daily and backfill lines."""
    lines = bronze.lines(PRICES, run_date, load)
    return _write_prices(lines, lake, prices.bars_per_run, gathered=True)


def backfill_prices(bronze: BronzeSource, lake: Lakehouse) -> JobResult:
    """Load both feeds' backfill files, keeping each bar only under its latest run date."""
    return _write_prices(
        bronze.lines(PRICES, load=LoadType.BACKFILL), lake, prices.latest_revisions
    )


def load_companies(
    bronze: BronzeSource, lake: Lakehouse, run_date: date | None = None
) -> JobResult:
    """Load each run's company profiles."""
    snapshots = companies.build_snapshots(bronze.lines(COMPANIES, run_date))
    return finish_job(
        "silver_companies", lake.silver_companies.replace_partitions(snapshots)
    )


def backfill_companies(
    bronze: BronzeSource, lake: Lakehouse, ticker_book: DataFrame
) -> JobResult:
    """Load company profiles for all run dates, adding stubs for each date's missing local tickers."""
    snapshots = companies.build_snapshots_with_stubs(
        bronze.lines(COMPANIES), ticker_book
    )
    metrics = lake.silver_companies.replace_partitions(snapshots)
    daily_counts = (
        lake.silver_companies.read()
        .groupBy("run_date")
        .agg(F.count("*"), F.count_if("is_stub"))
    )
    per_date = {
        str(day): {"rows": rows, "stubs": stubs}
        for day, rows, stubs in sorted(daily_counts.collect())
    }
    return finish_job("silver_companies", {**metrics, "per_date": per_date})


def load_macro(
    bronze: BronzeSource,
    lake: Lakehouse,
    run_date: date | None = None,
    load: LoadType | None = LoadType.DAILY,
) -> JobResult:
    """Load each run's macro points. If `load` is None, include both daily and backfill lines."""
    points = macro.deduplicate_points_per_run(
        macro.clean_lines(bronze.lines(MACRO, run_date, load))
    )
    metrics = lake.silver_macro.replace_partitions(with_stored_line_id(points))
    return finish_job("silver_macro", metrics)


def load_news(
    bronze: BronzeSource,
    lake: Lakehouse,
    tagger: Tagger,
    run_date: date,
    preview: bool = False,
) -> JobResult:
    """Tag and load one run's articles. With `preview`, return them without writing."""
    articles = _deduplicate_and_tag_articles(bronze.lines(NEWS, run_date), tagger)
    if preview:
        return finish_job(
            "silver_news", {"rows": 0}, articles.select(lake.silver_news.schema.names)
        )
    return finish_job(
        "silver_news", lake.silver_news.replace_partitions(articles, gathered=True)
    )


def backfill_news(bronze: BronzeSource, lake: Lakehouse, tagger: Tagger) -> JobResult:
    """Load articles for all run dates in one pass, skipping dates with no valid lines."""
    metrics = lake.silver_news.replace_partitions(
        _deduplicate_and_tag_articles(bronze.lines(NEWS), tagger),
        gathered=isinstance(tagger, KeywordTagger) and tagger.in_place,
        dates_written=F.sort_array(F.collect_set(F.col("run_date").cast("string"))),
    )
    skipped_dates = sorted(
        set(map(str, bronze.run_dates(NEWS))) - set(metrics["dates_written"])
    )
    return finish_job("silver_news", {**metrics, "dates_skipped": skipped_dates})


def _deduplicate_and_tag_articles(lines: DataFrame, tagger: Tagger) -> DataFrame:
    """Clean, deduplicate and tag articles. Tagging runs last because it is the expensive step."""
    return tagger(news.deduplicate_articles_per_run(news.clean_lines(lines)))


def _write_prices(
    lines: DataFrame,
    lake: Lakehouse,
    deduplicate: Callable[[DataFrame], DataFrame],
    gathered: bool = False,
) -> JobResult:
    observed_lines, input_metrics = observe_metrics(lines)
    valid_lines, valid_metrics = observe_metrics(prices.clean_lines(observed_lines))
    bars = with_stored_line_id(deduplicate(valid_lines))
    metrics = lake.silver_prices.replace_partitions(
        bars, gathered=gathered, first_date=F.min("date"), last_date=F.max("date")
    )
    # If every line is rejected, Spark prunes the empty plan branch along with its observed metrics.
    rejected_count = (
        input_metrics.get["rows"] - valid_metrics.get["rows"]
        if metrics["rows"]
        else lines.count()
    )
    return finish_job("silver_prices", {**metrics, "rejected": rejected_count})
