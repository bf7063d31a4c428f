"""Landing jobs: parse fetched payloads and write the records to the bronze landing zone.

Each job overwrites the files for the dates it has payloads for. Result rows are read back from
the written files.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import to_utc_date
from tapehouse.operators.landing import archives, market_data, price_files
from tapehouse.operators.landing.articles import NEWS_FEEDS, NewsFeed
from tapehouse.operators.news import BACKFILL_MONTHS
from tapehouse.parallel import run_in_parallel
from tapehouse.plans.outcome import JobResult, finish_job, log
from tapehouse.sources.bronze import MACRO, NEWS, PRICES, Dataset, LoadType
from tapehouse.sources.files import checkpoint_to_storage
from tapehouse.sources.lakehouse import Lakehouse

# The news feeds whose sites keep a browsable archive.
ARCHIVED_FEEDS = ("exchange", "sections", "legal")


def land(lake: Lakehouse, dataset: Dataset, feed: str, records: DataFrame) -> JobResult:
    """Write one feed's records to bronze, partitioned by run date."""
    metrics = {"rows": _write_feed(lake, dataset, feed, records)}
    landed_records = lake.bronze.records(dataset, records.schema, feed=feed).select(
        records.columns
    )
    return finish_job(
        f"{dataset.name}/{feed}", metrics, landed_records.drop("fetched_at")
    )


def land_market_data(
    lake: Lakehouse, payloads: DataFrame, lookups: DataFrame
) -> JobResult:
    """Land both price feeds, the macro indicators and the central bank's base rate."""
    feeds = {
        "global": (PRICES, market_data.parse_global_bars(payloads)),
        "local": (PRICES, market_data.parse_local_bars(payloads)),
        "indicators": (MACRO, market_data.parse_macro_points(payloads, lookups)),
        "policy_rates": (MACRO, market_data.policy_rates(payloads)),
    }

    def land_feed(feed: str) -> int:
        dataset, records = feeds[feed]
        return _write_feed(lake, dataset, feed, records)

    return finish_job("market data", run_in_parallel(lake.spark, feeds, land_feed))


def land_news(
    lake: Lakehouse, payloads: DataFrame, feeds: Mapping[str, NewsFeed] = NEWS_FEEDS
) -> JobResult:
    """Land all news feeds. A failing feed is reported under `failed` and does not stop the others.

    The result rows contain payload and landed article counts per feed and run date.
    """
    errors = {}

    def land_feed(name: str) -> int | None:
        try:
            return _write_feed(lake, NEWS, name, feeds[name].parse(payloads))
        except Exception as error:
            log.exception("News feed %s failed", name)
            errors[name] = str(error)
            return None

    results = run_in_parallel(lake.spark, feeds, land_feed)
    articles_per_feed = {
        name: count for name, count in results.items() if name not in errors
    }

    feed_by_kind = {feed.kind: name for name, feed in feeds.items()}
    payload_counts = (
        payloads.filter(F.col("kind").isin(*feed_by_kind))
        .replace(feed_by_kind, subset="kind")
        .groupBy(
            F.col("kind").alias("feed"), to_utc_date("fetched_at").alias("run_date")
        )
        .agg(F.count("*").alias("payloads"))
    )
    article_counts = (
        lake.bronze.records(NEWS, NEWS.file_schema())
        .groupBy("feed", "run_date")
        .agg(F.count("*").alias("articles"))
    )
    summary = payload_counts.join(article_counts, ["feed", "run_date"], "left").fillna(
        {"articles": 0}
    )
    return finish_job(
        "news", {"articles": articles_per_feed, "failed": errors}, summary
    )


def backfill_news_archive(
    lake: Lakehouse, payloads: DataFrame, months: int = BACKFILL_MONTHS
) -> JobResult:
    """Backfill the last `months` months of archive listings, partitioned by publication date.

    That date is used as the run date, so silver is partitioned as if the articles arrived daily.
    """
    articles = _union_feeds(
        {feed: NEWS_FEEDS[feed].parse(payloads) for feed in ARCHIVED_FEEDS}
    )
    history = archives.assign_news_file_dates(
        checkpoint_to_storage(articles), months
    ).withColumnRenamed("file_date", "run_date")
    feed_counts = {feed: F.count_if(F.col("feed") == feed) for feed in ARCHIVED_FEEDS}
    metrics = lake.bronze.write(
        NEWS, history.withColumn("is_backfill", F.lit(True)), **feed_counts
    )
    landed_articles = lake.bronze.records(
        NEWS, history.drop("feed").schema, LoadType.BACKFILL
    ).select(
        "feed",
        F.col("run_date").alias("file_date"),
        "article_id",
        "title",
        "url",
        "pub_date",
    )
    return finish_job("news archive", metrics, landed_articles)


def backfill_price_archive(lake: Lakehouse, payloads: DataFrame) -> JobResult:
    """Backfill all fetched bars: the global feed partitioned by year, the local feed in one folder.

    The result rows summarize each backfill file.
    """
    bars_by_feed = {
        "global": market_data.parse_global_bars(payloads),
        "local": market_data.parse_local_bars(payloads),
    }
    bars = checkpoint_to_storage(
        _union_feeds(bars_by_feed).dropna(subset=["ticker", "date"])
    )
    last_trading_days = archives.get_last_trading_days(bars)
    history = archives.get_price_history(bars, last_trading_days).withColumn(
        "is_backfill", F.lit(True)
    )
    period = F.when(F.col("feed") == "global", F.year("date").cast("string")).otherwise(
        "all"
    )
    metrics = lake.bronze.write(PRICES, history, period)
    file_summaries = (
        lake.bronze.records(
            PRICES, bars.select("ticker", "date").schema, LoadType.BACKFILL
        )
        .join(F.broadcast(last_trading_days), "feed")
        .groupBy(
            "feed",
            F.concat("period", F.lit(".json")).alias("file_name"),
            "last_trading_day",
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("ticker").alias("tickers"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return finish_job("price archive", metrics, file_summaries)


def validate_price_files(lake: Lakehouse, payloads: DataFrame) -> JobResult:
    """Write the typed records from delivered price files and quarantine corrupt records.

    The result rows summarize each file, distinguishing corrupt files from empty ones.
    """
    files = price_files.files(payloads)
    records = checkpoint_to_storage(price_files.records(files))
    metrics = {
        "rows": lake.price_file_records.replace(records.filter(~F.col("is_corrupt")))[
            "rows"
        ],
        "corrupt": lake.corrupt_records.replace(records.filter("is_corrupt"))["rows"],
    }
    return finish_job(
        "price files", metrics, price_files.summarize_price_files(files, records)
    )


def _write_feed(
    lake: Lakehouse, dataset: Dataset, feed: str, records: DataFrame
) -> int:
    return lake.bronze.write(dataset, records.withColumn("feed", F.lit(feed)))["rows"]


def _union_feeds(records_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    feed_dfs = (
        df.withColumn("feed", F.lit(feed)) for feed, df in records_by_feed.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feed_dfs
    )
