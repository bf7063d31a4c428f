"""Queries that replay historical data through the streaming jobs and return their sink tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import to_utc_date
from tapehouse.operators import news, traffic
from tapehouse.queries.views import Views
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.streaming import jobs
from tapehouse.streaming.replay import replay


def stream_news_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated articles, each tagged when first ingested."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    job = partial(jobs.new_articles, lake=lake, tagger=views.tagger())
    parallelism = spark.sparkContext.defaultParallelism
    replay(views["bronze_news"], F.col("run_date"), job, state_partitions=parallelism)
    return news.get_original_articles(lake.news_articles.read())


def stream_late_news_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each article, stored by publication date."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    replay(views["bronze_news"], F.col("run_date"), partial(jobs.late_news, lake=lake))
    return lake.news_by_day.read().drop("batch_id", "line_id", "month_key")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each ticker."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    job = partial(jobs.latest_quotes, lake=lake)
    parallelism = spark.sparkContext.defaultParallelism
    replay(views["bronze_prices"], F.col("run_date"), job, state_partitions=parallelism)
    return lake.latest_quotes.read()


def stream_aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's last known position and its staleness."""
    lake = Lakehouse.temporary(spark)
    payloads = Views(spark, data_dir)["raw_payloads"].filter(
        F.col("kind") == "aircraft"
    )
    job = partial(jobs.aircraft_positions, lake=lake)
    parallelism = spark.sparkContext.defaultParallelism
    replay(payloads, to_utc_date("fetched_at"), job, state_partitions=parallelism)
    return traffic.with_staleness(lake.aircraft_positions.read())


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each company profile, merged one micro-batch at a time."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    replay(
        views["bronze_companies"],
        F.col("run_date"),
        partial(jobs.company_history, lake=lake),
    )
    return lake.dim_company.read()
