"""End-to-end lakehouse pipeline runs and data quality checks on ingested data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators import news, quality
from tapehouse.plans import bootstrap, runs
from tapehouse.queries.views import Views
from tapehouse.sources.bronze import DATASETS
from tapehouse.sources.lakehouse import Lakehouse


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run date into a lakehouse built from earlier runs; return one row per step."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    run_date = views.last_run_date(*DATASETS)
    tagger = views.tagger()
    bootstrap.build_all_tables(views.bronze(before=run_date), lake, views, tagger)
    runs.land_bronze_lines(views.bronze(), lake, run_date)
    return runs.daily_load(lake, views, run_date, tagger=tagger).rows


def run_full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze, silver and gold layers from the full history; return one row per step."""
    views = Views(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    runs.land_bronze_lines(views.bronze(), lake)
    return runs.full_backfill(lake, views).rows


def run_payloads_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw payloads through bronze and silver into gold; return one row per dataset and day."""
    views = Views(spark, data_dir)
    return runs.payloads_to_gold(
        Lakehouse.temporary(spark), views, views["raw_payloads"]
    ).rows


def validate_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls per column and duplicate business keys in the four bronze tables."""
    views = Views(spark, data_dir)
    metric_dfs = (
        quality.compute_quality_metrics(views[table], keys).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, keys in quality.BUSINESS_KEYS.items()
    )
    return reduce(DataFrame.union, metric_dfs)


def news_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article counts and days without articles per feed and month over the last year."""
    return news.compute_monthly_coverage(Views(spark, data_dir)["bronze_news"])


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct articles per feed and run date, with a two-week lookback."""
    return news.estimate_distinct_in_lookback(Views(spark, data_dir)["bronze_news"])
