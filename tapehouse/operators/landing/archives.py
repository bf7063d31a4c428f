"""Regroup landed records into history files: news by publication date, prices by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import parse_date_prefix
from tapehouse.operators.calendar import FIRST_DAY
from tapehouse.operators.ranking import keep_first

# Lookback window for finding a feed's last trading day.
TRADING_LOOKBACK_DAYS = 10


def assign_news_file_dates(articles: DataFrame, months: int) -> DataFrame:
    """Return deduplicated articles from the last `months` months, with a `file_date` column.

    `file_date` is the publication date as given by the source, truncated to the month for the
    legal feed.
    """
    pub_date = parse_date_prefix("pub_date")
    end_date = articles.agg(F.max("run_date")).scalar()
    file_date = F.when(F.col("feed") == "legal", F.trunc(pub_date, "month")).otherwise(
        pub_date
    )
    recent_df = articles.filter(
        pub_date.between(F.add_months(end_date, -months), end_date)
    )
    dedup_keys = ["feed", "file_date", "article_id"]
    latest_df = keep_first(
        recent_df.withColumn("file_date", file_date), dedup_keys, [F.desc("run_date")]
    )
    return latest_df.drop("run_date")


def get_last_trading_days(bars: DataFrame) -> DataFrame:
    """Return each feed's last date with a close price before the latest run date.

    Falls back to the day before that run if the lookback window has no close price.
    """
    latest_run_date = F.col("today")
    is_recent = F.datediff(latest_run_date, "date").between(1, TRADING_LOOKBACK_DAYS)
    last_close_date = F.max(F.when(is_recent & F.isnotnull("close"), F.col("date")))
    return (
        bars.withColumn("today", bars.agg(F.max("run_date")).scalar())
        .groupBy("feed")
        .agg(
            F.coalesce(last_close_date, F.date_sub(F.max(latest_run_date), 1)).alias(
                "last_trading_day"
            )
        )
    )


def get_price_history(bars: DataFrame, last_trading_days: DataFrame) -> DataFrame:
    """Return the bars from the start of the calendar through their feed's last trading day."""
    joined_df = bars.join(F.broadcast(last_trading_days), "feed")
    is_in_range = F.col("date").between(F.lit(FIRST_DAY), F.col("last_trading_day"))
    return joined_df.filter(is_in_range).drop("last_trading_day")
