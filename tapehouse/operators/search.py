"""News search and lookups of the latest articles per company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import to_utc_date
from tapehouse.functions.text import split_distinct, empty_if_null
from tapehouse.operators.joins import spread_join
from tapehouse.operators.news import explode_ticker_mentions, newest_first_order
from tapehouse.operators.paging import get_latest_rows_in_range
from tapehouse.operators.ranking import top_n_per_key
from tapehouse.operators.requests import filter_by_endpoint

DEFAULT_ROW_LIMIT = 50
MAX_ROW_LIMIT = 200
ARTICLES_PER_ASSET = 5

SEARCH_COLUMNS = [
    "article_id",
    "source",
    "title",
    "url",
    "pub_date",
    "companies",
    "sectors",
    "topics",
    "impact",
    "weight",
]


def get_articles_for_requests(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the latest articles per request, optionally filtered by ticker, topic, source, dates.

    Tickers and topics must match a tag exactly, so a ticker never matches a longer one that
    contains it. Requests with an out-of-range row limit are invalid and return no rows.
    """
    news_requests = filter_by_endpoint(requests, "news").select(
        "request_id",
        empty_if_null(F.upper("ticker")).alias("asked_ticker"),
        empty_if_null(F.lower("topic")).alias("asked_topic"),
        empty_if_null(F.lower("source")).alias("asked_source"),
        F.unix_date("from_date").alias("from_period"),
        F.unix_date("to_date").alias("to_period"),
        F.coalesce("row_limit", F.lit(DEFAULT_ROW_LIMIT)).alias("row_limit"),
    )
    return get_latest_rows_in_range(
        articles.select(SEARCH_COLUMNS),
        news_requests.filter(F.col("row_limit").between(1, MAX_ROW_LIMIT)),
        filters={
            "asked_ticker": split_distinct("companies"),
            "asked_topic": split_distinct("topics"),
            "asked_source": F.array("source"),
        },
        period=F.unix_date(to_utc_date("pub_date")),
        order=newest_first_order(),
        max_rows=MAX_ROW_LIMIT,
    )


def get_articles_for_assets(assets: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the latest articles about the company that owns each map asset."""
    latest_articles = top_n_per_key(
        explode_ticker_mentions(articles),
        ["ticker"],
        newest_first_order(),
        ARTICLES_PER_ASSET,
        "news_position",
    )
    article_columns = ["article_id", "title", "source", "url", "pub_date"]
    owned_assets = assets.filter(F.col("ticker") != "").select(
        "payload_id", "position", "ticker", F.upper("ticker").alias("owner")
    )
    owner_news = latest_articles.select(
        F.col("ticker").alias("owner"), "news_position", *article_columns
    )
    return spread_join(owned_assets, owner_news, ["owner"]).select(
        "payload_id", "position", "news_position", "ticker", *article_columns
    )
