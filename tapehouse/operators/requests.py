"""Helpers for serving read requests in batch: compute each distinct query once, then join back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import spread_join

# Each request can match tens of result rows, so hot keys are split at a low threshold.
REQUESTS_PER_SLICE = 10_000


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests for the given endpoint."""
    return requests.filter(F.col("endpoint") == endpoint)


def get_ticker_requests(
    requests: DataFrame, endpoint: str, *param_columns: str
) -> DataFrame:
    """Select the ID, upper-cased ticker and parameters of an endpoint's requests with a ticker."""
    ticker_requests = filter_by_endpoint(requests, endpoint).filter(
        F.isnotnull("ticker")
    )
    return ticker_requests.select(
        "request_id", F.upper("ticker").alias("ticker"), *param_columns
    )


def parse_watchlist_requests(requests: DataFrame) -> DataFrame:
    """Parse each watchlist request into a `tickers` array: upper-cased, distinct and non-null."""
    tickers = F.transform(F.array_compact("watchlist"), lambda ticker: F.upper(ticker))
    return filter_by_endpoint(requests, "watchlist").select(
        "request_id", F.array_distinct(tickers).alias("tickers")
    )


def deliver(
    requests: DataFrame, results: DataFrame, question: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join requests to results on the `question` columns, splitting skewed keys across tasks."""
    return spread_join(
        requests, results, question, how, "request_id", REQUESTS_PER_SLICE
    )
