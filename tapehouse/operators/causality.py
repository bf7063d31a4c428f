"""Context for a ticker's daily price move: the change, nearby news and the year's macro data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import percent_change
from tapehouse.operators.news import (
    importance_sort_key,
    explode_ticker_mentions,
    newest_first_order,
)
from tapehouse.operators.ranking import collect_in_order, top_n_per_key
from tapehouse.operators.requests import deliver, get_ticker_requests
from tapehouse.sources.files import checkpoint_to_storage
from tapehouse.sources.schemas import PRICE_FIELDS
from tapehouse.sources.tables import materialized

# Lookback in calendar days when finding the as-of bar or the previous bar.
BAR_LOOKBACK_DAYS = 5
NEWS_WINDOW_RADIUS_DAYS = 3
MAX_ARTICLES = 20
HEADLINE_INDICATORS = ("gdp_growth", "inflation_cpi", "interest_rate", "unemployment")
# Broadcast the yearly macro arrays if they hold at most this many data points in total.
MAX_BROADCAST_POINTS = 100_000

_LOOKUP_KEY = ["ticker", "on_date"]
_PRICE_COLUMNS = [*PRICE_FIELDS, "prev_close", "change_pct", "currency"]
_ARTICLE_COLUMNS = [
    "article_id",
    "source",
    "title",
    "url",
    "pub_date",
    "topics",
    "impact",
    "weight",
]
_MACRO_COLUMNS = ["indicator_name", "country_code", "year", "value"]


def get_required_price_dates(requests: DataFrame) -> DataFrame:
    """Return each `date` for which the causality requests may need price bars."""
    return _get_causality_requests(requests).select(
        _explode_date_range("on_date", BAR_LOOKBACK_DAYS, 0).alias("date")
    )


def get_prices_for_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest bar as of each request date, with its change from the previous bar."""
    causality_requests = _get_causality_requests(requests)
    results = deliver(
        causality_requests, _look_up_prices(causality_requests, bars), _LOOKUP_KEY
    )
    return results.select("request_id", *_LOOKUP_KEY, "bar_date", *_PRICE_COLUMNS)


def get_news_for_requests(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the latest articles about each request's ticker in the window around its date."""
    causality_requests = _get_causality_requests(requests)
    results = deliver(
        causality_requests, _look_up_news(causality_requests, articles), _LOOKUP_KEY
    )
    return results.select("request_id", "position", *_ARTICLE_COLUMNS)


def build_bundles_for_requests(
    requests: DataFrame,
    bars: DataFrame,
    articles: DataFrame,
    fact_macro: DataFrame,
    indicators: Sequence[str] = HEADLINE_INDICATORS,
) -> DataFrame:
    """Build a nested record of price, news and macro data for each request that has an as-of bar.

    The yearly macro array is the widest column, so it is joined after the last shuffle.
    """
    causality_requests = _get_causality_requests(requests)
    prices = _look_up_prices(causality_requests, bars).select(
        *_LOOKUP_KEY, F.struct(*_PRICE_COLUMNS).alias("price")
    )
    news = (
        _look_up_news(causality_requests, articles)
        .groupBy(_LOOKUP_KEY)
        .agg(collect_in_order(F.struct(*_ARTICLE_COLUMNS), "position").alias("news"))
    )
    macro_points = fact_macro.filter(F.col("indicator_name").isin(*indicators))
    # Each year's array is bounded by the number of countries times the selected indicators.
    macro_by_year, metrics = materialized(
        macro_points.groupBy("year").agg(
            F.sort_array(F.collect_list(F.struct(*_MACRO_COLUMNS))).alias("macro")
        ),
        points=F.zeroifnull(F.sum(F.size("macro"))),
    )
    results = deliver(
        causality_requests, prices.join(news, _LOOKUP_KEY, "left"), _LOOKUP_KEY
    )
    results_with_year = results.withColumn("year", F.year("on_date"))
    if metrics["points"] <= MAX_BROADCAST_POINTS:
        bundles = results_with_year.join(F.broadcast(macro_by_year), "year", "left")
    else:
        bundles = deliver(
            checkpoint_to_storage(results_with_year), macro_by_year, ["year"], "left"
        )
    return bundles.select(
        "request_id",
        *_LOOKUP_KEY,
        "price",
        F.coalesce("news", F.array()).alias("news"),
        F.coalesce("macro", F.array()).alias("macro"),
    )


def join_price_moves_with_news(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each bar's price change, with article counts and the top article in its news window.

    Articles are pre-aggregated by ticker and day, so a heavily covered company adds one row a day.
    """
    count_columns = ("articles", "positive", "negative")
    daily_news = (
        explode_ticker_mentions(articles)
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.col("impact") == "positive").alias("positive"),
            F.count_if(F.col("impact") == "negative").alias("negative"),
            F.min(importance_sort_key()).alias("lead"),
        )
    )
    nearby_news = (
        daily_news.withColumn(
            "date",
            _explode_date_range(
                "day", NEWS_WINDOW_RADIUS_DAYS, NEWS_WINDOW_RADIUS_DAYS
            ),
        )
        .groupBy("ticker", "date")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.min("lead").alias("lead"),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    has_recent_bar = (
        F.datediff("date", F.lag("date").over(ticker_window)) <= BAR_LOOKBACK_DAYS
    )
    price_moves = bars.withColumn(
        "prev_close", F.when(has_recent_bar, F.lag("close").over(ticker_window))
    )
    return price_moves.join(nearby_news, ["ticker", "date"], "left").select(
        "ticker",
        "date",
        "close",
        "prev_close",
        percent_change(F.col("prev_close"), F.col("close")).alias("change_pct"),
        *[F.zeroifnull(name).alias(name) for name in count_columns],
        F.col("lead.article_id").alias("lead_article_id"),
    )


def _get_causality_requests(requests: DataFrame) -> DataFrame:
    return get_ticker_requests(requests, "causality", "on_date").filter(
        F.isnotnull("on_date")
    )


def _explode_date_range(day: str, before: int, after: int) -> Column:
    """Generate one row per date around `day`, which turns a range join into an equi-join."""
    return F.explode(F.sequence(F.date_sub(day, before), F.date_add(day, after)))


def _look_up_prices(requests: DataFrame, bars: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(_LOOKUP_KEY).orderBy(F.desc("date"))
    change_pct = percent_change(F.col("prev_close"), F.col("close"))
    return (
        requests.select(_LOOKUP_KEY)
        .distinct()
        .withColumn("date", _explode_date_range("on_date", BAR_LOOKBACK_DAYS, 0))
        .join(bars, ["ticker", "date"])
        .withColumns(
            {
                "recency": F.row_number().over(recency_window),
                "prev_close": F.lead("close").over(recency_window),
            }
        )
        .filter(F.col("recency") == 1)
        .withColumns({"bar_date": F.col("date"), "change_pct": F.round(change_pct, 2)})
    )


def _look_up_news(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the latest N articles per lookup key, pre-filtering to each day's latest N.

    The pre-filter is safe because only those articles can be among the window's latest N.
    """
    daily_news = top_n_per_key(
        explode_ticker_mentions(articles),
        ["ticker", "day"],
        newest_first_order(),
        MAX_ARTICLES,
        "place",
    )
    nearby_news = (
        requests.select(_LOOKUP_KEY)
        .distinct()
        .withColumn(
            "day",
            _explode_date_range(
                "on_date", NEWS_WINDOW_RADIUS_DAYS, NEWS_WINDOW_RADIUS_DAYS
            ),
        )
        .join(daily_news, ["ticker", "day"])
    )
    return top_n_per_key(
        nearby_news, _LOOKUP_KEY, newest_first_order(), MAX_ARTICLES, "position"
    )
