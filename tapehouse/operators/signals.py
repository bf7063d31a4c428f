"""Market-wide aggregates over prices, company profiles and news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import as_of_join
from tapehouse.operators.news import explode_ticker_mentions
from tapehouse.operators.prices import intraday_change_pct

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
MIN_OBSERVATIONS = 3


def compute_daily_sentiment(articles: DataFrame) -> DataFrame:
    """Compute daily article counts and a sentiment score per ticker, weighted by authority."""
    impacts = ("positive", "negative", "mixed")
    sign = F.when(F.col("impact") == "positive", 1).when(
        F.col("impact") == "negative", -1
    )
    return (
        explode_ticker_mentions(articles)
        .groupBy("ticker", "day")
        .agg(
            F.count("*").alias("articles"),
            *[
                F.count_if(F.col("impact") == impact).alias(impact)
                for impact in impacts
            ],
            F.count_distinct("source").alias("sources"),
            F.sum(sign.otherwise(0) * F.col("weight")).alias("score"),
        )
    )


def compute_sector_returns(bars: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Compute daily breadth and cap-weighted return per sector, using point-in-time profiles."""
    profiles = dim_company.select("ticker", "valid_from", "sector", "market_cap")
    weight = F.col("version.market_cap").cast("double")
    return (
        as_of_join(
            _compute_daily_changes(bars), profiles, "ticker", "date", "valid_from"
        )
        .filter((weight > 0) & F.isnotnull("version.sector"))
        .groupBy("date", F.col("version.sector").alias("sector"), "currency")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(F.col("change") > 0).alias("advancers"),
            F.count_if(F.col("change") < 0).alias("decliners"),
            (F.sum(F.col("change") * weight) / F.sum(weight)).alias(
                "weighted_change_pct"
            ),
        )
    )


def compute_return_quantiles(bars: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Approximate the quantiles of daily returns per sector and year, using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "change", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _compute_daily_changes(bars)
        .join(ticker_book.select("ticker", "sector"), "ticker", "left")
        .groupBy(
            F.coalesce("sector", F.lit("Unknown")).alias("sector"),
            F.year("date").alias("year"),
        )
        .agg(
            F.count("*").alias("bars"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def fit_sentiment_regression(
    bars: DataFrame, sentiment: DataFrame, ticker_book: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of daily price change on same-day sentiment for each sector.

    The fit only needs running moments, so it takes one partial aggregation for any sector size.
    """
    scores = sentiment.select("ticker", F.col("day").alias("date"), "score")
    yx_columns = ("change", "score")
    count = F.count("*")
    can_fit = (count >= MIN_OBSERVATIONS) & (F.min("score") < F.max("score"))
    squared_error = F.regr_syy(*yx_columns) - F.regr_slope(*yx_columns) * F.regr_sxy(
        *yx_columns
    )
    return (
        _compute_daily_changes(bars)
        .join(scores, ["ticker", "date"])
        .join(ticker_book.select("ticker", "sector"), "ticker")
        .groupBy("sector")
        .agg(
            count.alias("observations"),
            F.when(can_fit, F.regr_slope(*yx_columns)).alias("slope"),
            F.when(can_fit, F.regr_intercept(*yx_columns)).alias("intercept"),
            F.when(
                can_fit, F.sqrt(F.greatest(squared_error, F.lit(0.0)) / count)
            ).alias("rmse"),
        )
    )


def _compute_daily_changes(bars: DataFrame) -> DataFrame:
    valid_bars = bars.filter((F.col("open") > 0) & (F.col("close") > 0))
    return valid_bars.select(
        "ticker", "date", "currency", intraday_change_pct().alias("change")
    )
