"""Derive quotes, price histories, returns and ranges from daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numbers import percent_change
from tapehouse.functions.text import empty_if_null
from tapehouse.operators.paging import WILDCARD, get_latest_rows_in_range
from tapehouse.operators.prices import BAR_VALUE_COLUMNS, intraday_change_pct
from tapehouse.operators.requests import (
    deliver,
    get_ticker_requests,
    filter_by_endpoint,
    parse_watchlist_requests,
)
from tapehouse.sources.files import checkpoint_to_storage

# Ticker book sectors for non-company instruments.
INSTRUMENT_SECTORS = ("Commodity", "FX")
MAX_HISTORY_ROWS = 2_000
# Lookback in days for each chart timeframe; None means the full history.
TIMEFRAME_DAYS = {"1M": 30, "3M": 90, "1Y": 365, "ALL": None}
AXIS_LOW_FACTOR = 0.995
AXIS_HIGH_FACTOR = 1.005
DAYS_PER_YEAR = 365


def build_quote_board(latest_bars: DataFrame, ticker_book: DataFrame) -> DataFrame:
    """Return each ticker's latest bar and intraday change, with its name and sector if available."""
    is_instrument = F.coalesce(F.col("sector").isin(*INSTRUMENT_SECTORS), F.lit(False))
    return latest_bars.join(
        ticker_book.select("ticker", "name", "sector"), "ticker", "left"
    ).select(
        "ticker",
        "name",
        "sector",
        is_instrument.alias("is_instrument"),
        "date",
        *BAR_VALUE_COLUMNS,
        intraday_change_pct().alias("change_pct"),
    )


def get_watchlist_quotes(requests: DataFrame, latest_bars: DataFrame) -> DataFrame:
    """Return the latest close and change for each watchlist entry; unknown tickers get nulls."""
    entries = parse_watchlist_requests(requests).select(
        "request_id", F.posexplode("tickers").alias("index", "ticker")
    )
    return deliver(entries, latest_bars, ["ticker"], "left").select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        "ticker",
        "date",
        "close",
        "currency",
        intraday_change_pct().alias("change_pct"),
    )


def get_histories_for_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the newest bars for each price request; a request with no ticker matches all tickers."""
    price_requests = filter_by_endpoint(requests, "prices").select(
        "request_id",
        empty_if_null(F.upper("ticker")).alias("asked_ticker"),
        F.unix_date("from_date").alias("from_period"),
        F.unix_date("to_date").alias("to_period"),
        F.lit(MAX_HISTORY_ROWS).alias("row_limit"),
    )
    return get_latest_rows_in_range(
        bars.select("date", "ticker", *BAR_VALUE_COLUMNS),
        price_requests,
        filters={"asked_ticker": F.array("ticker")},
        period=F.unix_date("date"),
        order=["ticker"],
        max_rows=MAX_HISTORY_ROWS,
        one_per_period=F.col("asked_ticker") != WILDCARD,
    )


def get_required_return_dates(requests: DataFrame) -> DataFrame:
    """Return each `date` for which `compute_returns_for_requests` may need bars."""
    boundary_dates = F.array("from_date", "to_date")
    return filter_by_endpoint(requests, "range").select(
        F.explode(boundary_dates).alias("date")
    )


def compute_returns_for_requests(
    requests: DataFrame, bars: DataFrame, latest_bars: DataFrame
) -> DataFrame:
    """Compute each request's date-range return, or the latest intraday one if either date has no bar."""
    range_requests = get_ticker_requests(requests, "range", "from_date", "to_date")
    boundary_dates = range_requests.select(
        "request_id",
        "ticker",
        F.posexplode(F.array("from_date", "to_date")).alias("end", "date"),
    )
    closes = (
        deliver(boundary_dates.filter(F.isnotnull("date")), bars, ["ticker", "date"])
        .groupBy("request_id")
        .agg(
            F.max(F.when(F.col("end") == 0, F.col("close"))).alias("from_close"),
            F.max(F.when(F.col("end") == 1, F.col("close"))).alias("to_close"),
        )
        .dropna()
    )
    start_price = F.coalesce("from_close", "open")
    end_price = F.coalesce("to_close", "close")
    return (
        deliver(range_requests, latest_bars, ["ticker"])
        .join(closes, "request_id", "left")
        .select(
            "request_id",
            "ticker",
            F.when(F.isnull("from_close"), "day").otherwise("range").alias("basis"),
            start_price.alias("start_price"),
            end_price.alias("end_price"),
            percent_change(start_price, end_price).alias("return_pct"),
        )
    )


def build_timeframe_charts(bars: DataFrame, today: Column) -> DataFrame:
    """Build the close series and axis bounds for each ticker and timeframe with at least one bar.

    Each ticker's series has at most one point per calendar day and is collected only once.
    """
    timeframes = [
        F.struct(
            F.lit(name).alias("timeframe"),
            F.date_sub("today", F.lit(days)).alias("since"),
        )
        for name, days in TIMEFRAME_DAYS.items()
    ]
    points_in_range = F.filter(
        "points", lambda point: F.isnull("since") | (point["date"] >= F.col("since"))
    )
    return (
        bars.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("points"))
        .withColumn("today", today)
        .select("ticker", "points", F.inline(F.array(*timeframes)))
        .filter(
            F.isnull("since") | (F.element_at("points", -1)["date"] >= F.col("since"))
        )
        .withColumn("points", points_in_range)
        .select(
            "ticker",
            "timeframe",
            F.size("points").cast("bigint").alias("bars"),
            F.array_min("points.date").alias("first_date"),
            F.array_max("points.date").alias("last_date"),
            F.col("points.close").alias("closes"),
            F.array_min("points.close").alias("min_close"),
            F.array_max("points.close").alias("max_close"),
        )
        .withColumn("axis_low", F.col("min_close") * AXIS_LOW_FACTOR)
        .withColumn("axis_high", F.col("max_close") * AXIS_HIGH_FACTOR)
    )


def compute_trailing_year_ranges(bars: DataFrame) -> DataFrame:
    """Compute the highest and lowest close over the 365 days ending on each bar's date.

    A sliding window would rescan a year of bars for every row. Instead, dates are bucketed into
    365-day blocks, so a bar's trailing year is a prefix (`head`) of its own block plus a suffix
    (`tail`) of the previous block, and both are running aggregates. To supply the suffix, each
    bar is duplicated into the next block with `is_tail` set.
    """
    epoch_day = F.unix_date("date")
    block_rows = bars.select(
        "ticker", "date", "close", F.explode(F.lit([False, True])).alias("is_tail")
    ).withColumns(
        {
            "block": F.floor(epoch_day / DAYS_PER_YEAR) + F.col("is_tail").cast("int"),
            "offset": F.pmod(epoch_day, F.lit(DAYS_PER_YEAR)),
            "head": F.when(~F.col("is_tail"), F.col("close")),
            "tail": F.when(F.col("is_tail"), F.col("close")),
        }
    )
    block_window = Window.partitionBy("ticker", "block")
    head_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tail_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    range_cols = {
        "high_52w": F.greatest(
            F.max("head").over(head_window), F.max("tail").over(tail_window)
        ),
        "low_52w": F.least(
            F.min("head").over(head_window), F.min("tail").over(tail_window)
        ),
        "bars_52w": F.count("head").over(head_window)
        + F.count("tail").over(tail_window),
    }
    return (
        block_rows.withColumns(range_cols)
        .filter(~F.col("is_tail"))
        .select("ticker", "date", "close", *range_cols)
    )


def summarize_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ticker count and total volume for each calendar day from the first bar to the last."""
    daily_totals = checkpoint_to_storage(
        bars.groupBy("date").agg(
            F.count("*").alias("tickers"), F.try_sum("volume").alias("volume")
        )
    )
    min_date, max_date = (
        daily_totals.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        calendar.filter(F.col("date").between(min_date, max_date))
        .join(daily_totals, "date", "left")
        .select(*calendar.columns, F.zeroifnull("tickers").alias("tickers"), "volume")
    )
