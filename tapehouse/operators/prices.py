"""Clean and deduplicate bronze price lines into one bar per ticker and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import parse_date_prefix, month_key
from tapehouse.functions.evaluation import evaluate_once
from tapehouse.functions.numbers import null_if_non_finite, percent_change
from tapehouse.operators.calendar import is_in_calendar
from tapehouse.operators.ranking import (
    keep_first,
    keep_first_partitioned,
    latest_arrival_order,
)
from tapehouse.sources.schemas import FACT_PRICES, PRICE_FIELDS

BAR_KEY = ["ticker", "date"]
BAR_VALUE_COLUMNS = [*PRICE_FIELDS, "volume", "currency"]
# Approximate maximum number of bars from one run or month that a task sorts and writes to one file.
BARS_PER_SLICE = 750_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cast the columns and drop lines without a ticker, a parseable date or a finite close.

    The currency is derived from the feed; any currency on the line itself is ignored.
    """
    return lines.select(
        "line_id",
        "run_date",
        "is_backfill",
        "ticker",
        evaluate_once(parse_date_prefix("date")).alias("date"),
        *[null_if_non_finite(F.col(name)).alias(name) for name in PRICE_FIELDS],
        F.col("volume").try_cast("bigint").alias("volume"),
        F.when(F.col("feed") == "global", "USD").otherwise("KZT").alias("currency"),
    ).filter(F.isnotnull("ticker") & F.isnotnull("date") & F.isnotnull("close"))


def clean_lines_in_calendar(lines: DataFrame) -> DataFrame:
    """Clean the lines and keep those dated within the calendar range."""
    return clean_lines(lines).filter(is_in_calendar(F.col("date")))


def bars_per_run(clean: DataFrame) -> DataFrame:
    """Keep the last ingested line for each bar in each run, clustered by run date."""
    keys = ["run_date", *BAR_KEY]
    order = [F.desc("line_id")]
    return keep_first_partitioned(clean, keys, order, F.col("run_date"), BARS_PER_SLICE)


def latest_revisions(bars: DataFrame) -> DataFrame:
    """Keep the last ingested bar per ticker and date, from cleaned lines or silver rows."""
    return keep_first(bars, BAR_KEY, latest_arrival_order(bars))


def get_latest_revisions_by_month(bars: DataFrame) -> DataFrame:
    """Return the rows of `latest_revisions`, clustered by the fact table's month partition."""
    order = latest_arrival_order(bars)
    return keep_first_partitioned(
        bars, BAR_KEY, order, month_key("date"), BARS_PER_SLICE
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest revision of each ticker's newest bar, from cleaned lines, silver or gold."""
    return keep_first(
        bars, ["ticker"], [F.desc("date"), *latest_arrival_order(bars)]
    ).drop("line_id")


def build_price_facts(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build fact rows for the bars within the calendar, adding the date key and month partition.

    The calendar has one row per day, so it is always small enough to broadcast.
    """
    with_date_key = bars.join(F.broadcast(calendar.select("date", "date_key")), "date")
    return with_date_key.withColumn("month_key", month_key("date")).select(
        FACT_PRICES.names
    )


def find_bars_outside_calendar(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the bars that `build_price_facts` drops, using a range predicate to skip most files."""
    min_date, max_date = calendar.agg(F.min("date"), F.max("date")).first()
    return bars.filter(~F.col("date").between(min_date, max_date))


def collect_month_keys(df: DataFrame) -> list[int]:
    """Collect the distinct month keys of `date` to the driver; there are at most twelve per year."""
    return df.agg(F.collect_set(month_key("date"))).first()[0]


def compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each incoming bar as inserted, updated or unchanged, and add the stored close.

    `supersedes` is true unless the stored bar is from a later run, or is from the same run and
    has identical values.
    """
    existing = stored.select(*BAR_KEY, F.struct("*").alias("stored"))
    is_unchanged = F.struct(
        *[f"stored.{name}" for name in BAR_VALUE_COLUMNS]
    ) == F.struct(*BAR_VALUE_COLUMNS)
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    run_date_diff = F.coalesce(F.datediff("run_date", "stored.run_date"), F.lit(1))
    return incoming.join(existing, BAR_KEY, "left").select(
        *incoming.columns,
        "stored",
        action.alias("action"),
        F.col("stored.close").alias("stored_close"),
        ((run_date_diff > 0) | (run_date_diff == 0) & ~is_unchanged).alias(
            "supersedes"
        ),
    )


def get_latest_bar_updates(incoming: DataFrame, stored_latest: DataFrame) -> DataFrame:
    """Return each ticker's newest incoming bar, unless the stored one is newer by date, then run."""
    version = F.struct("date", "run_date")
    stored_versions = stored_latest.select("ticker", version.alias("known"))
    candidates = latest_bars(incoming).join(stored_versions, "ticker", "left")
    return candidates.filter(F.isnull("known") | (version >= F.col("known")))


def intraday_change_pct() -> Column:
    """Return a bar's percentage change from open to close."""
    return percent_change(F.col("open"), F.col("close"))
