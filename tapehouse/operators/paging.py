"""Serve batches of 'latest N rows in this range' requests without a range join.

Each series (for example, one ticker's bars, or all bars) is numbered from its newest row, so a
request maps to consecutive row numbers and its rows are fetched by an equi-join on page number.
Row numbers are derived from per-period row counts, which avoids sorting a whole series in one
task. The cost is proportional to the input size plus the output size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import prefilter_by_keys, spread_join
from tapehouse.operators.ranking import SortOrder, top_n_per_key
from tapehouse.sources.files import checkpoint_to_storage

# Filter value that matches every row.
WILDCARD = ""

# Each request joins to every row of its pages, so hot pages are salted at a low threshold.
PAGE_ROWS = 128
REQUESTS_PER_SLICE = 1_000

_MAX_PERIOD = 2**31 - 1


def get_latest_rows_in_range(
    rows: DataFrame,
    requests: DataFrame,
    filters: Mapping[str, Column],
    period: Column,
    order: SortOrder,
    max_rows: int,
    one_per_period: Column | None = None,
) -> DataFrame:
    """Return the rows matching each request, with its `request_id` and a 1-based `position`.

    `requests` has `request_id`, `row_limit` (at most `max_rows`), the inclusive integer bounds
    `from_period` and `to_period` (null means unbounded), and one string column per filter
    (`WILDCARD` matches all rows).
    `filters` maps each filter column to the array of values that a row matches.
    Rows are ranked by `period` descending, then by `order`.
    `one_per_period` is a predicate on the filter columns that identifies series with at most one
    row per period, which skip ranking. `rows` is scanned several times.
    """
    series_keys = list(filters)
    series_rows = rows.withColumn("_period", period)
    for name, values in filters.items():
        series_rows = series_rows.withColumn(
            name, F.explode(F.array_union(F.array(F.lit(WILDCARD)), values))
        )
    series_rows = prefilter_by_keys(series_rows, requests, series_keys)
    requests = requests.withColumn(
        "_period", F.coalesce("to_period", F.lit(_MAX_PERIOD))
    )
    period_keys = [*series_keys, "_period"]
    period_index = checkpoint_to_storage(
        _build_period_index(series_rows, requests, series_keys, max_rows)
    )

    # Requests start on a period boundary, so only the first max_rows of each period are needed.
    candidates = prefilter_by_keys(series_rows, period_index, period_keys)
    skip_ranking = F.lit(False) if one_per_period is None else one_per_period
    numbered_rows = (
        top_n_per_key(
            candidates.filter(~skip_ranking), period_keys, order, max_rows, "_place"
        )
        .unionByName(candidates.filter(skip_ranking).withColumn("_place", F.lit(1)))
        .join(period_index, period_keys)
        .withColumn("_number", F.col("_newer") + F.col("_place"))
        .withColumn("_page", _page(F.col("_number")))
        .drop("_newer", "_place")
    )
    pages = F.sequence(
        _page(F.col("_newer") + 1), _page(F.col("_newer") + F.col("row_limit"))
    )
    offsets = spread_join(
        requests, period_index, period_keys, spread_by="request_id"
    ).drop("_period", "to_period")
    requested_pages = checkpoint_to_storage(offsets).withColumn(
        "_page", F.explode(pages)
    )

    page_keys = [*series_keys, "_page"]
    position = F.col("_number") - F.col("_newer")
    in_range = F.col("from_period").isNull() | (
        F.col("_period") >= F.col("from_period")
    )
    return (
        spread_join(
            requested_pages,
            numbered_rows,
            page_keys,
            "inner",
            "request_id",
            REQUESTS_PER_SLICE,
        )
        .filter(position.between(1, F.col("row_limit")) & in_range)
        .select("request_id", position.cast("int").alias("position"), *rows.columns)
    )


def _build_period_index(
    series_rows: DataFrame,
    requests: DataFrame,
    series_keys: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Compute the row offset, `_newer`, of each period that a request starts in or extends into."""
    period_keys = [*series_keys, "_period"]
    counts_and_limits = series_rows.select(
        *period_keys, F.lit(1).alias("_rows"), F.lit(0).alias("row_limit")
    ).union(requests.select(*period_keys, F.lit(0), "row_limit"))
    period_stats = counts_and_limits.groupBy(period_keys).agg(
        F.least(F.sum("_rows"), F.lit(max_rows)).alias("_rows"),
        F.max("row_limit").alias("row_limit"),
    )
    running_window = (
        Window.partitionBy(*series_keys)
        .orderBy(F.desc("_period"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        period_stats.withColumn(
            "_newer", F.sum("_rows").over(running_window) - F.col("_rows")
        )
        .withColumn(
            "_reach", F.max(F.col("_newer") + F.col("row_limit")).over(running_window)
        )
        .filter(F.col("_newer") < F.col("_reach"))
        .select(*period_keys, "_newer")
    )


def _page(number: Column) -> Column:
    return F.floor((number - 1) / PAGE_ROWS)
