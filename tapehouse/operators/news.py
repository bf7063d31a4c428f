"""Normalize and deduplicate lines from six news feeds into one row per article."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import (
    parse_published_timestamp,
    to_utc_date,
    to_utc_midnight,
)
from tapehouse.functions.text import split_distinct
from tapehouse.operators.calendar import split_into_month_windows
from tapehouse.operators.ranking import (
    SortOrder,
    earliest_arrival_order,
    keep_first,
    keep_first_partitioned,
)
from tapehouse.sources.sieve import split_by_bloom_filter

MAX_DESCRIPTION_LENGTH = 500
DEFAULT_LANGUAGE = "ru"
# How far back, by publication date, a daily append checks stored articles for duplicates.
LOOKBACK_DAYS = 14
BACKFILL_MONTHS = 12
# Approximate maximum number of articles from one run that a task sorts and writes to one file.
ARTICLES_PER_SLICE = 150_000


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have both an article ID and a title."""
    return lines.filter(F.isnotnull("article_id") & F.isnotnull("title"))


def normalize(lines: DataFrame) -> DataFrame:
    """Map lines from all feeds to a common schema, filling missing fields with defaults.

    An unparseable publication time is imputed as midnight UTC on the run date, which keeps
    reruns deterministic. Such rows are flagged with `pub_date_imputed`.
    """
    published_at = parse_published_timestamp(F.col("pub_date"))
    default_source_type = F.when(F.col("feed") == "legal", "legal").otherwise("news")
    return lines.withColumn("pub_date", published_at).select(
        "line_id",
        "run_date",
        "feed",
        "article_id",
        F.coalesce("source", "feed").alias("source"),
        F.coalesce("source_type", default_source_type).alias("source_type"),
        "title",
        F.coalesce("url", "link").alias("url"),
        F.coalesce("pub_date", to_utc_midnight("run_date")).alias("pub_date"),
        F.isnull("pub_date").alias("pub_date_imputed"),
        F.coalesce("language", F.lit(DEFAULT_LANGUAGE)).alias("language"),
        F.substring("description", 1, MAX_DESCRIPTION_LENGTH).alias("description"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop invalid lines and normalize the rest."""
    return normalize(filter_valid_lines(lines))


def deduplicate_articles_per_run(cleaned_lines: DataFrame) -> DataFrame:
    """Keep each article's first occurrence per run, across all feeds, clustered by run date."""
    keys = ["run_date", "article_id"]
    deduplicated = keep_first_partitioned(
        cleaned_lines, keys, ["line_id"], F.col("run_date"), ARTICLES_PER_SLICE
    )
    return deduplicated.drop("line_id", "feed")


def keep_earliest_articles(articles: DataFrame) -> DataFrame:
    """Keep the earliest ingested version of each article, from cleaned lines or silver rows."""
    return keep_first(articles, ["article_id"], earliest_arrival_order(articles)).drop(
        "line_id", "feed"
    )


def find_cross_run_duplicates(silver_articles: DataFrame) -> DataFrame:
    """Return the `article_id` and `run_date` of silver rows already seen in an earlier run.

    Silver has at most one row per article and run, so the number of run dates bounds the size
    of each window partition.
    """
    first_run = F.min("run_date").over(Window.partitionBy("article_id"))
    with_first_run = silver_articles.select(
        "article_id", "run_date", first_run.alias("first_run")
    )
    return with_first_run.filter(F.col("run_date") > F.col("first_run")).drop(
        "first_run"
    )


def exclude_duplicates(silver_articles: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the rows found by `find_cross_run_duplicates`, preserving clustering by run date.

    Only the duplicates and the Bloom filter's few false positives are shuffled.
    """
    candidates, non_duplicates = split_by_bloom_filter(
        silver_articles, duplicates, duplicates.columns
    )
    false_positives = candidates.join(
        duplicates.hint("merge"), duplicates.columns, "left_anti"
    )
    return non_duplicates.unionByName(false_positives.hint("rebalance", "run_date"))


def mark_as_originals(articles: DataFrame) -> DataFrame:
    """Set `is_repeat` to false so that each article is stored as the first occurrence of its ID."""
    return articles.withColumn("is_repeat", F.lit(False))


def get_original_articles(stored: DataFrame) -> DataFrame:
    """Return each stored article's first occurrence, excluding duplicates from daily appends."""
    return stored.filter(~F.col("is_repeat")).drop("is_repeat")


def select_articles_to_append(
    incoming: DataFrame, stored: DataFrame, run_date: date
) -> DataFrame:
    """Select the articles from one run to append to gold, with an `is_repeat` flag.

    An article is skipped if a stored version was published within the lookback window or written
    by this same run, unless its run date precedes that of every stored version.
    """
    cutoff = to_utc_midnight(F.date_sub(F.lit(run_date), LOOKBACK_DAYS))
    is_recent = (F.col("pub_date") >= cutoff) | (F.col("run_date") == F.lit(run_date))
    stored_summary = stored.groupBy("article_id").agg(
        F.min("run_date").alias("first_run"), F.bool_or(is_recent).alias("is_recent")
    )
    is_earliest = F.isnull("first_run") | (F.col("run_date") < F.col("first_run"))
    return (
        incoming.join(stored_summary, "article_id", "left")
        .filter(is_earliest | ~F.col("is_recent"))
        .select(*incoming.columns, (~is_earliest).alias("is_repeat"))
    )


def find_superseded_originals(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored originals that `incoming` has from an earlier run, with `is_repeat` set."""
    incoming_runs = incoming.select(
        "article_id", F.col("run_date").alias("earlier_run")
    )
    return (
        get_original_articles(stored)
        .join(incoming_runs, "article_id")
        .filter(F.col("earlier_run") < F.col("run_date"))
        .withColumn("is_repeat", F.lit(True))
        .select(stored.columns)
    )


def get_articles_appended_on(stored: DataFrame, run_date: date) -> DataFrame:
    """Return the articles stored by one run; `was_stored` flags those seen in an earlier run."""
    appended = stored.filter(F.col("run_date") == F.lit(run_date))
    return appended.withColumnRenamed("is_repeat", "was_stored")


def explode_ticker_mentions(articles: DataFrame) -> DataFrame:
    """Return one row per article and tagged `ticker`, with the UTC publication date as `day`."""
    with_day = articles.withColumn("day", to_utc_date("pub_date"))
    return with_day.withColumn("ticker", F.explode(split_distinct("companies")))


def newest_first_order() -> SortOrder:
    """Return the sort order for article listings: newest first, with ties broken by ID."""
    return [F.desc("pub_date"), F.asc("article_id")]


def importance_sort_key() -> Column:
    """Build a sort key: positive or negative impact first, then highest source weight, then newest."""
    return F.struct(
        (~F.col("impact").isin("positive", "negative")).alias("is_unclear"),
        (-F.col("weight")).alias("lightness"),
        (-F.unix_micros("pub_date")).alias("age"),
        "article_id",
    )


def compute_monthly_coverage(
    lines: DataFrame, months: int = BACKFILL_MONTHS
) -> DataFrame:
    """Count articles and days with no articles, per feed and month window of the backfill period."""
    end_date = lines.agg(F.max("run_date")).scalar()
    period_bounds = {"start": F.add_months(end_date, -months), "end": end_date}
    windows = (
        lines.select("feed")
        .distinct()
        .withColumns(period_bounds)
        .select(
            "feed", F.inline(split_into_month_windows(F.col("start"), F.col("end")))
        )
    )
    # A day-of-month bitmask lets a single pass count both distinct articles and distinct days.
    coverage = (
        clean_lines(lines)
        .withColumns({"day": to_utc_date("pub_date"), **period_bounds})
        .filter(F.col("day").between(F.col("start"), F.col("end")))
        .withColumn("window_start", F.greatest(F.trunc("day", "month"), "start"))
        .groupBy("feed", "window_start", "article_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, dayofmonth(day))")).alias("days"))
        .groupBy("feed", "window_start")
        .agg(
            F.count("*").alias("articles"), F.bit_count(F.bit_or("days")).alias("days")
        )
    )
    window_days = F.datediff("window_end", "window_start") + 1
    return windows.join(coverage, ["feed", "window_start"], "left").select(
        *windows.columns,
        F.zeroifnull("articles").alias("articles"),
        (window_days - F.zeroifnull("days")).alias("empty_days"),
    )


def estimate_distinct_in_lookback(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct articles in the lookback window, per feed and run date.

    One small sketch is built per day, and the sketches are merged per window. Theta sketches
    retain the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    lg_nom_entries = 14
    daily_sketches = lines.groupBy("feed", "run_date").agg(
        F.count("article_id").alias("lines"),
        F.theta_sketch_agg(F.md5("article_id"), lg_nom_entries).alias("sketch"),
    )
    merged_sketch = F.theta_union_agg("sketch", lg_nom_entries)
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS)))
        )
        .groupBy("feed", F.date_add("run_date", "age").alias("run_date"))
        .agg(
            F.sum("lines").alias("lines"),
            F.theta_sketch_estimate(merged_sketch).alias("distinct_articles"),
            F.bool_or(F.col("age") == 0).alias("had_run"),
        )
        .filter("had_run")
        .drop("had_run")
    )
