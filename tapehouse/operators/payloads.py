"""Filter and parse raw responses. A malformed payload yields no rows and never fails the job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import markup, variants
from tapehouse.functions.dates import to_utc_date, to_utc_midnight
from tapehouse.functions.evaluation import evaluate_once


def filter_by_kind(payloads: DataFrame, kind: str) -> DataFrame:
    """Return the payloads of one kind, adding the UTC fetch date as `run_date`."""
    return payloads.filter(F.col("kind") == kind).withColumn(
        "run_date", to_utc_date("fetched_at")
    )


def filter_by_fetch_date(payloads: DataFrame, fetch_date: date) -> DataFrame:
    """Return the payloads fetched on one UTC date, using a range predicate for file skipping."""
    start, end = (
        to_utc_midnight(F.date_add(F.lit(fetch_date), offset)) for offset in (0, 1)
    )
    return payloads.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))


def documents(payloads: DataFrame, kind: str, parse_expr: Column) -> DataFrame:
    """Parse the JSON payloads of one kind with `parse_expr`, replacing `body` with `doc`."""
    return variants.with_parsed_json(
        filter_by_kind(payloads, kind), "doc", parse_expr
    ).drop("body")


def explode_json_records(
    payloads: DataFrame, kind: str, records: Column, output_col: str
) -> DataFrame:
    """Explode the `records` of each JSON payload into `output_col`, with their `position`.

    For payloads that are chunks of a large file, `position` is offset by `first_position`.
    """
    exploded = each(documents(payloads, kind, records), F.col("doc"), output_col).drop(
        "doc"
    )
    if "first_position" not in exploded.columns:
        return exploded
    return exploded.withColumn("position", F.col("first_position") + F.col("position"))


def extract_html_pages(payloads: DataFrame, kind: str) -> DataFrame:
    """Return HTML payloads with their visible markup as `page` and their URL as `page_url`."""
    html_payloads = filter_by_kind(payloads, kind).withColumnRenamed("url", "page_url")
    return html_payloads.withColumn(
        "page", evaluate_once(markup.preprocess_html("body"))
    ).drop("body")


def each(df: DataFrame, array: Column, output_col: str) -> DataFrame:
    """Explode `array` into one row per element, as `output_col`, with a 0-based `position`."""
    return df.select("*", F.posexplode(array).alias("position", output_col))
