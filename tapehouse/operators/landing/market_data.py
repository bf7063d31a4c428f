"""Parse price bars and macro data points from provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import markup, variants
from tapehouse.functions.dates import epoch_seconds_to_date, parse_date_prefix
from tapehouse.functions.text import empty_if_null
from tapehouse.operators.lookups import labels
from tapehouse.operators.payloads import (
    documents,
    each,
    explode_json_records,
    extract_html_pages,
)

# Maps bar columns to field names in the local exchange's chart responses.
CHART_ARRAY_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}
# Maps bar columns to field names in the global provider's wide-format responses.
QUOTE_FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
# Column values that identify the central bank's base rate as a macro indicator.
BASE_RATE_INDICATOR = {
    "country": "KZ",
    "indicator_code": "NBK.BASE.RATE",
    "indicator_name": "interest_rate",
}

_FETCH_COLUMNS = ["run_date", "fetched_at"]


def parse_local_bars(payloads: DataFrame) -> DataFrame:
    """Parse chart responses into one bar per timestamp.

    A response is dropped entirely if any value array is shorter than its timestamp array.
    """
    array_fields = {"time": "t", **CHART_ARRAY_FIELDS}
    fields_ddl = ", ".join(f"{key}: array<variant>" for key in array_fields.values())
    charts = (
        documents(
            payloads,
            "chart",
            variants.document("body", f"struct<s: string, {fields_ddl}>"),
        )
        .filter(F.col("doc.s") == "ok")
        .withColumns({name: F.col("doc")[key] for name, key in array_fields.items()})
    )
    min_array_size = F.least(
        *[F.zeroifnull(F.array_size(name)) for name in CHART_ARRAY_FIELDS]
    )
    timestamp_count = F.array_size("time")
    zipped = F.when(
        min_array_size >= timestamp_count,
        F.slice(F.arrays_zip(*array_fields), 1, timestamp_count),
    )
    bars = each(charts, zipped, "bar").select(
        "payload_id",
        "position",
        F.col("subject").alias("ticker"),
        epoch_seconds_to_date(variants.number("bar.time")).alias("date"),
        *[variants.number(f"bar.{name}").alias(name) for name in CHART_ARRAY_FIELDS],
        F.lit("KZT").alias("currency"),
        *_FETCH_COLUMNS,
    )
    return _cast_volume_to_bigint(bars)


def parse_global_bars(payloads: DataFrame) -> DataFrame:
    """Parse each wide-format response into one bar per ticker and date, skipping all-null bars."""
    schema = "struct<columns: array<array<string>>, index: array<variant>, data: array<variant>>"
    wide_rows = documents(payloads, "quotes", variants.document("body", schema)).select(
        "payload_id",
        *_FETCH_COLUMNS,
        F.col("doc.columns").alias("heading"),
        F.inline(
            F.arrays_zip(
                F.col("doc.index").alias("entry"), F.col("doc.data").alias("row")
            )
        ),
    )
    cells = wide_rows.select(
        "payload_id",
        *_FETCH_COLUMNS,
        variants.text("entry").alias("entry"),
        F.explode(F.arrays_zip("heading", variants.items("row").alias("value"))).alias(
            "cell"
        ),
    ).withColumns(
        {
            "ticker": F.get("cell.heading", 0),
            "field": F.get("cell.heading", 1),
            "value": variants.number("cell.value"),
        }
    )
    pivot_exprs = [
        F.max(F.when(F.col("field") == field, F.col("value"))).alias(name)
        for name, field in QUOTE_FIELDS.items()
    ]
    bars = (
        cells.dropna(subset=["entry", "ticker", "value"])
        .groupBy("payload_id", *_FETCH_COLUMNS, "entry", "ticker")
        .agg(*pivot_exprs)
        .withColumn("date", parse_date_prefix("entry"))
        .select("payload_id", "ticker", "date", *QUOTE_FIELDS, *_FETCH_COLUMNS)
    )
    return _cast_volume_to_bigint(bars)


def parse_macro_points(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Parse indicator pages into one data point per record, enriched with the indicator name."""
    page_records = variants.items(variants.record(F.col("body")), "$[1]")
    indicator_names = labels(lookups, "indicator", "indicator_code", "indicator_name")
    country = F.when(
        F.isnotnull(variants.fields("record", "$.country")),
        variants.text("record", "$.country.id"),
    ).otherwise(variants.text("record", "$.countryiso3code"))
    return (
        explode_json_records(payloads, "macro_page", page_records, "record")
        .withColumnRenamed("subject", "indicator_code")
        .join(indicator_names, "indicator_code", "left")
        .select(
            "payload_id",
            "position",
            empty_if_null(country).alias("country"),
            "indicator_code",
            "indicator_name",
            variants.text("record", "$.date").alias("date"),
            variants.number("record", "$.value").alias("value"),
            *_FETCH_COLUMNS,
        )
    )


def policy_rates(payloads: DataFrame) -> DataFrame:
    """Parse each page's year-end base rate: that year's latest decision in the first table."""
    table = markup.first("page", markup.build_selector("table"))
    cell_texts = F.transform(
        markup.find_elements(table, markup.build_selector("td|th")),
        lambda cell: F.replace(markup.text(cell), F.lit("\xa0")),
    )
    pages = extract_html_pages(payloads, "rate_table").withColumn(
        "cells", F.array_remove(cell_texts, "")
    )
    decisions = F.filter(
        F.transform("cells", _parse_rate_decision),
        lambda decision: F.isnotnull(decision["value"])
        & (F.year(decision["decision_date"]) == F.col("subject").try_cast("int")),
    )
    latest_decision = F.slice(F.sort_array(decisions, asc=False), 1, 1)
    return pages.select("*", F.inline(latest_decision)).select(
        "payload_id",
        *[F.lit(value).alias(name) for name, value in BASE_RATE_INDICATOR.items()],
        F.col("subject").alias("date"),
        "value",
        "decision_date",
        *_FETCH_COLUMNS,
    )


def _parse_rate_decision(cell: Column, index: Column) -> Column:
    """Parse a cell as a date and the next as a rate, into a struct that sorts by date, then index."""
    decision_date = F.try_to_date(
        F.regexp_extract(cell, r"\A\d\d\.\d\d\.\d{4}\z", 0), "dd.MM.yyyy"
    )
    rate = F.regexp_extract(F.get("cells", index + 1), r"\A\d+[.,]\d+\z", 0)
    return F.struct(
        decision_date.alias("decision_date"),
        index.alias("place"),
        F.translate(rate, ",", ".").try_cast("double").alias("value"),
    )


def _cast_volume_to_bigint(bars: DataFrame) -> DataFrame:
    return bars.withColumn("volume", F.col("volume").try_cast("bigint"))
