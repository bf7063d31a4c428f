"""Parse external price files (JSON Lines or a single JSON array) and validate each record."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions import variants
from tapehouse.functions.dates import parse_date_prefix
from tapehouse.functions.evaluation import let
from tapehouse.functions.text import WHITESPACE
from tapehouse.sources.schemas import PRICE_FIELDS

# The declared schema of a record. Fields may be missing, and unknown ones are ignored.
TEXT_FIELDS = ("date", "ticker", "run_date")
NUMERIC_FIELDS = (*PRICE_FIELDS, "volume")


def files(payloads: DataFrame) -> DataFrame:
    """Return the completed price files, with metadata parsed from their raw/<feed>/... path.

    A large file may span several rows that share a `payload_id`.
    """
    path = F.col("subject")
    file_name = F.substring_index(path, "/", -1)
    return payloads.filter(
        (F.col("kind") == "price_file") & path.endswith(".json")
    ).select(
        "payload_id",
        path.alias("path"),
        F.get(F.split(path, "/"), 1).alias("feed"),
        parse_date_prefix(F.regexp_extract(file_name, r"\d{4}-\d\d-\d\d", 0)).alias(
            "file_date"
        ),
        path.contains("/backfill/").alias("is_backfill"),
        "body",
    )


def records(price_files: DataFrame) -> DataFrame:
    """Parse the files into typed records, each with its `raw` text and an `is_corrupt` flag.

    A record is corrupt if it is not a JSON object or has a non-numeric value in a numeric field.
    An array that cannot be parsed counts as one corrupt record. NaN is read as null.
    """
    body = F.col("body")
    is_array = body.startswith("[")
    array_json = F.when(is_array, variants.without_nan(body))
    elements = F.transform("array", lambda element: F.to_json(element))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    raw_records = F.when(is_array, F.coalesce(elements, F.array(body))).otherwise(lines)
    arrays_df = variants.with_parsed_json(
        price_files, "array", variants.records(array_json)
    )
    record = let(variants.without_nan(F.col("raw")), variants.record)
    parsed_df = variants.with_parsed_json(
        arrays_df.withColumn("raw", F.explode(raw_records)), "record", record
    )
    numeric_cols = {
        name: variants.number("record", f"$.{name}") for name in NUMERIC_FIELDS
    }
    type_mismatches = [
        F.isnull(column) & F.isnotnull(variants.text("record", f"$.{name}"))
        for name, column in numeric_cols.items()
    ]
    return parsed_df.select(
        "payload_id",
        "path",
        "raw",
        reduce(
            operator.or_, type_mismatches, F.isnull(variants.fields("record"))
        ).alias("is_corrupt"),
        *[variants.text("record", f"$.{name}").alias(name) for name in TEXT_FIELDS],
        *[column.alias(name) for name, column in numeric_cols.items()],
    )


def summarize_price_files(
    price_files: DataFrame, parsed_records: DataFrame
) -> DataFrame:
    """Return each file's total, corrupt and usable record counts and its usable date range."""
    is_usable = ~F.col("is_corrupt") & F.isnotnull("ticker") & F.isnotnull("close")
    usable_date = F.when(is_usable, F.col("date"))
    file_stats = parsed_records.groupBy("payload_id").agg(
        F.count("*").alias("records"),
        F.count_if("is_corrupt").alias("corrupt"),
        F.count_if(is_usable).alias("usable"),
        F.min(usable_date).alias("first_date"),
        F.max(usable_date).alias("last_date"),
    )
    file_metadata = price_files.select(
        "payload_id", "feed", "file_date", "is_backfill"
    ).distinct()
    return file_metadata.join(file_stats, "payload_id", "left").fillna(
        0, ["records", "corrupt", "usable"]
    )
