"""Data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns expected to uniquely identify a row in each bronze table.
BUSINESS_KEYS = {
    "bronze_prices": ("ticker", "date"),
    "bronze_companies": ("symbol", "run_date"),
    "bronze_macro": ("country", "indicator_name", "date", "run_date"),
    "bronze_news": ("article_id",),
}


def compute_quality_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and the table's row and duplicate counts.

    The table is scanned once. Counts are partially aggregated per key before the shuffle, so a
    heavily duplicated key does not cause skew.
    """
    null_count_cols = {f"_nulls_{index}": name for index, name in enumerate(df.columns)}
    counts_per_key = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        *[
            F.count_if(df[name].isNull()).alias(count_col)
            for count_col, name in null_count_cols.items()
        ],
    )
    totals = counts_per_key.agg(
        F.count("*").alias("_keys"),
        *[
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in ("_rows", *null_count_cols)
        ],
    )
    column_metrics = [
        F.struct(F.lit(name).alias("column_name"), F.col(count_col).alias("null_count"))
        for count_col, name in null_count_cols.items()
    ]
    return totals.select("_rows", "_keys", F.inline(F.array(*column_metrics))).select(
        "column_name",
        F.col("_rows").alias("total_rows"),
        "null_count",
        (F.col("_rows") - F.col("_keys")).alias("duplicate_count"),
    )
