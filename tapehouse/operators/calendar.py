"""The date dimension and calendar-month windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import date_key

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 12, 31)


def is_in_calendar(day: Column) -> Column:
    """Check whether `day` falls within the date dimension's default range."""
    return day.between(FIRST_DAY, LAST_DAY)


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day, with its ISO week and day of week (Sunday = 1)."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofweek(day).alias("day_of_week"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    )


def split_into_month_windows(start: Column, end: Column) -> Column:
    """Split the range from `start` to `end` at month boundaries into an array of inclusive windows."""
    months = F.sequence(
        F.trunc(start, "month"), end, F.make_ym_interval(F.lit(0), F.lit(1))
    )
    return F.transform(
        months,
        lambda month: F.struct(
            F.greatest(month, start).alias("window_start"),
            F.least(F.last_day(month), end).alias("window_end"),
        ),
    )
