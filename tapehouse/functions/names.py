"""Collision-free temporary column names for DataFrames with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase `name` until it matches no column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
