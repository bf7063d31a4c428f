"""Join helpers that handle data skew and reduce shuffle volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key holds
# less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
MAX_SLICES = 1_000
ROWS_PER_SLICE = 100_000
# At eight bytes each, this many key hashes are safe to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def spread_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    rows_per_slice: int | None = None,
    counted: str | None = None,
    at_most: int | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Run a salted inner, left, semi or anti equi-join where only `many` may have hot keys.

    Each hot key's rows are split into salt buckets (slices) by the `spread_by` column, or by
    partition ID if it is unset. Only the hot keys' rows in `few` are replicated to every bucket.
    AQE cannot handle this skew when `few` is an aggregate already partitioned by the join keys.

    Lower `rows_per_slice` for joins with high fan-out. If `few` is a persisted table with one row
    per key and a column holding that key's row count in `many`, pass the column name as `counted`
    to save a scan; it is read eagerly. Salting is skipped if that column shows no hot keys, or if
    `at_most`, an upper bound on the row count of `many`, fits in one bucket. Set `shuffled` to
    force a sort-merge join regardless of Spark's size estimates.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return left.join(right.hint("merge") if shuffled else right, list(on), how)

    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    if at_most is not None and at_most <= rows_per_slice:
        return join(many, few, keys)
    few = few.withColumns(
        {key: F.col(key).cast(many.schema[key].dataType) for key in keys}
    )
    # Identify hot keys by hash, which keeps the lookup compact and also handles null keys.
    hashed_dfs = [df.withColumn("_key", F.xxhash64(*keys)) for df in (many, few)]
    if counted:
        key_counts = few.select(F.xxhash64(*keys), counted).toDF("_key", "count")
        slices_by_key = dict(_find_hot_keys(key_counts, rows_per_slice).collect())
        if not slices_by_key:
            return join(many, few, keys)
        many, few = (
            df.withColumn("_slices", _look_up_slice_count(slices_by_key))
            for df in hashed_dfs
        )
    else:
        hot_keys = F.broadcast(
            _find_hot_keys(hashed_dfs[0].groupBy("_key").count(), rows_per_slice)
        )
        many, few = (df.join(hot_keys, "_key", "left") for df in hashed_dfs)
    slice_count = F.coalesce("_slices", F.lit(1))
    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    salted_df = many.withColumn("_slice", F.pmod(salt_source, slice_count))
    replicated_df = few.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), slice_count - 1))
    )
    return join(salted_df, replicated_df, [*keys, "_slice"]).drop(
        "_key", "_slices", "_slice"
    )


def _find_hot_keys(key_counts: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the top keys exceeding `rows_per_slice`, with their salt bucket count in `_slices`."""
    slice_count = F.least(F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SLICES))
    return (
        key_counts.filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", slice_count.alias("_slices"))
    )


def _look_up_slice_count(slices_by_key: dict[int, int]) -> Column:
    """Return the salt bucket count for a row's `_key`, or null if it is not a hot key.

    The `isin` check lets all other rows skip the map lookup.
    """
    hot_keys = list(slices_by_key)
    slice_counts = list(slices_by_key.values())
    key = F.col("_key")
    return F.when(
        key.isin(hot_keys), F.map_from_arrays(F.lit(hot_keys), F.lit(slice_counts))[key]
    )


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in `lookup_df` to reduce a downstream shuffle.

    This is only an optimization: hash collisions may let unmatched rows through, and nothing is
    filtered if `lookup_df` has more than `MAX_BROADCAST_KEYS` rows.
    """
    key_hashes = lookup_df.select(F.xxhash64(*keys).alias("_wanted"))
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """Add a `version` struct with the key's latest version effective on or before the row's date.

    Both sides are unioned and forward-filled per key, which avoids the fan-out of a range join.
    Each side should have one row per key and date, so the date range bounds each window partition.
    Rows dated before their key's first version are dropped.
    """
    changes = versions.select(
        key, F.col(valid_from).alias(date_col), F.struct("*").alias("version")
    )
    timeline = rows.withColumn("_asks", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "version", F.last("version", ignorenulls=True).over(fill_window)
        )
        .filter(F.col("_asks") & F.col("version").isNotNull())
        .drop("_asks")
    )


def exclude_existing_keys(
    incoming_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not already in the target table.

    The target is first semi-joined to the incoming keys. If the batch is small enough to
    broadcast, a large target is only scanned; a direct anti-join would always shuffle it.
    """
    keys = list(keys)
    existing_keys = target_df.select(keys).join(
        incoming_df.select(keys), keys, "left_semi"
    )
    return incoming_df.join(existing_keys, keys, "left_anti")
