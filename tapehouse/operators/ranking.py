"""Skew-resistant deduplication, top-N and row numbering that never send a large group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.names import unique_column_name
from tapehouse.operators.joins import spread_join
from tapehouse.sources.files import checkpoint_to_storage

SortOrder = Sequence[Column | str]

# Largest rank limit for which Spark applies a per-task group limit before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_N_SLICES = 128
# Maximum group size to sort and number in a single task.
MAX_GROUP_ROWS = 50_000
# Number of hash buckets per period. Rows are counted per bucket, and buckets are grouped into slices.
_CELLS_PER_PERIOD = 1_024


def keep_first(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Keep the first row per key in `order`. Unlike `dropDuplicates`, this is deterministic."""
    rank_col = unique_column_name(rows, "_rank")
    return top_n_per_key(rows, keys, order, 1, rank_col).drop(rank_col)


def keep_first_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    period: Column,
    rows_per_slice: int,
) -> DataFrame:
    """Deduplicate like `keep_first`, partitioned so that writing by `period` needs no second shuffle.

    `period` is a day or month determined by the keys. Each period is hash-partitioned by key into
    slices of about `rows_per_slice` rows, and each slice goes to one task. Sizing the slices runs
    an eager count that collects one row per period to the driver. If a hot key could overflow a
    slice, the rows are deduplicated first with a per-task limit, at the cost of an extra shuffle.
    """
    period_col, bucket_col, slice_col = (
        unique_column_name(rows, name) for name in ("_period", "_cell", "_slice")
    )
    bucketed = rows.withColumns(
        {
            period_col: F.xxhash64(period),
            bucket_col: F.pmod(F.hash(*keys), F.lit(_CELLS_PER_PERIOD)),
        }
    )
    bucket_counts = bucketed.groupBy(period_col, bucket_col).count()
    period_sizes = (
        bucket_counts.groupBy(period_col).agg(F.sum("count"), F.max("count")).collect()
    )
    if any(max_bucket_rows > rows_per_slice for _, _, max_bucket_rows in period_sizes):
        bucketed = keep_first(bucketed, keys, order)

    slice_counts = {
        key: math.ceil(count / rows_per_slice)
        for key, count, _ in period_sizes
        if count > rows_per_slice
    }
    num_slices = F.lit(1)
    if slice_counts:
        slice_count_map = F.map_from_arrays(
            F.lit(list(slice_counts)), F.lit(list(slice_counts.values()))
        )
        num_slices = F.coalesce(
            F.try_element_at(slice_count_map, period_col), num_slices
        )
    sliced = bucketed.withColumn(
        slice_col, F.hash(period_col, F.col(bucket_col) % num_slices)
    ).drop(period_col, bucket_col)

    # Slices are assigned to partitions by hash, so over-provision partitions to limit collisions.
    num_partitions = 2 * sum(count for _, count, _ in period_sizes) // rows_per_slice
    use_default = num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = (
        sliced.repartition(slice_col)
        if use_default
        else sliced.repartition(num_partitions, slice_col)
    )
    return keep_first(repartitioned, [slice_col, *keys], order).drop(slice_col)


def latest_arrival_order(rows: DataFrame) -> SortOrder:
    """Return the newest-first ingestion order: `run_date`, then `line_id` if present, descending."""
    return [F.desc(name) for name in earliest_arrival_order(rows)]


def earliest_arrival_order(rows: DataFrame) -> SortOrder:
    """Return the oldest-first ingestion order: `run_date`, then `line_id` for bronze lines."""
    return [name for name in ("run_date", "line_id") if name in rows.columns]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in column `name`.

    Each task emits at most `n` rows per key, so a hot key is never shuffled whole to one task.
    If `n` exceeds Spark's threshold for that optimization, each key is salted and the top `n`
    rows are first computed per salt value.
    """
    if n > int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted = rows.withColumn("_slice", F.spark_partition_id() % _TOP_N_SLICES)
        rows = _with_row_number(salted, [*keys, "_slice"], order, name).filter(
            F.col(name) <= n
        )
        rows = rows.drop("_slice", name)
    return _with_row_number(rows, keys, order, name).filter(F.col(name) <= n)


def add_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 1-based bigint row number over all rows in `order`, computed in parallel.

    Rows are range-partitioned, then sorted and numbered within each partition; per-partition
    counts give the offsets. The checkpoint fixes the sampled range boundaries, which could
    change on recomputation.
    """
    sorted_rows = checkpoint_to_storage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += count
    row_number = F.col("_id") + F.get(F.lit(offsets), "_range")
    return sorted_rows.withColumn(name, row_number).drop("_range", "_id")


def add_row_number_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number in `order` within each non-null key, for groups of any size.

    A plain window is used if no group exceeds `MAX_GROUP_ROWS`. Otherwise, rows are numbered
    globally and then offset by each key's first row number.
    """
    if rows.groupBy(*keys).count().filter(F.col("count") > MAX_GROUP_ROWS).isEmpty():
        return _with_row_number(rows, keys, order, name)
    # A checkpointed unique ID breaks ties, so even identical rows can be split across partitions.
    with_row_id = checkpoint_to_storage(
        rows.withColumn("_serial", F.monotonically_increasing_id())
    )
    numbered = add_global_row_number(with_row_id, [*keys, *order, "_serial"], name)
    key_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_first"))
    return spread_join(numbered, key_offsets, keys).select(
        *rows.columns, (F.col(name) - F.col("_first") + 1).cast("int").alias(name)
    )


def collect_in_order(value: Column, *order: Column | str) -> Column:
    """Aggregate `value` into an array sorted by ascending `order`. Use on bounded groups only."""
    entries = F.collect_list(F.struct(*order, value.alias("value")))
    return F.sort_array(entries)["value"]


def _with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    return rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
