"""Shard data along a Hilbert curve so that filters on any metadata column can skip files.

Each dimension is quantised into equal-frequency cells. Rows are sorted by their cell's Hilbert
index and split into contiguous ranges. The curve is continuous, so each range covers a compact
region and has tight min/max bounds in every dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.names import unique_column_name
from tapehouse.sources.tables import materialized

_MAX_BITS = 16
# monotonically_increasing_id() reserves an ID range of this size for each partition.
_IDS_PER_PARTITION = 2**33


def assign_hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Add each row's `curve_index`, zero-based `shard` and zero-based `slot` within the shard.

    `dimensions` are string, numeric, date or time columns, each quantised to 2**`bits` cells.
    Shard row counts differ by at most one. Nulls go to the first cell. Rows within a cell are
    ordered by a hash of all columns and may be split at any point, so neither a dominant value nor
    duplicate rows skew a shard or task. With fewer rows than shards, the last shards are empty.
    Existing columns pass through, except that any named like the three outputs are overwritten.
    """
    if (
        shards < 1
        or not 1 <= bits <= _MAX_BITS
        or not 1 <= bits * len(dimensions) <= 62
    ):
        raise ValueError(
            "Needs a shard, a dimension, 1 to 16 bits each and at most 62 in all"
        )
    boundaries = _compute_quantile_boundaries(df, dimensions, 2**bits)

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack(list(map(_cells, columns, boundaries))), bits)
        )

    numbered_df, row_count = _number_along_curve(
        df, curve_index(*dimensions), bits * len(dimensions)
    )
    # Distribute the remainder by giving each of the first shards one extra row.
    base_size, remainder = divmod(row_count, shards)
    in_larger_shard = F.col("slot") < remainder * (base_size + 1)
    position = F.when(in_larger_shard, F.col("slot")).otherwise(
        F.col("slot") - remainder
    )
    shard_size = F.when(in_larger_shard, base_size + 1).otherwise(base_size)
    shard = F.call_function("div", position, shard_size).cast("int")
    return numbered_df.withColumns({"shard": shard, "slot": position % shard_size})


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_run: int = 250_000
) -> DataFrame:
    """Write `assign_hilbert_shards` output to a new directory without a shuffle and read it back.

    Parquet files are partitioned as `shard=<n>/run=<m>`, where each run holds up to
    `rows_per_run` consecutive slots.
    """
    run_col = unique_column_name(sharded_df, "run")
    output_df = sharded_df.withColumn(run_col, F.floor(F.col("slot") / rows_per_run))
    writer = output_df.sortWithinPartitions("shard", run_col, "slot").write.partitionBy(
        "shard", run_col
    )
    writer.parquet(path, compression="zstd")
    return (
        sharded_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .drop(run_col)
    )


def build_shard_manifest(written_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the `shard`, row count (`rows`) and min/max stats of each `file` from `write_shards`.

    The stats support file skipping and are named `min_<dimension>` and `max_<dimension>`.
    """
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    by_file = written_df.withColumn("file", F.input_file_name()).groupBy(
        "file", "shard"
    )
    return by_file.agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one row of coordinates per dimension.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index


def _cells(values: pa.Array, cuts: pa.Table) -> np.ndarray:
    """Map each value to its quantile cell, using the middle cell if it spans several."""
    midpoints = (
        np.floor(cuts["start"].to_numpy()) + np.floor(cuts["end"].to_numpy()) - 1
    ) // 2
    cut_indices = np.searchsorted(
        cuts["value"].to_numpy(), values.drop_null().to_numpy(zero_copy_only=False)
    )
    cells = np.zeros(len(values), np.int64)
    cells[values.is_valid().to_numpy(zero_copy_only=False)] = midpoints[cut_indices]
    return cells


def _compute_quantile_boundaries(
    df: DataFrame, dimensions: Sequence[str], num_cells: int
) -> list[pa.Table]:
    """Return the boundaries that split each dimension into `num_cells` equal-frequency cells."""
    names = [f"value_{i}" for i in range(len(dimensions))]
    counts_df, _ = materialized(
        df.select(*dimensions).toDF(*names).groupBy(names).count()
    )
    return [
        _weighted_quantiles(
            counts_df.select(name, "count").filter(F.isnotnull(name)), num_cells
        )
        for name in names
    ]


def _weighted_quantiles(weighted_df: DataFrame, num_bins: int) -> pa.Table:
    """Compute exact quantiles that split (value, weight) rows into `num_bins` equal-weight bins.

    Returns each `value` at which a bin ends, in sorted order, with the `start` and `end` of its
    cumulative weight range measured in bins.
    """
    weights_df = (
        weighted_df.toDF("value", "weight")
        .groupBy("value")
        .agg(F.sum("weight").alias("weight"))
    )
    partitioned_df, _ = materialized(
        weights_df.repartitionByRange("value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    offset, total = _partition_offset_and_total(
        partitioned_df.groupBy("range").agg(F.sum("weight")), F.col("range")
    )
    cumulative = offset + F.sum("weight").over(
        Window.partitionBy("range").orderBy("value")
    )
    start, end = (
        bound / max(total, 1) * num_bins
        for bound in (cumulative - F.col("weight"), cumulative)
    )
    intervals_df = partitioned_df.select(
        "value", start.alias("start"), end.alias("end")
    )
    return (
        intervals_df.filter(F.floor("end") > F.floor("start")).toArrow().sort_by("end")
    )


def _number_along_curve(
    df: DataFrame, curve_index: Column, curve_bits: int
) -> tuple[DataFrame, int]:
    """Add `curve_index` and a global row number in curve order (`slot`); also return the row count.

    Large rows cluster along the curve, so partitions are balanced by bytes rather than row count.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_col = unique_column_name(df, "key")
    size_col = unique_column_name(df, "size")
    serialized_row = F.struct("*").cast("string")
    tiebreaker = F.shiftrightunsigned(F.xxhash64(serialized_row), curve_bits + 1)
    keyed_df = df.withColumns(
        {
            "curve_index": curve_index,
            key_col: F.shiftleft(curve_index, 63 - curve_bits).bitwiseOR(tiebreaker),
            size_col: F.octet_length(serialized_row),
        }
    )
    boundaries = _weighted_quantiles(keyed_df.select(key_col, size_col), num_partitions)

    @F.arrow_udf("int")
    def assign_partition(keys: pa.Array, salts: pa.Array) -> pa.Array:
        upper_bounds = boundaries.take(
            np.searchsorted(boundaries["value"].to_numpy(), keys.to_numpy())
        )
        value, start, end = (column.to_numpy() for column in upper_bounds.columns)
        position = start + (value == keys.to_numpy()) * salts.to_numpy() * (end - start)
        return pa.array(np.minimum(position, num_partitions - 1).astype(np.int32))

    # Salt by input partition to spread identical rows that span several output partitions.
    salt = F.xxhash64(F.spark_partition_id()) / 2.0**64 + 0.5
    partitioned_df, _ = materialized(
        keyed_df.withColumn("shard", assign_partition(key_col, salt))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions(key_col)
        .withColumn("slot", F.monotonically_increasing_id() % _IDS_PER_PARTITION)
        .drop(key_col, size_col)
    )
    offset, total = _partition_offset_and_total(
        partitioned_df.groupBy("shard").count(), F.col("shard")
    )
    return partitioned_df.withColumn("slot", offset + F.col("slot")), total


def _partition_offset_and_total(
    sizes_df: DataFrame, partition_id: Column
) -> tuple[Column, int]:
    """Return the offset of `partition_id` and the total, given one (id, size) row per partition."""
    size_by_partition = dict(sizes_df.collect())
    sizes = [
        size_by_partition.get(i, 0)
        for i in range(max(size_by_partition, default=0) + 1)
    ]
    offsets = np.cumsum([0, *sizes]).tolist()
    return F.get(F.lit(offsets), partition_id), offsets[-1]
