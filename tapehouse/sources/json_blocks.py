"""Read JSON files of any size in blocks, and find a record boundary in each block.

A task that starts mid-file does not know its nesting depth or whether it is inside a string. The
first pass therefore computes each block's quote parity and its depth change for both cases.
Cumulative sums over these statistics give the parser state at the start of every block, which
lets a second pass identify the commas that separate records.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import evaluate_once
from tapehouse.session import temporary_setting
from tapehouse.sources.tables import materialized

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEY = ["file_id", "place"]
BLOCK_BYTES = 2**18

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "32",
    "parquet.enable.dictionary": "false",
}
# Size of the UTF-8 byte order mark (BOM), which Spark's line reader strips.
_MARK_BYTES = 3
_DEPTH_DELTAS = np.zeros(256, np.int8)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Recursively list matching files with their `file_id`, `url`, `size` and `modified` time."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob, recursiveFileLookup=True
    )
    return reader.load(folder).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("url"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def read_blocks(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read files as binary `content` blocks, ordered by `place` within each `file_id`.

    Every block except a file's last ends with a comma. Each row includes the parser state at the
    start of the block (`starts_quoted`, `depth`) and the file's `first_byte` and `is_balanced` flag.
    """
    fragments = spark.read.text(
        folder, lineSep=",", pathGlobFilter=glob, recursiveFileLookup=True
    )
    keyed_fragments = fragments.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    packed_blocks = keyed_fragments.mapInArrow(
        _pack_blocks,
        "file_id long, split long, number long, content binary, "
        "quotes long, rise_if_plain long, rise_if_quoted long",
    )
    blocks = materialize_in_small_batches(
        packed_blocks.withColumn("place", F.struct("split", "number"))
    )
    states, _ = materialized(
        _compute_block_start_states(blocks, list_files(spark, folder, glob))
    )
    return blocks.join(states, BLOCK_KEY).select(
        *states.drop("length").columns,
        F.substring("content", 1, "length").alias("content"),
    )


def with_record_boundaries(blocks: DataFrame, record_depth: int) -> DataFrame:
    """Add `cut`, the offset of each block's first comma nested no deeper than `record_depth`.

    `cut_depth` is the depth of that comma. Records at depth 2 are nested in a field of the
    top-level object, which opens with a prefix such as `"features": [`. `head` holds the last such
    prefix before the boundary, and `last_head` holds the last one in the block.
    """
    fields_ddl = "cut int, cut_depth long, head binary, last_head binary"
    boundary_type = pa.struct(
        {
            "cut": pa.int32(),
            "cut_depth": pa.int64(),
            "head": pa.binary(),
            "last_head": pa.binary(),
        }
    )

    @F.arrow_udf(f"struct<{fields_ddl}>")
    def find_boundaries(
        contents: pa.Array, starts_quoted: pa.Array, depths: pa.Array
    ) -> pa.Array:
        rows = zip(contents.to_pylist(), starts_quoted.to_pylist(), depths.to_pylist())
        return pa.array(
            [_find_record_boundary(*row, record_depth) for row in rows], boundary_type
        )

    boundaries = blocks.withColumn(
        "found", evaluate_once(find_boundaries("content", "starts_quoted", "depth"))
    )
    return boundaries.select(*blocks.columns, "found.*")


def materialize_in_small_batches(blocks: DataFrame) -> DataFrame:
    """Materialize block-sized rows with small Arrow batches and row groups to limit memory use.

    Spark reads Parquet in batches of thousands of rows, but a batch never spans row groups.
    """
    with temporary_setting(
        blocks.sparkSession, _ARROW_BATCH_BYTES_CONF, str(8 * BLOCK_BYTES)
    ):
        return materialized(blocks, _SMALL_ROW_GROUP_OPTIONS)[0]


def _compute_block_start_states(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the parser state at the start of each block.

    The per-file window stays small because it holds only a few numbers per block.
    """
    file_window = Window.partitionBy("file_id")

    def sum_preceding(column: Column | str) -> Column:
        preceding_window = file_window.orderBy("place").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.zeroifnull(F.sum(column).over(preceding_window))

    depth_delta = F.when(F.col("starts_quoted"), F.col("rise_if_quoted")).otherwise(
        F.col("rise_if_plain")
    )
    block_stats = (
        blocks.withColumn("length", F.octet_length("content"))
        .withColumn("first_byte", F.substring("content", 1, 1))
        .join(files.select("file_id", "size"), "file_id")
        .withColumn("starts_quoted", sum_preceding("quotes") % 2 == 1)
        .withColumn("rise", depth_delta)
    )
    # The reader does not report a trailing comma, so infer it from the file size.
    ends_with_comma = (F.col("size") - F.sum("length").over(file_window)).isin(
        0, _MARK_BYTES
    )
    has_extra_comma = (
        F.col("place") == F.max("place").over(file_window)
    ) & ~ends_with_comma
    is_balanced = (F.sum("rise").over(file_window) == 0) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    return block_stats.select(
        *BLOCK_KEY,
        (F.col("length") - has_extra_comma.cast("int")).alias("length"),
        F.min_by("first_byte", "place").over(file_window).alias("first_byte"),
        "starts_quoted",
        sum_preceding("rise").alias("depth"),
        is_balanced.alias("is_balanced"),
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's fragments into blocks, with their quote parity and depth changes."""
    block_count = 0
    for batch in batches:
        file_ids = batch["file_id"].to_numpy()
        splits = batch["split"].to_numpy()
        block_ids = (
            np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1) // BLOCK_BYTES
        )
        is_boundary = (
            (file_ids[1:] != file_ids[:-1])
            | (np.diff(splits) != 0)
            | (np.diff(block_ids) != 0)
        )
        blocks = []
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            fragments = pa.ListArray.from_arrays([start, end], batch["value"])
            content = pc.binary_join(fragments, pa.scalar(b","))[0].as_py() + b","
            codes = np.frombuffer(content, np.uint8)
            quote_mask = _compute_quote_mask(codes)
            depth_deltas = _DEPTH_DELTAS[codes]
            blocks.append(
                {
                    "file_id": int(file_ids[start]),
                    "split": int(splits[start]),
                    "number": block_count + len(blocks),
                    "content": content,
                    "quotes": int(quote_mask[-1]),
                    "rise_if_plain": int(depth_deltas[~quote_mask].sum()),
                    "rise_if_quoted": int(depth_deltas[quote_mask].sum()),
                }
            )
        block_count += len(blocks)
        yield pa.RecordBatch.from_pylist(blocks)


def _compute_quote_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which the running count of unescaped quotes is odd.

    A quote is escaped if it follows an odd number of consecutive backslashes.
    """
    is_quote = codes == ord('"')
    backslashes = np.flatnonzero(codes[:-1] == ord("\\"))
    is_run_start = np.diff(backslashes, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, backslashes, 0))
    is_quote[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    return np.logical_xor.accumulate(is_quote)


def _find_record_boundary(
    content: bytes, starts_quoted: bool, depth: int, record_depth: int
) -> tuple:
    codes = np.frombuffer(content, np.uint8)
    is_delimiter = (_DEPTH_DELTAS[codes] != 0) | (codes == ord(","))
    delimiter_offsets = np.flatnonzero(
        is_delimiter & (_compute_quote_mask(codes) == starts_quoted)
    )
    depth_deltas = _DEPTH_DELTAS[codes[delimiter_offsets]]
    depths = depth + np.cumsum(depth_deltas, dtype=np.int64)
    field_starts = np.flatnonzero(
        (depth_deltas == 1) & (depths == 2) & (record_depth == 2)
    )

    def get_last_prefix(indices: np.ndarray) -> bytes | None:
        if not len(indices):
            return None
        end = delimiter_offsets[indices[-1]] + 1
        if indices[-1] == 0 and starts_quoted:
            # The key began in an earlier block, so it contains a comma and is not a target field.
            return b'"":' + content[end - 1 : end]
        return content[
            delimiter_offsets[indices[-1] - 1] + 1 if indices[-1] else 0 : end
        ]

    boundaries = np.flatnonzero((depth_deltas == 0) & (depths <= record_depth))
    if not len(boundaries):
        return None, None, None, get_last_prefix(field_starts)
    boundary = boundaries[0]
    return (
        int(delimiter_offsets[boundary]),
        int(depths[boundary]),
        get_last_prefix(field_starts[field_starts < boundary]),
        get_last_prefix(field_starts),
    )
