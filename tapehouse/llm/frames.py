"""Shared DataFrame utilities for corpus operators: document keys, Arrow batching and sampling."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.functions.evaluation import evaluate_once
from tapehouse.functions.names import unique_column_name

# Composite document key used in intermediate tables: the document id and a hash of its text.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]
DOC_KEY_SCHEMA = "doc_key long, text_key long"

_MAX_ID = 2**63 - 1
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 * 2**20
# Sized so that the per-character arrays for one slice fit in the CPU cache.
_SLICE_BYTES = 2**17
_SAMPLE_SCALE = 2**62


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def key_columns(*context_cols: str) -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`.

    `context_cols` are additional columns that affect a document's results. They are hashed
    together with the text.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_key"),
        F.xxhash64(sanitize_text(), *context_cols).alias("text_key"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOC_KEY_COLUMNS` and the sanitized, non-null `text` of each document."""
    return documents.select(*key_columns(), sanitize_text().alias("text"))


def join_findings(
    documents: DataFrame, results_df: DataFrame, *context_cols: str
) -> DataFrame:
    """Left join `results_df`, which must have at most one row per document key, to `documents`.

    The join key is computed before the join, so the text is shuffled only if used downstream.
    """
    join_keys = [unique_column_name(documents, name) for name in DOC_KEY_COLUMNS]
    result_cols = [name for name in results_df.columns if name not in DOC_KEY_COLUMNS]
    keyed_df = documents.withColumns(
        dict(zip(join_keys, key_columns(*context_cols)))
    ).drop(*result_cols)
    renamed_df = results_df.withColumnsRenamed(dict(zip(DOC_KEY_COLUMNS, join_keys)))
    return keyed_df.join(renamed_df, join_keys, "left").drop(*join_keys)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of later filters."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, evaluate_once(struct))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, avoiding a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `hash_cols`, or all rows if within that limit."""
    row_hash = F.pmod(F.xxhash64(*hash_cols), F.lit(_SAMPLE_SCALE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.where(row_hash < int(fraction * _SAMPLE_SCALE))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, as the default suits rows much smaller than documents.

    The setting is not restored because DataFrames are evaluated lazily. It does not affect results.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(_ARROW_BATCH_BYTES_KEY)) > _MAX_ARROW_BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_MAX_ARROW_BATCH_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `_SLICE_BYTES`. A single large text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence[Any]], schema: str
) -> DataFrame:
    """Map `func` over small batches with a `text` column. It must return the `schema` columns."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[text_slice])), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def lists_by_row(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
