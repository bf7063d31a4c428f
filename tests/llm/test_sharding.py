"""Tests for Hilbert sharding: curve properties, balanced row counts and file skipping."""

import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from os.path import dirname

import numpy as np
import pytest

from tapehouse.llm import queries
from tapehouse.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    assert_clashing_columns_passed_through,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples


def assert_balanced_contiguous_shards(rows, num_shards):
    sizes = [len(range(shard, len(rows), num_shards)) for shard in range(num_shards)]
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == expected_slots
    assert [row["curve_index"] for row in rows] == sorted(
        row["curve_index"] for row in rows
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def reference_quantile_bins(values, num_bins):
    """Return each value's equal-frequency bin, using the middle bin if it fills several."""
    non_null_values = sorted(value for value in values if value is not None)

    def find_bin(value):
        ranks = bisect_left(non_null_values, value), bisect_right(
            non_null_values, value
        )
        start, end = (rank * num_bins // len(non_null_values) for rank in ranks)
        return (
            (start + end - 1) // 2
            if end > start
            else find_bin(non_null_values[bisect_right(non_null_values, value)])
        )

    return [0 if value is None else find_bin(value) for value in values]


def test_shards_match_reference_implementation(spark):
    rng = random.Random(0)
    sources = rng.choices([None, "hot", "hot", "hot", *"abcdefxyz"], k=203)
    lengths = [int(rng.lognormvariate(3, 2)) for _ in sources]
    input_df = spark.createDataFrame(
        [*zip(range(203), sources, lengths)], ["id", "source", "length"]
    )
    sharded_df = assign_hilbert_shards(input_df, ["source", "length"], shards=5, bits=3)

    curve_indices = hilbert_index(
        np.array(
            [reference_quantile_bins(sources, 8), reference_quantile_bins(lengths, 8)]
        ),
        3,
    )
    assert collect_sorted_tuples(sharded_df, "id", "curve_index") == list(
        enumerate(curve_indices)
    )
    expected_shards = np.array_split(sorted(curve_indices), 5)
    assert collect_sorted_tuples(sharded_df, "shard", "slot", "curve_index") == [
        (shard, slot, index)
        for shard, indices in enumerate(expected_shards)
        for slot, index in enumerate(indices)
    ]


def test_every_sample_document_has_one_slot(spark, sample_dir, sample_documents):
    rows = collect_rows(queries.document_shards(spark, sample_dir))
    assert_balanced_contiguous_shards(rows, 8)
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("rows", None)}


@pytest.mark.parametrize("count", [0, 3, 45])
def test_edge_case_and_duplicate_rows_are_sharded_evenly(spark, count):
    rows = [
        (None, None, None),
        (1, "", "é"),
        (2, random_text(2, 200_000), "b"),
        *[(3, "x", "hot")] * 42,
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows[:count]), "shard", "slot", "curve_index"
    )
    sharded_rows = collect_rows(
        assign_hilbert_shards(docs_df, ["source", "n_chars"], 8)
    )
    assert_balanced_contiguous_shards(sharded_rows, 8)
    assert Counter(
        (r["doc_id"], r["text"], r["source"]) for r in sharded_rows
    ) == Counter(rows[:count])
    if count:
        assert_clashing_columns_passed_through(sharded_rows)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid_df = spark.range(4_096).selectExpr(
        "id",
        "exp(id % 64) AS price",
        "date_add(DATE '2026-01-01', int(id / 64)) AS day",
    )
    sharded_df = assign_hilbert_shards(grid_df, ["price", "day"], 4)
    written_df = write_shards(sharded_df, f"{tmp_path}/shards", rows_per_run=256)
    manifest = collect_rows(build_shard_manifest(written_df, ["price", "day"]))
    # Sum per run directory, because a run that crosses a task boundary is written as two files.
    run_row_counts = Counter()
    for file in manifest:
        run_row_counts[dirname(file["file"])] += file["rows"]
    assert list(run_row_counts.values()) == [256] * 16
    for column in ("price", "day"):
        filter_value = manifest[0][f"min_{column}"]
        matching_files = [
            file
            for file in manifest
            if file[f"min_{column}"] <= filter_value <= file[f"max_{column}"]
        ]
        assert len({dirname(file["file"]) for file in matching_files}) == 4
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), "id"
    ) == collect_sorted_tuples(grid_df, "id")
