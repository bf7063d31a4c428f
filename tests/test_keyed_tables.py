"""Tests for keyed tables: row-level correctness and the files they read and write."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapehouse.sources import keyed, schemas, sieve
from tapehouse.sources.files import Location
from tapehouse.sources.keyed import KeyedTable
from tests.support import (
    NO_BROADCAST_CONF,
    list_table_files,
    physical_plan,
    get_shuffle_row_counts,
    settings,
    collect_sorted_tuples,
)

SCHEMA = schemas.struct(schemas.required(schemas.INT, "id", "month", "value"))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id int, month int, value int"
    )


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for a month-partitioned table of `size` rows, with month = id % 4 and value = 0."""

    def create_table(size=0, indexed=False):
        location = Location(spark, str(tmp_path / "a table"))
        table = KeyedTable(
            location, SCHEMA, ("month",), ("id",), key=("id",), indexed=indexed
        )
        if size:
            table.replace(
                spark.range(size).selectExpr("id", "id % 4 AS month", "0 AS value")
            )
        return table

    return create_table


def remove_superseded(table):
    for location in table.superseded():
        path = Path(location.path)
        shutil.rmtree(path) if path.is_dir() else path.unlink()


def test_unwritten_table_is_empty(new_table, rows):
    table = new_table(indexed=True)
    assert (table.read().columns, collect_sorted_tuples(table.read())) == (
        SCHEMA.names,
        [],
    )
    assert (
        collect_sorted_tuples(table.find(rows((1, 1, 1)))) == table.superseded() == []
    )
    assert table.compact() == {"rows": 0, "files": 0} and not table.exists()


def test_upsert_updates_moves_and_deletes_keys_atomically(new_table, rows):
    table = new_table()
    table.upsert(rows((1, 1, 0), (2, 2, 0), (3, 3, 0)))
    with pytest.raises(Exception, match="Required column month is null"):
        table.upsert(rows((3, 7, 0), (5, None, 0)))
    table.upsert(rows((1, 9, 0), (4, 4, 0)))
    table.upsert(rows((2, 2, 0), (4, 5, 0)).withColumn("is_removed", F.col("id") == 2))
    assert collect_sorted_tuples(table.read(), "id", "month") == [
        (1, 9),
        (3, 3),
        (4, 5),
    ]
    assert (
        collect_sorted_tuples(table.read().filter("month = 1"))
        == collect_sorted_tuples(table.read([1, 2, 4]))
        == []
    )


def test_rows_with_duplicate_keys_can_be_upserted_together_or_deleted_individually(
    new_table, rows
):
    table = new_table()
    table.replace(rows((1, 1, 0), (1, 1, 0), (2, 1, 0), (2, 1, 0)))
    table.upsert(rows((1, 1, 5)))
    table.edit(rows(), table.find(rows((2, 0, 0))).limit(1))
    assert collect_sorted_tuples(table.read(), "id", "value") == [(1, 5), (2, 0)]


def test_revise_preserves_other_rows_with_same_key(new_table, rows):
    table = new_table()
    table.replace(rows((1, 1, 0), (1, 1, 1), (2, 1, 1)))
    updated_df = (
        table.find(rows((1, 0, 0))).filter("value = 1").withColumn("month", F.lit(2))
    )
    assert table.revise(updated_df) == {"rows": 1}
    assert collect_sorted_tuples(table.read()) == [(1, 1, 0), (1, 2, 1), (2, 1, 1)]


def test_read_joins_only_files_with_deletes_and_avoids_shuffle(spark, new_table, rows):
    table = new_table(1_000)
    table.upsert(rows((5, 1, 7)))
    with settings(spark, NO_BROADCAST_CONF):
        plan = physical_plan(table.read())
        assert "Join" not in physical_plan(table.read([0, 2, 3]))
        assert collect_sorted_tuples(
            table.read().agg(F.count("*"), F.sum("value"))
        ) == [(1_000, 7)]
    scan_plan, _, join_plan = plan.partition("BroadcastHashJoin")
    assert "Exchange hashpartitioning" not in plan
    assert "(4 paths)" in scan_plan and join_plan.count("(1 paths)") == 2


def test_files_without_deletes_are_not_shuffled_above_broadcast_threshold(
    spark, new_table, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_DELETES", 1)
    table = new_table(1_000)
    table.upsert(rows((5, 1, 7), (9, 1, 1)))
    with settings(spark, NO_BROADCAST_CONF):
        scan_plan, _, join_plan = physical_plan(table.read()).partition("SortMergeJoin")
        assert collect_sorted_tuples(
            table.read().agg(F.count("*"), F.sum("value"))
        ) == [(1_000, 8)]
    assert "(4 paths)" in scan_plan and "Exchange" not in scan_plan
    assert join_plan.count("(1 paths)") == join_plan.count(" paths)")
    assert max(get_shuffle_row_counts(table.read())) == 2


@pytest.mark.parametrize("indexed", [False, True])
def test_lookup_without_broadcast_shuffles_only_matching_rows(
    spark, new_table, monkeypatch, indexed
):
    table = new_table(20_000, indexed)
    keys_df = spark.range(0, 20_000, 201)
    assert max(get_shuffle_row_counts(table.find(keys_df))) == 20_000
    monkeypatch.setattr(sieve, "MAX_UNSIFTED_BYTES", 0)
    matched_df = table.find(keys_df)
    assert max(get_shuffle_row_counts(matched_df)) == 100 and collect_sorted_tuples(
        matched_df, "id"
    ) == collect_sorted_tuples(keys_df)


def test_row_positions_are_stable_with_file_splits_and_row_group_skipping(
    spark, new_table, rows
):
    small_row_group_conf = {
        "parquet.block.size": "16384",
        "parquet.page.row.count.limit": "500",
    }
    with settings(
        spark, small_row_group_conf | {"spark.sql.files.maxPartitionBytes": "20k"}
    ):
        table = new_table(100_000)
        table.upsert(rows((3, 3, 1), (77_777, 1, 1), (99_999, 3, 1)))
        assert table.read().select(F.spark_partition_id()).distinct().count() > 8
        filtered_df = table.read().filter("id IN (77773, 77777, 99999)")
        assert collect_sorted_tuples(filtered_df, "id", "value") == [
            (77_773, 0),
            (77_777, 1),
            (99_999, 1),
        ]
    assert table.read().count() == 100_000


def test_table_can_be_copied_to_another_directory(spark, new_table, rows, tmp_path):
    table = new_table(8, indexed=True)
    table.upsert(rows((5, 2, 7)))
    shutil.copytree(table.folder.path, tmp_path / "copy")
    copied_table = KeyedTable(
        Location(spark, str(tmp_path / "copy")),
        SCHEMA,
        ("month",),
        key=("id",),
        indexed=True,
    )
    assert collect_sorted_tuples(copied_table.read()) == collect_sorted_tuples(
        table.read()
    )
    assert collect_sorted_tuples(
        copied_table.find(rows((5, 0, 0))), "month", "value"
    ) == [(2, 7)]


def test_noop_operations_write_no_files(new_table, rows):
    table = new_table(8, indexed=True)
    files_before = list_table_files(table)
    assert table.upsert(rows()) == table.append(rows()) == {"rows": 0}
    table.upsert(rows((99, 1, 1)).withColumn("is_removed", F.lit(True)))
    table.compact()
    assert list_table_files(table) == files_before


def test_rejects_string_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="integers or dates"):
        KeyedTable(
            Location(spark, str(tmp_path)), schemas.BARS, ("ticker",), key=("ticker",)
        )
