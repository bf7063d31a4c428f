"""Tests for table storage and the landing zone, including interrupted writes."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapehouse.sources import schemas, tables
from tapehouse.sources.bronze import (
    DATASETS,
    NEWS,
    PRICES,
    BronzeTables,
    LoadType,
    with_stored_line_id,
)
from tapehouse.sources.files import Location, create_scratch_folder
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.tables import Table, VersionedTable
from tests.odd_tables import FIRST, LAST, RUN_DATES, SECOND, make_price
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = schemas.struct(schemas.required(schemas.INT, "month", "value"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "month int, value int")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_unwritten_table_reads_as_empty(folder):
    for table in (Table(folder, SCHEMA, ("month",)), VersionedTable(folder, SCHEMA)):
        assert (table.read().columns, collect_sorted_tuples(table.read())) == (
            SCHEMA.names,
            [],
        )


def test_corrupt_table_raises_instead_of_reading_as_empty(folder, rows):
    table = VersionedTable(folder, SCHEMA)
    table.replace(rows((1, 1)))
    # Simulate a corrupt data file.
    Path(table.current().folder.path, "part-damaged.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_replace_partitions_preserves_other_partitions(folder, rows):
    table = Table(folder, SCHEMA, ("month",))
    table.replace_partitions(rows((1, 1), (2, 2)))
    assert table.replace_partitions(rows((2, 3)), top=F.max("value")) == {
        "rows": 1,
        "top": 3,
    }
    assert table.replace_partitions(rows()) == {"rows": 0}
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 3)]
    assert collect_sorted_tuples(table.read_partition(2)) == [(2, 3)]


@pytest.mark.parametrize("partition_by", [(), ("month",)])
def test_files_are_sorted_by_clustering_columns(spark, folder, partition_by):
    unsorted_df = spark.range(500).selectExpr("id % 2 AS month", "hash(id) AS value")
    table = Table(folder, SCHEMA, partition_by, cluster_by=("value",))
    table.append(unsorted_df)
    values_per_file = [
        pq.read_table(path)["value"].to_pylist()
        for path in Path(folder.path).rglob("part-*")
    ]
    assert sum(map(len, values_per_file)) == 500
    assert values_per_file == list(map(sorted, values_per_file))


def test_failed_write_leaves_previous_version_readable(folder, rows):
    table = VersionedTable(folder, SCHEMA)
    table.replace(rows((1, 1)))
    with pytest.raises(Exception, match="Required column value is null"):
        table.replace(rows((2, 2), (3, None)))
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.replace(table.read().union(rows((2, 2))))
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 2)]


def test_append_ignores_uncommitted_output_of_killed_job(folder, rows):
    table = Table(folder, SCHEMA)
    table.append(rows((1, 1)))
    # Simulate the output left behind by a job that was killed after one task had finished.
    stale_task_dir = Path(folder.path, "_temporary/0/task_202601010000_0001_m_000000")
    stale_task_dir.mkdir(parents=True)
    pq.write_table(rows((2, 2)).toArrow(), stale_task_dir / "part-00000-killed.parquet")
    table.append(rows((2, 2)))
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 2)]


def test_versions_sort_numerically_beyond_six_digits(folder, rows):
    Table(folder / "v999999", SCHEMA).append(rows((1, 1)))
    table = VersionedTable(folder, SCHEMA)
    for value in (2, 3):
        table.replace(rows((1, value)))
        assert collect_sorted_tuples(table.read()) == [(1, value)]


def test_tables_can_be_queried_in_sql(spark, lake):
    lake.dim_country.replace(spark.createDataFrame([("KZ", None)], schemas.DIM_COUNTRY))
    lake.register_views()
    query = "SELECT country, year FROM dim_country LEFT JOIN fact_macro ON country_code = country"
    assert collect_sorted_tuples(spark.sql(query)) == [("KZ", None)]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_folder = create_scratch_folder(spark)
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder.path.startswith(checkpoint_dir)


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark, rows):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(tables.materialized(rows((1, 1)))[0])
        return intermediate_dfs[0].union(existing_df)

    existing_df, _ = tables.materialized(rows((2, 2)))
    assert collect_sorted_tuples(tables.materialize_with_cleanup(spark, build)) == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_tuples(existing_df) == [(2, 2)]
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_lines_round_trip_through_landing_zone(spark, odd_dir, lake, dataset):
    source = BronzeTables(Inputs(spark, odd_dir))
    lake.bronze.write(dataset, source.lines(dataset))

    def collect_as_json(df):
        return collect_sorted_tuples(
            with_stored_line_id(df).select(F.to_json(F.struct("*")))
        )

    assert lake.bronze.run_dates(dataset) == source.run_dates(dataset)
    for filters in (
        {},
        {"run_date": LAST, "load": LoadType.DAILY},
        {"load": LoadType.BACKFILL},
    ):
        landed_df = lake.bronze.lines(dataset, **filters)
        assert collect_as_json(landed_df) == collect_as_json(
            source.lines(dataset, **filters)
        )


def test_landing_again_overwrites_only_matching_feed_and_run_date(spark, lake):
    lines = [
        make_price("AB", None, 1.0, run_date, feed=feed)
        for run_date in RUN_DATES[:2]
        for feed in PRICES.feeds
    ]
    lake.bronze.write(PRICES, make_dataframe(spark, "bronze_prices", lines))
    lake.bronze.write(
        PRICES,
        make_dataframe(spark, "bronze_prices", [make_price("AB", None, 2.0, SECOND)]),
    )
    assert collect_sorted_tuples(
        lake.bronze.lines(PRICES), "feed", "run_date", "close"
    ) == [
        ("global", FIRST, 1.0),
        ("global", SECOND, 1.0),
        ("local", FIRST, 1.0),
        ("local", SECOND, 2.0),
    ]
    assert (
        collect_sorted_tuples(lake.bronze.lines(PRICES, LAST))
        == collect_sorted_tuples(lake.bronze.lines(NEWS))
        == []
    )


def test_folder_listing_uses_bounded_number_of_py4j_calls(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    assert folder.children() == (folder / "missing").children() == []
    names = ["a b", "é,😀", "line\nbreak", "100%25", *(f"v{i}" for i in range(1_000))]
    for name in names:
        (tmp_path / name).touch()
    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        assert [child.name for child in folder.children()] == sorted(names)
    # Ignore Py4J memory commands (prefix "m"), which release objects and can be sent at any time.
    assert (
        sum(
            not call.args[0].startswith("m") for call in send_command_spy.call_args_list
        )
        < 20
    )
    assert folder.numbered("v")[-1].name == "v999"
