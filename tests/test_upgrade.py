"""Tests that legacy tables without manifests are rejected until upgraded and lose no rows."""

import json

import pytest

from tapehouse import cli
from tapehouse.sources import schemas
from tapehouse.sources.earlier_layout import LegacyLayoutError
from tapehouse.sources.files import Location
from tapehouse.sources.inputs import Inputs
from tapehouse.sources.keyed import KeyedTable
from tapehouse.sources.tables import VersionedTable
from tests.support import collect_sorted_tuples

SCHEMA = schemas.struct(schemas.required(schemas.INT, "month", "id", "value"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        Location(spark, str(tmp_path)), SCHEMA, ("month",), key=("id",), indexed=True
    )


@pytest.fixture
def write(spark, tmp_path):
    """Return a writer for the table's legacy layout. An optional fourth value is `is_removed`."""

    def write_legacy_rows(folder, *rows, complete=True):
        columns = ", ".join([*SCHEMA.names, "is_removed"][: len(rows[0])])
        writer = spark.sql(
            f"VALUES {', '.join(map(str, rows))} AS stored({columns})"
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete)
        partition_by = ["month"] if folder.startswith("v") else None
        writer.parquet(str(tmp_path / folder), "append", partition_by)

    return write_legacy_rows


def test_legacy_table_raises_on_access_but_can_be_replaced(spark, table, write):
    write("v000001", (1, 1, 0), complete=False)
    assert not table.exists()
    write("v000002", (1, 1, 0))
    new_df = spark.sql("SELECT 2 AS month, 2 AS id, 7 AS value")
    for operation in (
        table.read,
        table.exists,
        table.superseded,
        lambda: table.upsert(new_df),
    ):
        with pytest.raises(LegacyLayoutError, match="upgrade"):
            operation()
    table.replace(new_df)
    assert table.upgrade() == {"rows": 0} and collect_sorted_tuples(table.read()) == [
        (2, 2, 7)
    ]


def test_upgrade_preserves_all_rows_of_append_only_table(table, write):
    write("", (1, 1, 0))
    write("", (1, 1, 0), (2, 2, 0))
    assert table.upgrade() == {"rows": 3}
    assert collect_sorted_tuples(table.read([1])) == [(1, 1, 0), (1, 1, 0)]


def test_upgrade_command_migrates_only_legacy_tables(
    spark, lake, odd_dir, capsys, monkeypatch
):
    def run_cli(command):
        assert cli.main(["--data", odd_dir, "--lake", lake.root.path, command]) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    reports_df = Inputs(spark, odd_dir)["fin_reports"]
    VersionedTable(lake.fin_reports.folder, schemas.FIN_REPORTS).replace(reports_df)
    with pytest.raises(SystemExit, match="upgrade"):
        run_cli("compact")
    assert [run_cli("upgrade"), run_cli("upgrade")] == [
        {"fin_reports": {"rows": reports_df.count()}},
        {},
    ]
    assert collect_sorted_tuples(lake.fin_reports.read()) == collect_sorted_tuples(
        reports_df
    )
