"""Helpers to build small tables and to compare results."""

import io
import json
import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema

from tapehouse.sources.inputs import INPUT_SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def parse_date(text):
    return date.fromisoformat(text)


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def is_valid_json(text):
    """Return whether the text parses as strict JSON, which excludes NaN and Infinity."""
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def make_arrow_table(table, rows):
    """Build an input table from dicts. Missing columns are null; missing IDs auto-increment."""
    schema = INPUT_SCHEMAS[table]
    if schema.names[0] in ("line_id", "payload_id", "request_id"):
        rows = [
            {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
        ]
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in to_arrow_schema(schema)]
    )
    return pa.Table.from_pylist(list(rows), nullable_schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_inputs(directory, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            directory / f"{table}.parquet",
        )
    return str(directory)


def read_input(directory, table):
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def collect_rows(result):
    return result.toArrow().to_pylist()


def collect_sorted_tuples(result, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def physical_plan(result):
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def get_shuffle_row_counts(result):
    """Run a query with auto-broadcast and AQE disabled; return each shuffle's row count, sorted."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    static_plan_conf = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    with settings(result.sparkSession, static_plan_conf):
        execution = result.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    return sorted(iter_shuffle_counts(execution.executedPlan()))


@contextmanager
def settings(spark, values):
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def list_table_files(table):
    return {path for path in Path(table.folder.path).rglob("*") if path.is_file()}


@contextmanager
def files_read(table):
    """Record which existing files of a keyed table are read, grouped by 'data', 'index', etc."""
    files_by_kind = defaultdict(set)
    existing_files = list_table_files(table)
    original = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        for path in map(Path, paths):
            for file in existing_files & {path, *path.rglob("*")}:
                kind, _, name = (
                    file.relative_to(table.folder.path).as_posix().partition("/")
                )
                files_by_kind[kind].add(name)
        return original(reader, *paths, **options)

    with mock.patch.object(DataFrameReader, "parquet", parquet_spy):
        yield files_by_kind


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(target, attribute, after=False):
    """Patch a function or method to raise SimulatedCrash, running it first if `after` is set."""
    original = getattr(target, attribute)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(attribute)

    return mock.patch.object(target, attribute, crash)


def run_sql(directory, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{directory}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert two lists of dicts match in any row order. Column order matters; floats use a tolerance."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _flatten_values(value):
    if isinstance(value, (tuple, list)):
        return [leaf for item in value for leaf in _flatten_values(item)]
    return [value]


def _sort_key(row):
    """Sort by non-float values first, so rounding error cannot reorder rows that differ elsewhere."""
    leaves = _flatten_values(row)
    typed_leaves = [
        (type(leaf).__name__, 0 if leaf is None else leaf) for leaf in leaves
    ]
    return [leaf for leaf in typed_leaves if leaf[0] != "float"], typed_leaves


def _close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
