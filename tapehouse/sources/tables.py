"""Parquet tables with explicit schemas and retry-safe write operations."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapehouse.session import temporary_setting
from tapehouse.sources.files import Location, create_scratch_folder, scratch_scope

Metrics = dict[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of `schema`."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(F.lit(False))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Observe the row count (as the `rows` metric) and other aggregates during the next action."""
    observation = Observation()
    aggregates = {"rows": F.count(F.lit(1)), **metrics}
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *agg_exprs), observation


def materialized(
    rows: DataFrame, parquet_options: dict[str, str] | None = None, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """Write `rows` to shared scratch storage, read them back and return them with their metrics.

    Iterative jobs use this instead of a checkpoint: the files give Spark accurate size statistics
    for planning the next iteration, whereas a checkpoint keeps estimates that multiply with every
    join. Upstream shuffle files are released as soon as the write completes.
    """
    return _write_staging(
        rows, create_scratch_folder(rows.sparkSession), metrics, **parquet_options or {}
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    with keeping_only(spark) as materialize:
        return materialize(build_df())


@contextmanager
def keeping_only(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, except those written by the yielded function."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        yield lambda rows: _write_staging(rows, folder.new_child("kept"), {})[0]


def _write_staging(
    rows: DataFrame, folder: Location, metrics: dict[str, Column], **options: str
) -> tuple[DataFrame, Metrics]:
    observed_df, observation = observe_metrics(rows, **metrics)
    path = (folder / "rows").path
    with temporary_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        observed_df.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files. Every write returns its row count and any requested metrics.

    `partition_by` lists the partition columns; `cluster_by` sets the sort order within a partition.
    A write rebalances each partition's rows into a few tasks, unless `gathered` indicates that they
    are already distributed that way. This only affects the number of output files.
    """

    folder: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read all rows. A table that was never written reads as empty; other errors propagate."""
        return self._read(self.folder)

    def read_partition(self, value: object) -> DataFrame:
        """Read one top-level partition without listing the files of the others."""
        return self._read(self.partition(value))

    def partition(self, value: object) -> Location:
        """Return the folder for a value of the first partition column."""
        return self.folder / f"{self.partition_by[0]}={value}"

    def partitions(self) -> dict[str, Location]:
        """Return the folder of each existing top-level partition, keyed by partition value."""
        prefix = f"{self.partition_by[0]}="
        return {
            child.name.removeprefix(prefix): child
            for child in self.folder.children(prefix)
        }

    def append(
        self, rows: DataFrame, *, gathered: bool = False, **metrics: Column
    ) -> Metrics:
        """Append `rows` to the table."""
        return self._write(rows, "append", gathered, metrics)

    def replace_partitions(
        self, rows: DataFrame, *, gathered: bool = False, **metrics: Column
    ) -> Metrics:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        return self._write(rows, "overwrite", gathered, metrics)

    def _read(self, folder: Location) -> DataFrame:
        if not folder.exists():
            return create_empty_df(folder.spark, self.schema)
        reader = folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(folder.path).select(self.schema.names)

    def _write(
        self, rows: DataFrame, mode: str, gathered: bool, metrics: dict[str, Column]
    ) -> Metrics:
        rows = rows.select([self._checked(field) for field in self.schema])
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows if gathered else rows.hint("rebalance", *self.partition_by)
        elif self.cluster_by:
            # Salt with the row hash so that a skewed key can span several files.
            rows = rows.repartitionByRange(*self.cluster_by, F.xxhash64(*rows.columns))
        rows, observation = observe_metrics(rows, **metrics)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        self._save(rows, mode)
        return observation.get

    def _save(self, rows: DataFrame, mode: str) -> None:
        if mode == "overwrite" and not self.partition_by:
            raise ValueError(f"{self.folder.path} has no partitions to replace")
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # Hadoop's output committer commits everything in its attempt directory. With the default
        # attempt ID, that would include the output of completed tasks from a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.partitionBy(*self.partition_by).parquet(self.folder.path)

    @staticmethod
    def _checked(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"Required column {field.name} is null")
            )
        return value.alias(field.name)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is overwritten by writing a new version folder: v000001, v000002 and so on.

    Readers use the latest version with a _SUCCESS marker, so an interrupted write leaves the
    previous version readable. Older versions are retained because running queries may still be
    reading them. Concurrent writers are not supported.
    """

    folder: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def current(self) -> Table | None:
        """Return the latest committed version, or None if there is none."""
        for version in reversed(self.folder.numbered("v")):
            if (version / "_SUCCESS").exists():
                return self._at(version)
        return None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        """Read all rows. A table that was never written reads as empty; other errors propagate."""
        current = self.current()
        return (
            current.read()
            if current
            else create_empty_df(self.folder.spark, self.schema)
        )

    def replace(self, rows: DataFrame, **metrics: Column) -> Metrics:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._at(self.folder.next_numbered("v")).append(rows, **metrics)

    def superseded(self) -> list[Location]:
        """Return the version folders that no new reader will use. Operators may delete them."""
        current = self.current()
        versions = self.folder.numbered("v")
        return versions[: versions.index(current.folder)] if current else []

    def _at(self, folder: Location) -> Table:
        return Table(folder, self.schema, self.partition_by, self.cluster_by)


@dataclass(frozen=True)
class RunDateLog:
    """An append-only set of run dates, stored as numbered text files. The latest has the full set."""

    folder: Location

    def read(self) -> set[date]:
        log_files = self.folder.numbered("days-")
        return (
            set(map(date.fromisoformat, log_files[-1].read_text().split()))
            if log_files
            else set()
        )

    def add(self, days: Iterable[date]) -> None:
        logged_dates = self.read()
        if new_dates := set(days) - logged_dates:
            self.folder.next_numbered("days-").write_text(
                "\n".join(sorted(map(str, logged_dates | new_dates)))
            )
