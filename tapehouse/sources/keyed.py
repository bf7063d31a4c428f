"""Merge-on-read tables whose insert, update and delete costs scale with the size of the change.

Files are immutable. A write adds new rows to their partitions and records each replaced row as a
position delete (file and row position). It then commits atomically by saving a manifest, so a job
that fails before the commit leaves the table unchanged. Readers scan files without deletes as
plain Parquet and filter the deleted positions out of the rest.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from tapehouse.parallel import Result, run_in_parallel
from tapehouse.sources import earlier_layout, schemas
from tapehouse.sources.files import Location, scratch_scope
from tapehouse.sources.key_index import KeyIndex
from tapehouse.sources.manifests import (
    FILE,
    POSITION,
    Batches,
    ConcurrentWrite,
    DeleteSet,
    Manifest,
    batch_of,
    by_partition,
    names_frame,
)
from tapehouse.sources.sieve import filter_by_keys, split_by_bloom_filter
from tapehouse.sources.tables import Metrics, VersionedTable, materialized

# Each position delete is only two or three numbers, so this many are safe to broadcast.
MAX_BROADCAST_DELETES = 1_000_000
# Auto-compaction runs once this many writes have left delete sets, or small files in a partition.
# It rewrites a large file only if at least MAX_DELETED_RATIO of its rows are deleted.
MAX_BATCHES = 16
SMALL_FILE_BYTES = 8 * 2**20
MAX_DELETED_RATIO = 0.25
# A transaction fails after this many commit conflicts with concurrent writers.
MAX_ATTEMPTS = 8

_DELETE_SET_FIELDS = schemas.required(schemas.STRING, "_target") + schemas.required(
    schemas.LONG, "_row"
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with row-level lookups and updates by `key`. Rows sharing a key change together.

    `partition_by` names a single integer or date column. An `indexed` table maintains a key-to-file
    index; otherwise lookups scan the key columns. Writes return the number of rows written and any
    requested metrics. Read-modify-write operations go through `transact`, which makes them safe
    for concurrent writers.
    """

    folder: Location
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = field(kw_only=True)
    indexed: bool = field(default=False, kw_only=True)
    pinned: Manifest | None = field(default=None, kw_only=True, repr=False)

    def __post_init__(self) -> None:
        # Values of other types may be escaped in paths, which would break file name matching.
        for name in self.partition_by:
            if not isinstance(self.schema[name].dataType, IntegralType | DateType):
                raise ValueError(
                    f"The partition column {name} must hold integers or dates"
                )

    def manifest(self) -> Manifest:
        """Return the current manifest. Raise for a legacy table so it is not mistaken for empty."""
        if self.pinned is not None:
            return self.pinned
        current = Manifest.newest(self._manifests)
        if not current.version and self.is_outdated():
            raise earlier_layout.LegacyLayoutError(
                f"{self.folder.path} was written by an earlier release. Run the upgrade command."
            )
        return current

    def exists(self) -> bool:
        return self.manifest().version > 0

    def is_outdated(self) -> bool:
        """Return whether the table still uses the legacy layout, which has no manifests."""
        return earlier_layout.exists(self._earlier) and not self._manifests.numbered(
            "v"
        )

    def upgrade(self) -> Metrics:
        """Migrate a legacy table to the current layout. Its old files become `superseded`."""
        if not self.is_outdated():
            return {"rows": 0}
        return self.replace(earlier_layout.read(self._earlier, self.key))

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. A table that was never written is empty."""
        return self._rows(self._within(partitions)).drop(FILE, POSITION)

    def find(
        self, keys: DataFrame, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Return the rows matching `keys`, with the `FILE` and `POSITION` columns `edit` needs.

        Pass `partitions`, if known, to prune the scan. Even when there are too many keys to
        broadcast, the shuffle includes little more than the matching rows.
        """
        keys = keys.select(
            [F.col(name).cast(self.schema[name].dataType) for name in self.key]
        )
        pruned_manifest = self._within(partitions)
        if self.indexed and pruned_manifest.data:
            pruned_manifest = pruned_manifest.narrowed_to(
                self.index.holders(pruned_manifest, keys)
            )
        return filter_by_keys(
            self._rows(pruned_manifest),
            keys,
            self.key,
            sum(pruned_manifest.data.values()),
        )

    def transact(self, operation: Callable[[KeyedTable], Result]) -> Result:
        """Run a read-modify-write operation with optimistic concurrency control.

        `operation` receives the table pinned to the current version and may write to it once. If
        another job commits first, the write is rejected and the operation is retried on the newer
        version.
        """
        if self.pinned is not None:
            return operation(self)

        def attempt() -> Result:
            return operation(dataclasses.replace(self, pinned=self.manifest()))

        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentWrite):
                return attempt()
        return attempt()

    def replace(
        self, rows: DataFrame, *, gathered: bool = False, **metrics: Column
    ) -> Metrics:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        Set `gathered` to skip the shuffle when the rows are already grouped by partition.
        """
        empty_manifest = Manifest(
            (self.pinned or Manifest.newest(self._manifests)).version
        )
        staged, write_metrics = self._adding(empty_manifest, rows, metrics, gathered)
        self._publish(staged)
        return write_metrics

    def append(
        self, rows: DataFrame, stamp: dict[str, Any] | None = None, **metrics: Column
    ) -> Metrics:
        """Append rows. `stamp` is commit metadata, kept in the manifest until the next change."""
        return self.transact(lambda table: table.edit(rows, None, stamp, **metrics))

    def edit(
        self,
        added: DataFrame,
        removed: DataFrame | None,
        stamp: dict[str, Any] | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Atomically insert `added` and delete `removed`, which must come from `find`.

        Nothing is written if both are empty.
        """
        current = self.manifest()
        write_tasks = {
            "added": lambda: self._adding(current, added, metrics),
            "removed": lambda: (
                current if removed is None else self._removing(current, removed)
            ),
        }
        results = run_in_parallel(
            self.folder.spark, write_tasks, lambda name: write_tasks[name]()
        )
        staged, write_metrics = results["added"]
        staged = dataclasses.replace(staged, deletes=results["removed"].deletes)
        if staged != current:
            committed = self._publish(dataclasses.replace(staged, stamp=stamp))
            # The write is already committed. On a conflict, the other writer runs the compaction.
            with suppress(ConcurrentWrite):
                self._tidy(committed)
        return write_metrics

    def revise(self, updated_rows: DataFrame, **metrics: Column) -> Metrics:
        """Update rows returned by `find` with their modified values, without a second lookup."""
        return self.edit(updated_rows, updated_rows, **metrics)

    def upsert(
        self,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Upsert rows by key, looking for existing rows only in `partitions` if given.

        Rows whose optional `is_removed` column is true are tombstones: they only delete their key.
        """
        is_live = ~F.col("is_removed") if "is_removed" in rows.columns else F.lit(True)

        def apply_upsert(table: KeyedTable) -> Metrics:
            if not table.exists():
                return table.append(rows.filter(is_live), **metrics)
            with scratch_scope():
                materialized_rows, _ = materialized(rows)
                return table.edit(
                    materialized_rows.filter(is_live),
                    table.find(materialized_rows, partitions),
                    **metrics,
                )

        return self.transact(apply_upsert)

    def compact(self) -> Metrics:
        """Rewrite files that have deletes, and merge each partition's small files.

        Unchanged partitions keep their files. After compaction, a read is a single plain scan.
        """

        def rewrite(table: KeyedTable) -> Metrics:
            current = table.manifest()
            return table._rewrite(
                current, current.touched() | _find_fragmented_files(current, 2)
            )

        return self.transact(rewrite)

    def superseded(self) -> list[Location]:
        """Return the obsolete paths that new readers will not use, which operators may delete."""
        current = self.manifest()
        delete_files = {
            name for delete_set in current.deletes for name in delete_set.files
        }
        return [
            *earlier_layout.list_legacy_entries(self.folder),
            *self._manifests.numbered("v")[:-1],
            *self._data.unused(current.data, current.version),
            *self._deletes.unused(delete_files, current.version),
            *self.index.batches.unused(current.index, current.version),
        ]

    @property
    def index(self) -> KeyIndex:
        return KeyIndex(self.folder / "index", self.key)

    @property
    def _manifests(self) -> Location:
        return self.folder / "manifests"

    @property
    def _earlier(self) -> VersionedTable:
        return VersionedTable(self.folder, self.schema, self.partition_by)

    @property
    def _data(self) -> Batches:
        return Batches(
            self.folder / "data", self.schema, self.partition_by, self.cluster_by
        )

    @property
    def _deletes(self) -> Batches:
        delete_schema = schemas.struct(
            _DELETE_SET_FIELDS, [self.schema[name] for name in self.partition_by]
        )
        return Batches(self.folder / "deletes", delete_schema, self.partition_by)

    def _within(self, partitions: Collection[object] | None) -> Manifest:
        current = self.manifest()
        if partitions is None:
            return current
        partition_dirs = {f"{self.partition_by[0]}={value}" for value in partitions}
        return current.narrowed_to(
            name for name in current.data if name.split("/")[1] in partition_dirs
        )

    def _rows(self, version: Manifest) -> DataFrame:
        """Read the live rows, applying an anti-join only to files that have deletes.

        If there are too many deletes to broadcast, prefilter those files with a Bloom filter. This
        costs a second scan but limits the shuffle to little more than the deleted rows.
        """
        files_with_deletes = version.touched()
        unaffected_rows = self._data.read(version.data.keys() - files_with_deletes)
        if not files_with_deletes:
            return unaffected_rows
        # Join on a hash instead of the long file name. The partition column is also a join key,
        # so partition filters prune the delete files too.
        deletes = self._positions(version).withColumn("_target", F.xxhash64("_target"))
        candidate_rows = _with_delete_targets(
            self._data.read(files_with_deletes), F.xxhash64(FILE)
        )
        if (
            sum(delete_set.rows for delete_set in version.deletes)
            <= MAX_BROADCAST_DELETES
        ):
            live_rows = candidate_rows.join(
                F.broadcast(deletes), deletes.columns, "left_anti"
            )
        else:
            maybe_deleted, not_deleted = split_by_bloom_filter(
                candidate_rows, deletes, ["_target", "_row"]
            )
            live_rows = maybe_deleted.join(
                deletes, deletes.columns, "left_anti"
            ).unionByName(not_deleted)
        return unaffected_rows.union(live_rows.select(unaffected_rows.columns))

    def _positions(self, version: Manifest) -> DataFrame:
        partitions = by_partition(version.touched())
        files_by_partition = by_partition(
            name for delete_set in version.deletes for name in delete_set.files
        )
        delete_files = [
            name for partition in partitions for name in files_by_partition[partition]
        ]
        return self._deletes.read(delete_files).drop(FILE, POSITION)

    def _adding(
        self,
        staged: Manifest,
        rows: DataFrame,
        metrics: dict[str, Column],
        gathered: bool = False,
    ) -> tuple[Manifest, Metrics]:
        files, write_metrics = self._data.write(
            rows, staged.version + 1, gathered=gathered, **metrics
        )
        index = staged.index
        if self.indexed and files:
            index = self.index.extended(
                staged, self._data.read(files), write_metrics["rows"]
            )
        return (
            dataclasses.replace(staged, data=staged.data | files, index=index),
            write_metrics,
        )

    def _removing(self, staged: Manifest, rows: DataFrame) -> Manifest:
        # Derive the partition from the file path, since the row's own value may have been updated.
        partition_cols = {
            name: F.regexp_extract(FILE, f"/{name}=([^/]+)", 1).try_cast(
                self.schema[name].dataType
            )
            for name in self.partition_by
        }
        position_deletes = _with_delete_targets(rows, F.col(FILE)).withColumns(
            partition_cols
        )
        files, write_metrics = self._deletes.write(
            position_deletes, staged.version + 1, targets=F.collect_set("_target")
        )
        if not files:
            return staged
        if not staged.data.keys() >= set(write_metrics["targets"]):
            raise ConcurrentWrite(
                f"{self.folder.path} was rewritten after these rows were found"
            )
        delete_set = DeleteSet(
            sorted(files), sorted(write_metrics["targets"]), write_metrics["rows"]
        )
        return dataclasses.replace(staged, deletes=[*staged.deletes, delete_set])

    def _publish(self, staged: Manifest) -> Manifest:
        committed = dataclasses.replace(staged, version=staged.version + 1)
        committed.save(self._manifests)
        return committed

    def _tidy(self, current: Manifest) -> None:
        """Auto-compact to limit the file count, without rewriting large files for a few deletes."""
        fragmented_files = _find_fragmented_files(current, MAX_BATCHES)
        if len(current.deletes) >= MAX_BATCHES:
            self._rewrite(current, fragmented_files | self._depleted(current))
        elif fragmented_files:
            self._rewrite(current, fragmented_files)

    def _depleted(self, current: Manifest) -> set[str]:
        """Return the files with deletes that are small or have reached `MAX_DELETED_RATIO`."""
        large_files = {
            name for name in current.touched() if current.data[name] >= SMALL_FILE_BYTES
        }
        total_counts, live_counts = (
            dict(rows.groupBy(FILE).count().collect())
            for rows in (
                self._data.read(large_files),
                self._rows(current.narrowed_to(large_files)),
            )
        )
        retained_files = {
            n
            for n in large_files
            if live_counts.get(n, 0) > (1 - MAX_DELETED_RATIO) * total_counts[n]
        }
        return current.touched() - retained_files

    def _rewrite(self, current: Manifest, file_names: set[str]) -> Metrics:
        """Rewrite the given files' live rows, and merge the other files' deletes into one set."""
        if not file_names and len(current.deletes) <= 1:
            return {"rows": 0, "files": 0}
        staged = current.narrowed_to(current.data.keys() - file_names)
        if len(staged.deletes) > 1:
            retained_files = names_frame(self.folder.spark, staged.touched(), "_target")
            remaining_deletes = self._positions(staged).join(
                retained_files, "_target", "left_semi"
            )
            files, write_metrics = self._deletes.write(
                remaining_deletes, staged.version + 1
            )
            merged_deletes = DeleteSet(
                sorted(files), sorted(staged.touched()), write_metrics["rows"]
            )
            staged = dataclasses.replace(staged, deletes=[merged_deletes])
        staged, write_metrics = self._adding(
            staged, self._rows(current.narrowed_to(file_names)), {}
        )
        self._publish(staged)
        return {**write_metrics, "files": len(file_names)}


def _with_delete_targets(rows: DataFrame, file_col: Column) -> DataFrame:
    """Add each row's file and position as the delete set columns `_target` and `_row`."""
    return rows.withColumns({"_target": file_col, "_row": F.col(POSITION)})


def _find_fragmented_files(version: Manifest, min_batches: int) -> set[str]:
    """Return the small files of each partition where they span at least `min_batches` writes."""
    small_files = by_partition(
        name for name, size in version.data.items() if size < SMALL_FILE_BYTES
    )
    fragmented_groups = (
        names
        for names in small_files.values()
        if len(set(map(batch_of, names))) >= min_batches
    )
    return {name for names in fragmented_groups for name in names}
