"""A hash index that maps a table's keys to the data files containing them.

Intended for keys with no useful sort order, such as hashed article IDs. Each entry holds a key
hash and a file name. Entries are bucketed by the hash's hex prefix (the `cell` partition column).
Larger writes use longer prefixes, which avoids both tiny and oversized files. A bucket that grows
too large is split into sixteen child buckets, so a key lookup reads one bucket per level
regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.sources import schemas
from tapehouse.sources.files import Location
from tapehouse.sources.manifests import (
    FILE,
    Batches,
    Files,
    Manifest,
    batch_of,
    by_partition,
    names_frame,
)
from tapehouse.sources.sieve import filter_by_keys

ENTRIES_PER_BUCKET = 1_000_000
MAX_BUCKET_BYTES = 32 * 2**20
MAX_BUCKET_BATCHES = 16

_INDEX_SCHEMA = schemas.struct(
    schemas.required(schemas.LONG, "key_hash"),
    schemas.required(schemas.STRING, "holder", "cell"),
)


@dataclass(frozen=True)
class KeyIndex:
    """The key index for one table. Index files are tracked in that table's manifest."""

    folder: Location
    key: tuple[str, ...]

    @property
    def batches(self) -> Batches:
        return Batches(self.folder, _INDEX_SCHEMA, partition_by=("cell",))

    def holders(self, manifest: Manifest, keys: DataFrame) -> list[str]:
        """Return the distinct data files that contain, or previously contained, any of the keys."""
        index_files = self.cells_for(manifest, keys)
        total_bytes = sum(map(manifest.index.get, index_files))
        matches = filter_by_keys(
            self.batches.read(index_files),
            keys.select(self._key_hash()),
            ["key_hash"],
            total_bytes,
        )
        return [row.holder for row in matches.select("holder").distinct().collect()]

    def cells_for(self, manifest: Manifest, keys: DataFrame) -> list[str]:
        """Return the index files that may contain entries for the keys."""
        buckets = _cells(manifest.index)
        max_length = max(map(len, buckets), default=1)
        if max_length == 1:
            return list(manifest.index)
        leaf_buckets = (
            keys.select(_bucket_name(self._key_hash(), F.lit(max_length)))
            .distinct()
            .collect()
        )
        candidate_buckets = {
            bucket[:end]
            for (bucket,) in leaf_buckets
            for end in range(1, max_length + 1)
        }
        return [
            name
            for bucket in candidate_buckets & buckets.keys()
            for name in buckets[bucket]
        ]

    def extended(
        self, manifest: Manifest, added_rows: DataFrame, row_count: int
    ) -> Files:
        """Index `added_rows` and return the updated set of index files.

        Also splits oversized buckets and compacts fragmented ones.
        """
        prefix_digits = max(0, math.ceil(math.log(row_count / ENTRIES_PER_BUCKET, 16)))
        entries = added_rows.select(
            self._key_hash(),
            F.col(FILE).alias("holder"),
            F.lit(1 + prefix_digits).alias("length"),
        )
        buckets = _cells(manifest.index)
        bucket_sizes = {
            bucket: sum(map(manifest.index.get, names))
            for bucket, names in buckets.items()
        }
        oversized = [
            bucket for bucket, size in bucket_sizes.items() if size > MAX_BUCKET_BYTES
        ]
        fragmented = [
            b
            for b in buckets
            if len(set(map(batch_of, buckets[b]))) >= MAX_BUCKET_BATCHES
        ]
        files_to_rewrite = {
            name for bucket in oversized + fragmented for name in buckets[bucket]
        }
        if files_to_rewrite:
            name_length = F.length("cell") + F.col("cell").isin(oversized).cast("int")
            live_entries = self._still_valid(
                files_to_rewrite, manifest.data
            ).withColumn("length", name_length)
            entries = entries.union(live_entries.select(entries.columns))
        bucketed_entries = entries.withColumn(
            "cell", _bucket_name(F.col("key_hash"), F.col("length"))
        )
        new_files, _ = self.batches.write(bucketed_entries, manifest.version + 1)
        return {
            name: size
            for name, size in manifest.index.items()
            if name not in files_to_rewrite
        } | new_files

    def _still_valid(
        self, index_files: Collection[str], data_files: Files
    ) -> DataFrame:
        """Read index entries, excluding those for data files removed by compaction."""
        live_files = names_frame(self.folder.spark, data_files, "holder")
        return self.batches.read(index_files).join(live_files, "holder", "left_semi")

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.key).alias("key_hash")


def _bucket_name(key_hash: Column, length: Column) -> Column:
    """Return the bucket name: 'x' followed by the hash's hex digits, truncated to `length`."""
    return F.left(F.concat(F.lit("x"), F.lpad(F.hex(key_hash), 16, "0")), length)


def _cells(index_files: Collection[str]) -> dict[str, list[str]]:
    return {
        partition.removeprefix("cell="): files
        for partition, files in by_partition(index_files).items()
    }
