"""Read-only support for the legacy, pre-manifest layout of keyed tables, used for migration.

A table consisted of its latest committed snapshot v<n> merged with the committed change sets in
changes/v<n>, where `is_removed` marks a tombstone. Append-only tables stored their files at the root.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.sources import schemas
from tapehouse.sources.files import Location
from tapehouse.sources.tables import VersionedTable

_LEGACY_ENTRY_PATTERN = re.compile(r"v\d+|changes|part-.+\.parquet|_SUCCESS")


class LegacyLayoutError(RuntimeError):
    """Raised when a table has data in the legacy layout that must be migrated before reading."""


def list_legacy_entries(folder: Location) -> list[Location]:
    """List the entries in a table's folder that belong to the legacy layout."""
    return [
        entry
        for entry in folder.children()
        if _LEGACY_ENTRY_PATTERN.fullmatch(entry.name)
    ]


def exists(table: VersionedTable) -> bool:
    """Return whether the table has a committed write in the legacy layout."""
    return table.exists() or (table.folder / "_SUCCESS").exists()


def read(table: VersionedTable, key: Sequence[str]) -> DataFrame:
    """Read a legacy table as of its last committed write. Requires `exists(table)` to be true."""
    spark = table.folder.spark
    snapshot = table.current()
    if snapshot is None:
        part_paths = [file.path for file in table.folder.children("part-")]
        return spark.read.schema(table.schema).parquet(*part_paths)
    folder = table.folder / "changes" / snapshot.folder.name
    committed_paths = [
        entry.path
        for entry in folder.numbered("change=")
        if (entry / "_SUCCESS").exists()
    ]
    if not committed_paths:
        return snapshot.read()
    change_schema = (
        schemas.struct(table.schema.fields)
        .add("is_removed", "boolean")
        .add("change", "long")
    )
    changes = (
        spark.read.schema(change_schema)
        .option("basePath", folder.path)
        .parquet(*committed_paths)
    )
    is_latest = F.col("change") == F.max("change").over(Window.partitionBy(*key))
    upserts = changes.withColumn("stays", is_latest & ~F.col("is_removed")).filter(
        "stays"
    )
    unchanged_df = snapshot.read().join(changes, list(key), "left_anti")
    return upserts.select(table.schema.names).unionByName(unchanged_df)
