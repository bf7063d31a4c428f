"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.variants import UNLIMITED_JSON_OPTIONS

# Spark's default JSON timestamp format would lose microsecond precision.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Lift parser limits so any written record can be read back, and fail fast on malformed lines.
JSON_READ_OPTIONS = UNLIMITED_JSON_OPTIONS | {"mode": "FAILFAST"}


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def children(self, prefix: str = "") -> list[Location]:
        """List the entries starting with `prefix`, sorted by name; empty if the folder is missing."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        # Fetch paths in bulk: one Py4J call per entry would slow a table down as versions accumulate.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )
        return [self / name for name in names if name.startswith(prefix)]

    def numbered(self, prefix: str) -> list[Location]:
        """List the entries named `<prefix><number>`, sorted numerically."""
        entries = (
            entry
            for entry in self.children(prefix)
            if entry.name[len(prefix) :].isdecimal()
        )
        return sorted(entries, key=lambda entry: int(entry.name[len(prefix) :]))

    def next_numbered(self, prefix: str) -> Location:
        """Return the location of the next entry in the `numbered` sequence."""
        numbers = (int(entry.name[len(prefix) :]) for entry in self.numbered(prefix))
        return self / f"{prefix}{max(numbers, default=0) + 1:06d}"

    def files(self) -> dict[str, int]:
        """Recursively map each file's relative path to its size in bytes, skipping hidden entries."""
        file_system, path = self._hadoop()
        sizes = {}
        for entry in file_system.listStatus(path):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).files().items()
                }
            else:
                sizes[name] = entry.getLen()
        return sizes

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        file_system, path = self._hadoop()
        with closing(file_system.open(path)) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        file_system, path = self._hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path)) as stream:
            stream.write(text.encode())
        if not file_system.rename(temp_path, path):
            error_class = FileExistsError if self.exists() else OSError
            raise error_class(f"Could not create {self.path}")

    def make(self) -> None:
        """Create the folder if it is missing."""
        file_system, path = self._hadoop()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent folders."""
        file_system, path = self._hadoop()
        file_system.createNewFile(path)

    def new_child(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        child = ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child.make()
        return child

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        """Resolve a JVM class by its fully qualified name, avoiding one Py4J lookup per package."""
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Location):
    """A folder created by this application. Only managed folders may be deleted."""

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        file_system, path = self._hadoop()
        file_system.deleteOnExit(path)


_SCOPED_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a folder in shared storage, deleted when its `scratch_scope` or the application ends."""
    folder = Location(spark, _get_checkpoint_folder(spark)).new_child("scratch")
    folder.remove_on_exit()
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    created_folders: list[ManagedFolder] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            folder.remove()


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_dir is None and context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tapehouse-")
        )
    return configured_dir or context.getCheckpointDir()
