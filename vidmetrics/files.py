"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> Any:
        return self._hadoop_class("Path")(self.uri)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_uri(self) -> str:
        """The absolute URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per partition on large tables.
        paths = self._hadoop_class("FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def visible_children(self) -> list[str]:
        """Return the entry names, excluding hidden entries that Spark's readers ignore."""
        return [
            name for name in self.children() if not name.startswith(_HIDDEN_PREFIXES)
        ]

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry."""
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        statuses = self._system.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def write_empty(self) -> None:
        self._system.create(self._path, True).close()

    def read_json(self) -> Any:
        """Return the parsed JSON content, or None if the file is missing or empty."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes() or "null")
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write `content` as JSON atomically, so that a crash leaves either the old or the new version."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        rename_enum = self._hadoop_class("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(temp_file._path, self._path, rename_options)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_into(self, target_dir: Location) -> None:
        if not self._system.rename(self._path, (target_dir / self.name)._path):
            raise OSError(f"Could not move {self.uri} into {target_dir.uri}.")

    def move_files(self, relative_paths: Iterable[str], target_dir: Location) -> None:
        """Move the given files from this directory to `target_dir`, preserving their relative paths."""
        hadoop_path = self._hadoop_class("Path")
        for path in relative_paths:
            if not self._system.rename(
                hadoop_path(self._path, path), hadoop_path(target_dir._path, path)
            ):
                raise OSError(
                    f"Could not move {self.uri}/{path} into {target_dir.uri}."
                )

    @contextmanager
    def temporary_child(self, *, keep_on_error: bool = False) -> Iterator[Location]:
        """Yield a unique temporary path under this directory and delete it on exit."""
        child = self / uuid.uuid4().hex
        failed = True
        try:
            yield child
            failed = False
        finally:
            if not (failed and keep_on_error):
                self._system.delete(child._path, True)
