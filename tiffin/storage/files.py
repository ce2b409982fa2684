"""Directories and small state files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# The data is mostly hexadecimal keys and JSON, which only compress well with entropy coding.
COMPRESSION = "zstd"


class ConcurrentWriteError(RuntimeError):
    """Raised when another process modifies a table or cursor while this one is using it."""


class Location:
    """A file or directory path, resolved the same way as by ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        return self._system, self._path_class(self.path)

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if len(children) == 0:
            return []
        # Fetch the listing as "{path,path}" in one Py4J call instead of several calls per child.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        prefix = f",{children[0].getParent().toString()}/"
        return sorted(f",{listing[1:-1]}".split(prefix)[1:])

    def files(self) -> list[str]:
        """List the data files in this Parquet directory and its partitions as relative paths."""
        data_files = []
        for name in self.names():
            if "=" in name:
                data_files += [f"{name}/{subpath}" for subpath in (self / name).files()]
            elif not name.startswith(("_", ".")):
                data_files.append(name)
        return data_files

    def size(self) -> int:
        """Return the total size of this location in bytes."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Rename a fully written file or directory to ``target``, which must not already exist."""
        fs, path = self.hadoop()
        _, target_path = target.hadoop()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise ConcurrentWriteError(f"{target.path} was written by someone else")

    def move_to(self, target: Location) -> None:
        """Like ``publish_as``, but create any missing parent directories first."""
        fs, target_path = target.hadoop()
        fs.mkdirs(target_path.getParent())
        self.publish_as(target)


class StateFile:
    """A small versioned JSON document, stored as one numbered file per revision.

    A revision is renamed into place only once fully written, so a crash during a write leaves the
    previous revision current.
    """

    def __init__(self, directory: Location) -> None:
        self._folder = directory
        self._last_read: tuple[int, dict[str, Any]] | None = None

    def read(self) -> tuple[int, dict[str, Any]]:
        """Return the latest revision's number and content, or ``(0, {})`` if there is none."""
        cached = self._last_read
        if cached is None or self._file(cached[0] + 1).exists():
            names = [name for name in self._folder.names() if name.endswith(".json")]
            latest_revision = int(names[-1].removesuffix(".json")) if names else 0
            content = (
                json.loads(self._file(latest_revision).read_text())
                if latest_revision
                else {}
            )
            cached = self._last_read = latest_revision, content
        return cached

    def write(self, revision: int, content: dict[str, Any]) -> None:
        temp_file = self._folder / f"{uuid4().hex}.draft"
        temp_file.write_text(json.dumps(content, indent=1))
        temp_file.publish_as(self._file(revision))

    def _file(self, revision: int) -> Location:
        return self._folder / f"{revision:010d}.json"
