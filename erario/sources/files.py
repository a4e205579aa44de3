"""Filesystem helpers for tables and run journals on any Hadoop-compatible storage."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with Spark's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the filesystem scheme."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        filesystem, path = self._resolve()
        entries = filesystem.listStatus(path) if filesystem.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> dict[str, Any]:
        """Read and parse the small JSON file at this path."""
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, document: dict[str, Any]) -> None:
        """Write a small JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        self.create(json.dumps(document).encode())

    def create(self, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        filesystem, path = self._resolve()
        parent = Location(self.spark, path.getParent().toString())
        _, temp_path = (parent / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if filesystem.exists(path) or not filesystem.rename(temp_path, path):
            raise FileExistsError(self.path)

    def take_place_of(self, target: "Location", keep_as: "Location") -> None:
        """Move to ``target``, backing up any existing data to ``keep_as``. Roll back on failure."""
        target_existed = target.exists()
        if target_existed:
            target.move_to(keep_as)
        try:
            self.move_to(target)
        finally:
            if target_existed and not target.exists():
                keep_as.move_to(target)

    def move_to(self, target: "Location") -> None:
        """Move this directory to ``target``, which must not exist."""
        (filesystem, path), (_, destination) = self._resolve(), target._resolve()
        filesystem.mkdirs(destination.getParent())
        if filesystem.exists(destination) or not filesystem.rename(path, destination):
            raise OSError(f"can't move {self.path} to {target.path}")

    def new_child(self, prefix: str) -> "Location":
        """Return a unique child path whose name starts with ``prefix``."""
        return self / f"{prefix}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A new, empty directory that is deleted on ``discard()`` or when the application exits.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        self.location = parent.new_child(prefix)
        self._store, self._path = self.location._resolve()
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)
