"""Folder listing and marker file utilities for any file system that Spark can write to."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# The name of the empty file that marks a folder as created by this process. Spark ignores it.
_OWNER_MARKER = f"_made_by_{uuid4().hex}"


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str, file_system: Any = None):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}", self._fs)

    def name(self) -> str:
        """Return the final path component."""
        return self._text.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the path with its scheme and host, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the folder's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, failing if it already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not create {target}; is another run writing there?")

    def mark_as_own(self) -> None:
        """Write an owner marker to a folder that this process has just created."""
        self._fs.createNewFile((self / _OWNER_MARKER)._path)

    def remove_if_own(self) -> None:
        """Delete the folder only if it contains this process's owner marker."""
        if (self / _OWNER_MARKER).exists():
            self._fs.delete(self._path, True)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create a JSON file atomically by writing a hidden temporary file and renaming it."""
        temp_file = SharedPath(
            self.spark, f"{self._text.rpartition('/')[0]}/.{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder that is deleted when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/rxloom-{label}-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
