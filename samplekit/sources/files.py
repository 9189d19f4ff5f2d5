"""Read and write small control files on any file system accessible to the cluster.

Operations use the Hadoop FileSystem API, so they use the same URLs and credentials as the
tables. This module never deletes or overwrites files.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from samplekit.errors import ConflictError


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a regular file."""
        return (
            self.has(name)
            and self._file_system.getFileStatus(self._child(name)).isFile()
        )

    def names_in(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, excluding hidden and marker files."""
        if not self.has(subdir):
            return []
        entries = self._file_system.listStatus(self._child(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically; raise ``ConflictError`` if it already exists."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise ConflictError(f"{self.path}/{name} was written by another run")

    def move(self, name: str, new_name: str) -> None:
        """Move a subdirectory within this directory; raise ``ConflictError`` if the target exists."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.has(new_name) or not self._file_system.rename(
            self._child(name), target
        ):
            raise ConflictError(f"{self.path}/{name} could not become {new_name}")

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")
