"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._root.toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name) and self._system.getFileStatus(self._path(name)).isFile()
        )

    def make(self, subdir: str) -> None:
        self._system.mkdirs(self._path(subdir))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names of a subdirectory's immediate children."""
        statuses = self._system.listStatus(self._path(subdir))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists.

        On local or mounted disks and HDFS, exactly one concurrent writer succeeds. Object stores
        implement rename as a copy, so several may succeed and callers must serialize writes.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._root.toUri().getScheme() == "file":
            # A hard link fails if the target exists, whereas a rename would overwrite it.
            os.link(*(self._path(file).toUri().getPath() for file in (temp_name, name)))
            self._system.delete(self._path(temp_name), False)
        else:
            self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename without overwriting, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{self.location}/{target}")

    def _path(self, name: str):
        return self._path_class(self._root, name)
