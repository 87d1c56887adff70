"""Folder utilities for any file system that Spark can write to."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. If concurrent writers use the same name, only one succeeds."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self.uri.startswith("file:"):
                # Use a hard link, since a local rename would overwrite a concurrent writer's file.
                os.link(
                    temp_path.toUri().getPath(), self._child(name).toUri().getPath()
                )
            elif self.has(name) or not self._fs.rename(temp_path, self._child(name)):
                raise FileExistsError(f"{self.uri}/{name} already exists")
        finally:
            self._fs.delete(temp_path, False)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/wardhouse-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
