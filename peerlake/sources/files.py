"""Small-file operations on any file system accessible to Spark."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, ignoring any trailing slash on it."""
    return "/".join([str(folder).rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._new_path(join(self.path, name))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        return (
            self.has(name) and self._fs.getFileStatus(self._child(name)).isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically via a rename. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(unique_name("_draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(join(self.path, name))

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when this process exits."""
        name = unique_name(prefix)
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return join(self.path, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder, creating parent folders as needed. The target must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"can't move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class CommitLog:
    """A log of versioned JSON files under `<root>/_commits`. The latest defines the current state.

    Data is first staged in its own folder and becomes visible only once a commit references it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, join(root, "_commits"))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if the log is empty.

        Versions are contiguous, so an exponential search avoids listing a long log.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=self._is_free)

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(version)))

    def write(self, version: int, content: dict[str, Any]) -> None:
        try:
            self._folder.create_text(self._name(version), json.dumps(content))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{exc} was committed by another writer"
            ) from exc
