"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def size(self, name: str = "") -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        entries = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has already made {self.path}/{name}")

    def create_folder(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create a folder atomically. An existing folder is left unchanged.

        `write_fn` receives the path of a hidden temporary folder to write to.
        """
        temp_name = f"_draft-{uuid4().hex}"
        write_fn(f"{self.path}/{temp_name}")
        if self.exists(name):
            self.discard(temp_name)
        elif not self._files.rename(self._locate(temp_name), self._locate(name)):
            raise OSError(f"could not rename {temp_name} to {name} in {self.path}")

    def create_until_exit(self, name: str) -> None:
        """Create a folder if missing and delete it when Spark exits. `name` should be random."""
        if not self.exists(name):
            self._files.mkdirs(self._locate(name))
            self._files.deleteOnExit(self._locate(name))

    def discard(self, name: str) -> None:
        """Recursively delete a folder. Use only on randomly named folders the caller created."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")
