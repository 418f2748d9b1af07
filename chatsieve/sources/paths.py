"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        child = SharedPath(self.spark, f"{self.location}/{name}")
        child._files = self._files
        return child

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file. Each is read by a single task."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def require(self) -> SharedPath:
        """Return this path, or raise `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        return self

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> SharedPath:
        self._files.mkdirs(self._path)
        return self

    def unused_child(self, prefix: str) -> SharedPath:
        """Return a unique child path with a random suffix."""
        return self / f"{prefix}-{uuid4().hex}"

    def child_until_exit(self, prefix: str) -> SharedPath:
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self.unused_child(prefix).make_folder()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a unique subdirectory path that is deleted when the context exits."""
        child = self.unused_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        moved = not target.exists() and self._files.rename(self._path, target._path)
        # If the target directory was created concurrently, the rename succeeds but moves the source into it.
        if not moved or (
            not target.is_file() and (target / self._path.getName()).exists()
        ):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, value: Any) -> None:
        """Write `value` to a new JSON file. Never overwrites an existing file."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(json.dumps(value).encode())
