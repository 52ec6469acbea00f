"""Read and write small control files on the session's configured storage.

Table data is always written by Spark. Only commit markers and single audit records are written
here, because they need an atomic create and are far too small to justify a Spark job.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around a session's Hadoop file systems, addressed by path or URI."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, folder: str) -> list[str]:
        """List the paths directly under a folder."""
        fs, hadoop_path = self._resolve(folder)
        return [
            f"{folder}/{status.getPath().getName()}"
            for status in fs.listStatus(hadoop_path)
        ]

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path_class(
            posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder within one file system. Never overwrites an existing target."""
        fs, target_path = self._resolve(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
        path = self.create_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
