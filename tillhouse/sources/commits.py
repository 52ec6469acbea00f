"""An append-only commit log."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources.filesystem import FileSystem

CommitEntry = dict[str, Any]


class CommitLog:
    """A folder of single-line JSON files, numbered from 1, which Spark can also read as a table.

    Data becomes visible once a commit references it. A crashed job's uncommitted output is
    never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark)
        self._folder = folder

    def newest_first(self) -> Iterator[CommitEntry]:
        for version in range(self._length(), 0, -1):
            yield json.loads(self._files.read_text(self._path(version)))

    def latest(self) -> CommitEntry | None:
        return next(self.newest_first(), None)

    def append(self, entry: CommitEntry, after: CommitEntry | None) -> None:
        """Commit ``entry`` as the successor of ``after``, the latest entry when the write began.

        Raises FileExistsError if another writer has committed since.
        """
        version = after["commit"] + 1 if after else 1
        self._files.create_text(
            self._path(version), json.dumps({**entry, "commit": version}) + "\n"
        )

    def _length(self) -> int:
        """Count the commits using exponential search.

        Avoids listing the folder, since a streaming job may commit every batch for years.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
