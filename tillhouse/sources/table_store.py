"""A table store with atomic multi-table commits.

A Spark job cannot overwrite a table that it reads, and a job that fails between two writes would
expose partial results. So every write goes to a new folder, and a single commit then records the
folders that make up each table. Earlier commits remain readable, which enables rollback.

Spark reads and writes all the data; this module only tracks the folder lists. It can be replaced
by a table format such as Delta Lake or Iceberg where one is available.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import union_all
from tillhouse.session import empty_dataframe
from tillhouse.sources.commits import CommitLog, CommitEntry
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import FORMATS, PARQUET, FileFormat

_COMMITS = "commits"


class StoreSnapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, store: TableStore, entry: CommitEntry | None) -> None:
        self.spark = store.spark
        self._store = store
        self._tables: dict[str, CommitEntry] = dict(entry["tables"]) if entry else {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        parts = self._tables[table]["parts"] if table in self else []
        return [f"{self._store.root}/{table}/{part}" for part in parts]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._described(table)["schema"])

    def file_format(self, table: str) -> FileFormat:
        """Return the format a table was written in, which may not be the store's current format."""
        return FORMATS[self._described(table)["format"]]

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given ``folders``."""
        paths = self.folders(table) if folders is None else folders
        read = self.file_format(table).read
        schema = self.schema(table)
        if not self._described(table).get("partition_by"):
            return read(self.spark, paths, schema)
        # Spark's partition discovery handles only one root folder at a time.
        df = union_all(read(self.spark, [path], schema) for path in paths)
        return df.select(*map(quoted, schema.names))

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read(table) if table in self else empty_dataframe(self.spark, schema)
        )

    def _described(self, table: str) -> CommitEntry:
        if table not in self:
            raise LookupError(
                f"no table {table} has been committed in {self._store.root}"
            )
        return self._tables[table]


class Transaction(StoreSnapshot):
    """A snapshot with uncommitted writes. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    def __init__(
        self, store: TableStore, base_commit: CommitEntry | None, label: str
    ) -> None:
        super().__init__(store, base_commit)
        self.label = label

    def entry(self) -> CommitEntry:
        return {"label": self.label, "tables": self._tables}

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(table, rows, keep=0)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to a Parquet table. New columns are null in existing rows."""
        return self._write(table, rows, len(self.folders(table)), partition_by)

    def clear(self, table: str) -> None:
        """Drop a table. Its files are retained for the earlier commits that reference them."""
        self._tables.pop(table, None)

    def compact(
        self,
        table: str,
        max_folders: int,
        merge: Callable[[list[str]], DataFrame] | None = None,
    ) -> None:
        """Compact a table's newest folders into one if it has more than ``max_folders``.

        A folder is skipped until the newer folders total a quarter of its size, so small batches
        do not trigger a rewrite of a large table. ``merge`` returns the rows to keep.
        """
        folders = self.folders(table)
        if len(folders) <= max_folders:
            return
        sizes = list(map(FileSystem(self.spark).size_of, folders))
        keep = 0
        while keep < max_folders - 1 and sizes[keep] > 4 * sum(sizes[keep + 1 :]):
            keep += 1
        folders_to_compact = folders[keep:]
        compacted_df = (
            merge(folders_to_compact) if merge else self.read(table, folders_to_compact)
        )
        self._write(
            table, compacted_df, keep, self._described(table).get("partition_by", ())
        )

    def _write(
        self, table: str, rows: DataFrame, keep: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` to a new folder that replaces all but the table's ``keep`` oldest ones."""
        retained_parts = self._tables[table]["parts"][:keep] if keep else []
        schema = merge_schemas(self.schema(table), rows.schema) if keep else rows.schema
        new_part = f"{self.label}-{uuid.uuid4().hex[:8]}"
        file_format = self._store.file_format
        writer = file_format.writer(rows).partitionBy(*partition_by)
        writer.save(f"{self._store.root}/{table}/{new_part}")
        self._tables[table] = {
            "parts": [*retained_parts, new_part],
            "format": file_format.name,
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        return self.read(table, self.folders(table)[-1:])


class TableStore:
    """A folder of tables with a shared commit log. Assumes a single writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._log = CommitLog(spark, f"{root}/{_COMMITS}")

    def current(self) -> StoreSnapshot:
        """Return the snapshot at the latest commit."""
        return StoreSnapshot(self, self._log.latest())

    def as_of(self, label: str) -> StoreSnapshot:
        """Return the snapshot at the latest commit with the given label."""
        return StoreSnapshot(self, self._find(label))

    def labels(self) -> Iterator[str]:
        """Return the labels of all commits, newest first."""
        return (entry["label"] for entry in self._log.newest_first())

    @contextmanager
    def transaction(self, label: str) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        base_commit = self._log.latest()
        transaction = Transaction(self, base_commit, label)
        yield transaction
        self._log.append(transaction.entry(), after=base_commit)

    def restore(self, label: str) -> None:
        """Roll the tables back to an earlier commit. No data is copied."""
        self._log.append(self._find(label), after=self._log.latest())

    def expendable_folders(self, keep_commits: int = 1) -> list[str]:
        """List the table folders unreferenced by the latest commits, for a retention job to delete.

        This includes uncommitted folders from failed writes, so call it only when no write is active.
        """
        snapshots = [
            StoreSnapshot(self, entry)
            for entry in islice(self._log.newest_first(), keep_commits)
        ]
        names = {name for snapshot in snapshots for name in snapshot.names()}
        referenced = {
            folder
            for snapshot in snapshots
            for name in names
            for folder in snapshot.folders(name)
        }
        fs = FileSystem(self.spark)
        existing = {
            path for name in names for path in fs.children(f"{self.root}/{name}")
        }
        return sorted(existing - referenced)

    def _find(self, label: str) -> CommitEntry:
        for entry in self._log.newest_first():
            if entry["label"] == label:
                return entry
        raise LookupError(f"{self.root} has no commit labelled {label}")


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the new columns in ``other``. Types must not change."""
    existing_types = {field.name: field.dataType.simpleString() for field in schema}
    for field in other:
        if (
            field.name in existing_types
            and existing_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"column {field.name} is stored as {existing_types[field.name]}"
            )
    return StructType(
        [*schema, *(field for field in other if field.name not in existing_types)]
    )
