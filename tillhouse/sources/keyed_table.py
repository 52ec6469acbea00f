"""A merge-on-read table with one row per key, whose upserts write only the changed rows.

Rewriting the whole table for every batch would make a small batch as expensive as a full load.
Changes are appended instead, and reads deduplicate to the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from tillhouse.functions.columns import all_of
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import lookup, union_all, with_match, anti_join
from tillhouse.operators.screening import BloomFilter, split_by_bloom_filters
from tillhouse.session import get_broadcast_threshold, is_broadcastable, empty_dataframe
from tillhouse.sources.table_store import StoreSnapshot, Transaction

STORED = "_stored"

_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class KeyedTable:
    """The definition of a keyed table in a ``TableStore``.

    ``max_folders`` limits read amplification: an upsert that exceeds it also compacts the table.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    max_folders: int = 16

    def read(self, tables: StoreSnapshot) -> DataFrame:
        """Return the latest row per key. Base rows are shuffled only if they may have changed."""
        if self.name not in tables:
            return empty_dataframe(tables.spark, self.schema)
        return self._merged(tables, tables.folders(self.name))

    def matching(self, tables: StoreSnapshot, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key occurs in ``rows``.

        Each folder is filtered to those keys before deduplication, and the key range is pushed
        down to its scan. If the keys fit within the broadcast threshold, no other stored rows are
        shuffled, however many changes have accumulated. Otherwise, a Bloom filter prunes the
        stored rows before the shuffle.
        """
        if self.name not in tables:
            return empty_dataframe(tables.spark, self.schema)
        keys = rows.select(*self.keys)
        distinct_keys = keys.distinct()
        can_broadcast, in_range = self._measure(distinct_keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if can_broadcast:
                return with_match(
                    df.filter(in_range), broadcast(distinct_keys), self.keys
                )
            candidates_df, _ = split_by_bloom_filters(
                df.filter(in_range), [BloomFilter(self.keys, keys)]
            )
            return with_match(candidates_df, distinct_keys, self.keys)

        return self._newest(tables, tables.folders(self.name), filter_by_keys)

    def newer_than_stored(
        self, tables: StoreSnapshot, rows: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Filter ``rows`` (one per key) to those that are new or follow the stored row in ``order``.

        The row that each would replace is added as the struct ``STORED``, null for a new key.
        """
        stored_df = self.matching(tables, rows).select(
            *self.keys, struct("*").alias(STORED)
        )
        stored_order = struct(*[col(STORED)[name].alias(name) for name in order])
        joined_df = lookup(rows, stored_df, self.keys, "left")
        return joined_df.filter(col(STORED).isNull() | (struct(*order) > stored_order))

    def replace(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` (one per key) and return the written rows."""
        return transaction.replace(self.name, self._sorted(rows))

    def upsert(self, transaction: Transaction, rows: DataFrame) -> None:
        """Upsert ``rows`` (one per key), replacing any stored rows with the same keys."""
        transaction.append(self.name, self._sorted(rows))
        transaction.compact(
            self.name,
            self.max_folders,
            lambda folders: self._sorted(self._merged(transaction, folders)),
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        """Sort each partition by key so that key range filters can skip row groups and pages."""
        return rows.sortWithinPartitions(*self.keys)

    def _measure(self, keys: DataFrame) -> tuple[bool, Column]:
        """Return whether the distinct keys are small enough to broadcast, and a key range filter."""
        size = F.sum(octet_length(concat_ws("", *self.keys)) + _ROW_OVERHEAD_BYTES)
        range_exprs = [
            array(F.min(key), F.max(key)).cast("array<string>") for key in self.keys
        ]
        n_bytes, *ranges = keys.agg(zeroifnull(size), *range_exprs).first()
        in_range = all_of(
            col(key).isNull()
            | col(key).between(*[lit(bound).cast(dtype) for bound in bounds])
            for (key, dtype), bounds in zip(keys.dtypes, ranges, strict=True)
        )
        return n_bytes <= get_broadcast_threshold(keys.sparkSession), in_range

    def _merged(self, tables: StoreSnapshot, folders: Sequence[str]) -> DataFrame:
        base_folder, *change_folders = folders
        base_df = tables.read(self.name, [base_folder])
        if not change_folders:
            return base_df
        changed_keys = tables.read(self.name, change_folders).select(*self.keys)
        latest_df = self._newest(tables, change_folders)
        if is_broadcastable(changed_keys):
            return anti_join(base_df, changed_keys, self.keys).unionByName(latest_df)
        candidates_df, unchanged_df = split_by_bloom_filters(
            base_df, [BloomFilter(self.keys, changed_keys)]
        )
        return union_all(
            [unchanged_df, anti_join(candidates_df, changed_keys, self.keys), latest_df]
        )

    def _newest(
        self,
        tables: StoreSnapshot,
        folders: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        folder_dfs = [prefilter(tables.read(self.name, [folder])) for folder in folders]
        if len(folder_dfs) == 1:
            return folder_dfs[0]
        indexed_df = union_all(
            df.withColumn("_folder", lit(i)) for i, df in enumerate(folder_dfs)
        )
        return keep_last(indexed_df, self.keys, "_folder").drop("_folder")
