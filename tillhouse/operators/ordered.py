"""Skew-tolerant window operations over each key's preceding rows.

A window partitioned by key sorts all of a key's rows in a single task. If there is a hot key, the
rows are first split into bounded range buckets on (key, order). Windows then run within each
bucket, and one summary row per bucket carries their state across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Session config for the row count a key must exceed before it can be considered hot.
HOT_KEY_MIN_ROWS_SETTING = "spark.tillhouse.hotKeyMinRows"
DEFAULT_HOT_KEY_MIN_ROWS = 20_000

# A window buffers an entire range bucket, so each is capped at 2 ** _RANGE_BUCKET_BITS rows.
_RANGE_BUCKET_BITS = 18

_RANGE_BUCKET = "_stretch"
_CARRY_IN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each key."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Check for key skew and split the rows into range buckets if there is a hot key."""
        if _has_hot_key(rows, keys):
            # Range bounds are sampled, so materialize to give every consumer the same buckets.
            sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
                *keys, *order
            )
            bucket_id = shiftright(monotonically_increasing_id(), _RANGE_BUCKET_BITS)
            rows = materialize(sorted_df.withColumn(_RANGE_BUCKET, bucket_id))
        return cls(rows, keys, order)

    def rows(self) -> DataFrame:
        """Return the DataFrame, including the columns added so far."""
        return self._rows.drop(_RANGE_BUCKET)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` in the key's preceding rows, or null if there is none."""
        previous = last(value, ignorenulls=True).over(_preceding_rows(self._window()))
        rows = self._rows.withColumn(name, previous)
        if self._is_cut:
            last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
            rows = self._carry(
                rows, last_value, lambda column: last(column, ignorenulls=True)
            )
            rows = rows.withColumn(name, coalesce(name, _CARRY_IN)).drop(_CARRY_IN)
        return replace(self, _rows=rows)

    def with_running_count(self, name: str, condition: Column) -> OrderedGroups:
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self._rows.withColumn(name, count_if(condition).over(running_window))
        if self._is_cut:
            rows = self._carry(rows, count_if(condition), F.sum)
            rows = rows.withColumn(name, col(name) + zeroifnull(_CARRY_IN)).drop(
                _CARRY_IN
            )
        return replace(self, _rows=rows)

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each key."""
        return self.with_running_count(name, lit(True))

    @property
    def _is_cut(self) -> bool:
        return _RANGE_BUCKET in self._rows.columns

    def _window(self) -> WindowSpec:
        partition_cols = [*self.keys, _RANGE_BUCKET] if self._is_cut else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _carry(
        self, rows: DataFrame, bucket_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add a carry-in column combining the aggregates of the key's preceding range buckets."""
        preceding = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(_RANGE_BUCKET)
        )
        carry_in = (
            self._rows.groupBy(*self.keys, _RANGE_BUCKET)
            .agg(bucket_agg.alias("_summary"))
            .select(
                *self.keys,
                _RANGE_BUCKET,
                combine("_summary").over(preceding).alias(_CARRY_IN),
            )
            .filter(col(_CARRY_IN).isNotNull())
        )
        # Safe to broadcast: at most one row per bucket, as only its first key can have a carry-in.
        return lookup(rows, broadcast(carry_in), [*self.keys, _RANGE_BUCKET], "left")


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check if any key exceeds both the hot-key minimum and the average shuffle partition size."""
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_MIN_ROWS_SETTING, str(DEFAULT_HOT_KEY_MIN_ROWS)))
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_size"))
    max_key_rows, total_rows = key_counts.agg(F.max("_size"), F.sum("_size")).first()
    return max_key_rows is not None and max_key_rows > max(
        min_rows, total_rows / n_partitions
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
