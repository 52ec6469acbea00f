"""Ordered deduplication: an explicit ordering determines which row survives for each key.

These operators use aggregations rather than ranking windows. Partial aggregation reduces each
task's rows to one per key before the shuffle, so even a placeholder key on a third of all rows
causes no skew. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tillhouse.functions.columns import quoted

KEY_COUNT = "_copies"
IS_DUPLICATE = "_is_duplicate"


class Keep(Enum):
    """Whether to keep the first or last row for each key."""

    FIRST = "first"
    LAST = "last"


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    keep: Keep,
    always_read: Collection[str] = (),
) -> DataFrame:
    """Return the first or last row for each key, with the key's input row count as ``KEY_COUNT``.

    ``order_by`` must not be null; use a struct to order by several columns or by a nullable one.
    Columns are aggregated separately so that unused ones can be pruned from the scan. The columns
    in ``always_read`` are aggregated as a single struct, which is cheaper.
    """
    agg_func = min_by if keep is Keep.FIRST else max_by
    value_cols = [name for name in df.columns if name not in keys]
    struct_cols = [name for name in value_cols if name in always_read]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*map(quoted, struct_cols)), order_by).alias("_bundle"),
        *[
            agg_func(quoted(name), order_by).alias(name)
            for name in value_cols
            if name not in struct_cols
        ],
        count("*").alias(KEY_COUNT),
    )
    return deduped_df.select("*", "_bundle.*").select(
        *map(quoted, df.columns), KEY_COUNT
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the earliest row for each key."""
    return deduplicate(df, keys, order_by, Keep.FIRST).drop(KEY_COUNT)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the latest row for each key."""
    return deduplicate(df, keys, order_by, Keep.LAST).drop(KEY_COUNT)


def flag_duplicates(
    df: DataFrame, keys: Sequence[Column | str], position_col: str, keep: Keep
) -> DataFrame:
    """Add ``IS_DUPLICATE``, which is true for all but the surviving row of each key."""
    agg_func = F.min if keep is Keep.FIRST else F.max
    survivors_df = (
        df.groupBy(*keys)
        .agg(agg_func(position_col).alias(position_col))
        .select(position_col)
    )
    return join_survivors(df, survivors_df, position_col)


def join_survivors(
    df: DataFrame, survivors_df: DataFrame, position_col: str
) -> DataFrame:
    """Left join ``df`` to ``survivors_df`` and flag unmatched rows with ``IS_DUPLICATE``.

    The join key is ``position_col``, which must be unique, so duplicates of a hot key stay spread
    across all partitions.
    """
    # Force a sort-merge join: nearly all rows survive, even if their compressed size looks small.
    hinted_df = survivors_df.withColumnRenamed(position_col, "_winner").hint("merge")
    joined_df = df.join(hinted_df, col(position_col) == col("_winner"), "left")
    return joined_df.withColumn(IS_DUPLICATE, col("_winner").isNull()).drop("_winner")


def find_key_conflicts(
    df: DataFrame, key: str, value_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Report duplicate non-null keys and whether their first and last rows differ on ``value_cols``."""
    variants_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key, *value_cols)
        .agg(
            count("*").alias("_rows"),
            F.min(position_col).alias("_first"),
            F.max(position_col).alias("_last"),
        )
    )
    return (
        variants_df.groupBy(key)
        .agg(
            F.sum("_rows").alias("copies"),
            count("*").alias("variants"),
            F.min("_first").alias(f"first_{position_col}"),
            F.max("_last").alias(f"last_{position_col}"),
            (min_by("_last", "_first") != F.max("_last")).alias("winners_differ"),
        )
        .filter(col("copies") > 1)
    )
