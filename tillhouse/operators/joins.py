"""Many-to-one joins and unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.columns import all_of


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, many-to-one to ``lookup_df``.

    Join keys use null-safe equality. ``extra_condition`` is ANDed with the key comparison.

    There is no join hint because dimensions grow over time: Spark broadcasts ``lookup_df`` while
    it is under the broadcast threshold and shuffles otherwise. Adaptive query execution can then
    split skewed partitions, but only if each side has its own shuffle directly below the join.
    With plain equality, a table just deduplicated on the same key would skip that shuffle.
    Null-safe equality partitions on a different expression, which guarantees it.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    if extra_condition is not None:
        condition &= extra_condition
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_match(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df`` (left semi join)."""
    return lookup(df, lookup_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``."""
    return lookup(df, lookup_df.select(*keys), keys, "left_anti")


def flag_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column marking keys found in ``lookup_df``, preserving row count."""
    distinct_keys = lookup_df.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup(df, distinct_keys, keys, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
