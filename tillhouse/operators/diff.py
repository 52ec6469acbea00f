"""Comparing two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.columns import comma_list, differing_fields


def compare(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Pair up two tables that each have one row per key. A null key matches nothing.

    Returns the key, the whole rows as the structs ``old`` and ``new`` (null where absent) and
    ``changed_columns``: those of ``columns`` in which both rows exist and differ, else null.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, struct("*").alias(name))

    before, after = col("old"), col("new")
    changed = comma_list(differing_fields(before, after, columns))
    return (
        side(old, "old")
        .join(side(new, "new"), key, "full")
        .withColumn(
            "changed_columns", when(before.isNotNull() & after.isNotNull(), changed)
        )
    )


def outcome(
    *, only_old: str, only_new: str, changed: str, same: str | None = None
) -> Column:
    """The label, in the caller's words, for a row of ``compare``."""
    return (
        when(col("new").isNull(), only_old)
        .when(col("old").isNull(), only_new)
        .when(col("changed_columns").isNotNull(), changed)
        .otherwise(same)
    )
