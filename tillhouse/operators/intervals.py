"""As-of lookups against date intervals that may overlap.

Intervals have ``START``, ``END`` and ``VALUE`` columns. Bounds are days since the Unix epoch;
``END`` is exclusive, and null if open-ended. Where intervals overlap, the maximum value applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.operators.joins import lookup, union_all

START = "_start_day"
END = "_end_day"
VALUE = "_value"

# Open-ended intervals use a sentinel end day beyond the year 9999.
_TOP_LEVEL = 22
_OPEN_END_DAY = 1 << _TOP_LEVEL


def with_value_as_of(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    day: Column,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add the ``VALUE`` in effect for each row's key on ``day``, or null if there is none.

    Values are resolved once per distinct (key, day) by sorting those days together with the
    intervals, so ``df`` only needs an equi-join. ``keys_df`` is an optional, cheaper source of
    keys and days, and must cover all those in ``df``.
    """
    days = (df if keys_df is None else keys_df).select(key, day.alias(START)).distinct()
    starts = build_timeline(intervals, key).select(
        key, START, struct(END, VALUE).alias("_span")
    )
    running_window = Window.partitionBy(key).orderBy(START)
    resolved = (
        union_all([starts, days])
        .withColumn("_latest", last("_span", ignorenulls=True).over(running_window))
        .filter(col("_span").isNull() & (col(START) < col("_latest")[END]))
        .select(key, START, col("_latest")[VALUE].alias(VALUE))
    )
    return lookup(df.withColumn(START, day), resolved, [key, START], "left").drop(START)


def build_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Return non-overlapping intervals that preserve the effective value on every day.

    The result has at most one interval per key and calendar day, regardless of input size.
    Intervals with identical bounds are merged first, so the date range also bounds window sizes.
    """
    merged = (
        intervals.withColumn(END, coalesce(END, lit(_OPEN_END_DAY)))
        .filter(col(START) < col(END))
        .groupBy(key, START, END)
        .agg(F.max(VALUE).alias(VALUE))
    )
    key_window = Window.partitionBy(key)
    overlaps_next = (col(END) > lead(START).over(key_window.orderBy(START))).eqNullSafe(
        True
    )
    flagged = merged.withColumn("_tangled", overlaps_next).withColumn(
        "_tangled", F.max("_tangled").over(key_window)
    )
    non_overlapping = flagged.filter(~col("_tangled")).drop("_tangled")
    return non_overlapping.unionByName(
        _resolve_overlaps(flagged.filter("_tangled"), key)
    )


def _resolve_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Resolve overlaps by dyadic decomposition, avoiding pairwise interval comparisons.

    Days are grouped into aligned blocks of 1, 2, 4, ... days. An interval is the union of at most
    two blocks of each size, and a day lies in exactly one block of each size. Joining the maximum
    value per block to the interval boundaries therefore gives the maximum for each segment.
    """
    level = explode(sequence(lit(0), lit(_TOP_LEVEL))).alias("_level")
    block_size = F.pow(lit(2), col("_level"))
    first = ceil(col(START) / block_size)
    end = floor(col(END) / block_size)
    # An edge block is needed at this level only if the interval does not also cover its sibling.
    edge_blocks = array(when(first % 2 != 0, first), when(end % 2 != 0, end - 1))
    max_per_block = (
        intervals.select("*", level)
        .filter(first < end)
        .select(key, VALUE, "_level", explode(edge_blocks).alias("_block"))
        .filter(col("_block").isNotNull())
        .groupBy(key, "_level", "_block")
        .agg(F.max(VALUE).alias(VALUE))
    )
    boundaries = intervals.select(
        key, explode(array(START, END)).alias("_day")
    ).distinct()
    segments = (
        boundaries.select("*", level)
        .withColumn("_block", floor(col("_day") / block_size))
        .join(max_per_block, [key, "_level", "_block"], "left")
        .groupBy(key, col("_day").alias(START))
        .agg(F.max(VALUE).alias(VALUE))
        .withColumn(END, lead(START).over(Window.partitionBy(key).orderBy(START)))
    )
    return segments.filter(col(VALUE).isNotNull())
