"""Connected components of items linked, directly or transitively, by shared values.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the longest
path, and the edge count never grows. Every step is a partial aggregation or a lookup join, so no
task holds an entire component, and a value shared by n items produces n edges rather than n squared.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialized


def cluster_by_shared_value(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    """Return each distinct non-null item with its ``cluster_id`` and ``cluster_size``.

    The cluster id is the minimum item in the cluster. Nulls in ``value_col`` create no edges.
    """
    pairs_df = materialize(
        df.filter(col(item_col).isNotNull()).select(item_col, value_col).distinct()
    )
    shared_values_df = (
        pairs_df.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.min(item_col).alias("low"), count("*").alias("_items"))
        .filter(col("_items") > 1)
    )
    edges_df = lookup(pairs_df, shared_values_df, [value_col]).select(
        col(item_col).alias("high"), "low"
    )
    stars_df = contract_to_stars(edges_df.filter(col("high") != col("low")))

    members_df = (
        pairs_df.select(item_col)
        .distinct()
        .join(stars_df.withColumnRenamed("high", item_col), item_col, "left")
        .select(item_col, coalesce("low", item_col).alias("cluster_id"))
    )
    leaf_counts_df = stars_df.groupBy(col("low").alias("cluster_id")).agg(
        count("*").alias("_others")
    )
    return lookup(members_df, leaf_counts_df, ["cluster_id"], "left").select(
        item_col, "cluster_id", (zeroifnull("_others") + 1).alias("cluster_size")
    )


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each node points to its component's minimum node."""
    with ExitStack() as stack:
        edges_df = stack.enter_context(materialized(edges_df.distinct()))
        while not _is_star_forest(edges_df):
            # Delete the previous iteration's edges as soon as the new ones are materialized.
            with stack.pop_all():
                edges_df = stack.enter_context(
                    materialized(_small_star(_large_star(edges_df)))
                )
        return materialize(edges_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges_df, min_neighbour_df, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges_df, min_neighbour_df, ["high"])
    return joined_df.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees_df.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
