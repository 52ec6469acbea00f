"""Approximate KPIs from mergeable sketches, which avoid shuffling the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import union_labelled
from tillhouse.operators.profiling import SKETCH_BITS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# An estimate's rank error is roughly the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def build_daily_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of customers (a few KB at most) per order date."""
    return facts.groupBy("order_date").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Return orders and estimated distinct buyers by ``day``, by ``month`` and in ``total``.

    Only the daily sketches are read. Filter them first to get the total for any other period.
    """
    measures = (
        sum_or_zero("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )
    periods = {
        "day": sketches.groupBy(col("order_date").alias("period_start")),
        "month": sketches.groupBy(trunc("order_date", "month").alias("period_start")),
        "total": sketches.groupBy(),
    }
    return union_labelled(
        {grain: grouped.agg(*measures) for grain, grouped in periods.items()}, "grain"
    )


def estimate_order_value_quantiles(
    facts: DataFrame, group_col: str = "category"
) -> DataFrame:
    """Return the order count and estimated order value ``QUANTILES`` per non-null ``group_col``."""
    estimates = percentile_approx(
        col("revenue").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            count("*").alias("orders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
