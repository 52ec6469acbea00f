"""Dashboard marts.

Each mart starts from a partial aggregation of the facts, so hot keys such as the walk-in account
or a peak day don't skew the shuffle. Window functions only run on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.money import mean_to_cents, percentage, sum_or_zero
from tillhouse.operators.joins import union_all


def build_customer_rollup(customer_totals: DataFrame) -> DataFrame:
    """Roll up to the ``total``, ``state`` and ``customer`` grains. Null states form one group."""
    grain = (
        when(grouping("state") == 1, "total")
        .when(grouping("customer_id") == 1, "state")
        .otherwise("customer")
    )
    # A rollup of empty input has no grand total, so always add a placeholder row with zero orders.
    placeholder = customer_totals.sparkSession.range(1).select(lit(0).alias("orders"))
    return (
        union_all([customer_totals, placeholder])
        .rollup("state", "customer_id")
        .agg(
            grain.alias("grain"),
            *[sum_or_zero(name).alias(name) for name in ("orders", "revenue")],
        )
        .filter((col("orders") > 0) | (col("grain") == "total"))
        .select("grain", "state", "customer_id", "orders", "revenue")
    )


def get_top_customers_by_state(
    customer_totals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by revenue in each state, breaking ties by lowest id.

    Spark applies the limit in every task before the shuffle, so no state needs a full sort.
    """
    rank_window = Window.partitionBy("state").orderBy(desc("revenue"), "customer_id")
    return (
        customer_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("state", "place", "customer_id", "customer_name", "orders", "revenue")
    )


def build_revenue_calendar(facts: DataFrame) -> DataFrame:
    """Return daily revenue from the first order date to the last, filling gaps with zero.

    The row count is bounded by the date range at any fact volume, so global windows are safe.
    """
    daily_revenue = (
        facts.filter(col("order_date").isNotNull())
        .groupBy(col("order_date").alias("sales_day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    gap_end_date = date_sub(lead("sales_day").over(Window.orderBy("sales_day")), 1)
    revenue = when(col("order_date") == col("sales_day"), col("revenue")).otherwise(0)
    return (
        daily_revenue.withColumn("until", coalesce(gap_end_date, "sales_day"))
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "sales_day"))))
        .withColumn("order_date", date_add("sales_day", "offset"))
        .select("order_date", revenue.alias("revenue"))
    )


def build_revenue_trend(facts: DataFrame) -> DataFrame:
    """Extend ``build_revenue_calendar`` with a running total and a seven-day moving average."""
    date_window = Window.orderBy("order_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    rolling_total = F.sum("revenue").over(rolling_window).cast("double")
    return build_revenue_calendar(facts).withColumns(
        {
            "running_revenue": F.sum("revenue").over(cumulative_window),
            "mean_7d": rolling_total / count("*").over(rolling_window),
        }
    )


def build_monthly_kpis(customer_monthly_totals: DataFrame) -> DataFrame:
    """Compute monthly revenue, orders, exact buyer count, average order value and growth.

    ``customer_monthly_totals`` has one row per customer and ``order_month``.
    """
    monthly_totals = customer_monthly_totals.groupBy("order_month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        count("*").alias("buyers"),
    )
    # A global window is safe here because there is only one row per month.
    month_window = Window.orderBy("order_month")
    revenue = col("revenue").cast("double")
    is_consecutive = lag("order_month").over(month_window) == add_months(
        "order_month", -1
    )
    previous_revenue = when(is_consecutive, lag(revenue).over(month_window))
    return monthly_totals.withColumns(
        {
            "average_order_value": mean_to_cents(col("revenue"), col("orders")).cast(
                "double"
            ),
            "growth_pct": percentage(revenue - previous_revenue, previous_revenue),
        }
    )


def reconcile_revenue(facts: DataFrame) -> DataFrame:
    """Return one row splitting fact revenue into the amounts each mart includes and excludes."""
    revenue = col("revenue")
    has_date = col("order_date").isNotNull()
    has_category = col("category").isNotNull()
    return facts.agg(
        count("*").alias("fact_rows"),
        sum_or_zero(revenue).alias("fact_revenue"),
        sum_or_zero(when(has_date, revenue)).alias("daily_mart_revenue"),
        sum_or_zero(when(~has_date, revenue)).alias("undated_revenue"),
        sum_or_zero(when(has_category, revenue)).alias("category_mart_revenue"),
        sum_or_zero(when(~has_category, revenue)).alias("uncategorized_revenue"),
    )


def summarize_sales_and_returns(facts: DataFrame) -> DataFrame:
    """Aggregate all sales, and the subset that are returns (negative quantity), by order date."""
    is_return = col("quantity") < 0
    return (
        facts.filter(col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            count("*").alias("sale_rows"),
            count_if(is_return).alias("return_rows"),
            sum_or_zero(when(is_return, col("revenue"))).alias("returned_revenue"),
            F.sum("revenue").alias("net_revenue"),
        )
    )
