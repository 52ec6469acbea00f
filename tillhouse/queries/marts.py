"""Revenue marts, KPIs and the models built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tillhouse.analytics import categories, forecast, marts, sketches
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import union_all, union_labelled
from tillhouse.plans import backfill, star
from tillhouse.plans.silver import PARENT_DATASETS, clean_delivery
from tillhouse.queries.cleaning import strict_silver_products
from tillhouse.queries.workspace import store_table
from tillhouse.retail import (
    BASIC,
    CUSTOMERS,
    PRODUCTS,
    STRICT,
    CleaningProfile,
    basic_profile,
)
from tillhouse.sources.extracts import read_delivery, read_extract, read_snapshots


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict job's revenue per order date, sorted by date."""
    return star.daily_revenue(_load_facts(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict job's revenue per product category, highest first."""
    return star.revenue_by_category(
        star.aggregate_delivery_by_parent(read_delivery(spark, data_dir), PRODUCTS)
    )


def basic_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic job's revenue per order date, sorted by date. Null dates are excluded."""
    return star.daily_revenue(_load_facts(spark, data_dir, BASIC))


def basic_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic job's revenue per product category, highest first."""
    delivery = read_delivery(spark, data_dir)
    return star.revenue_by_category(
        star.aggregate_delivery_by_parent(delivery, PRODUCTS, profile=BASIC)
    )


def strict_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict job's total revenue, total orders and rejected lines."""
    delivery = read_delivery(spark, data_dir)
    cleaned = clean_delivery(delivery)
    # Rejected rows = input rows - valid rows. The valid sales count equals the order count.
    signed_counts = [
        raw_df.select(lit(1).alias("lines")) for raw_df in delivery.values()
    ]
    signed_counts += [
        cleaned[name].select(lit(-1).alias("lines")) for name in PARENT_DATASETS
    ]
    rejected_rows = union_all(signed_counts).agg(sum_or_zero("lines")).scalar() - col(
        "orders"
    )
    return _cast_value_to_double(
        star.strict_kpis(star.aggregate_sales(cleaned["sales"]), rejected_rows)
    )


def basic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic job's total revenue, total orders and average order value."""
    sales = clean_delivery(read_delivery(spark, data_dir), BASIC)["sales"]
    return _cast_value_to_double(star.basic_kpis(star.aggregate_sales(sales)))


def net_revenue_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basic job's daily net revenue and returns, allowing negative quantities."""
    profile = basic_profile(allow_negative_quantity=True)
    return marts.summarize_sales_and_returns(_load_facts(spark, data_dir, profile))


def nightly_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the status and KPIs the strict job would have published for each nightly snapshot."""
    sales = read_extract(spark, data_dir, "raw_sales")
    return backfill.compute_nightly_kpis(read_snapshots(spark, data_dir), sales)


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and revenue by customer, by state and overall."""
    return marts.build_customer_rollup(
        star.aggregate_delivery_by_parent(read_delivery(spark, data_dir), CUSTOMERS)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with a running total and seven-day moving average."""
    return marts.build_revenue_trend(_load_facts(spark, data_dir))


def monthly_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, buyers, average order value and growth per month."""
    delivery = read_delivery(spark, data_dir)
    month = trunc("order_date", "month")
    totals = star.aggregate_delivery_by_parent(
        delivery, CUSTOMERS, month.alias("order_month")
    )
    return marts.build_monthly_kpis(totals)


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each state."""
    return marts.get_top_customers_by_state(
        star.aggregate_delivery_by_parent(read_delivery(spark, data_dir), CUSTOMERS)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue excluded from each job's marts because of a null date or category."""
    totals = {
        name: marts.reconcile_revenue(_load_facts(spark, data_dir, profile))
        for name, profile in (("strict", STRICT), ("basic", BASIC))
    }
    return union_labelled(totals, "profile")


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and estimate distinct buyers by day, by month and overall."""
    daily_sketches = sketches.build_daily_buyer_sketches(_load_facts(spark, data_dir))
    return sketches.estimate_buyers_by_period(
        store_table("daily_buyer_sketches", daily_sketches, output)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category."""
    return sketches.estimate_order_value_quantiles(_load_facts(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast against actuals, holding out the last four weeks."""
    return forecast.backtest(marts.build_revenue_calendar(_load_facts(spark, data_dir)))


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each named product without using its own category label."""
    return categories.suggest_categories(strict_silver_products(spark, data_dir))


def _load_facts(
    spark: SparkSession, data_dir: str, profile: CleaningProfile = STRICT
) -> DataFrame:
    return star.build_facts_from_delivery(read_delivery(spark, data_dir), profile)


def _cast_value_to_double(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("value", col("value").cast("double"))
