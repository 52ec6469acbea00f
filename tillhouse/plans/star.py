"""Build the star schema: the sales fact table, the two revenue marts and the KPIs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from tillhouse.contracts import Contract
from tillhouse.functions.money import (
    MONEY_TYPE,
    line_revenue,
    mean_to_cents,
    round_to_cents,
    sum_or_zero,
)
from tillhouse.operators.joins import lookup, union_labelled, with_match
from tillhouse.operators.packed_joins import lookup_packed
from tillhouse.plans.silver import Delivery, clean_parents
from tillhouse.retail import CONTRACTS, SALES, STRICT, CleaningProfile

CUSTOMER_ATTRIBUTES = ("customer_name", "state")
PRODUCT_ATTRIBUTES = ("product_name", "category")
FACT_COLUMNS = (*SALES.columns, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, "revenue")


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    materialized: bool = False,
) -> DataFrame:
    """Inner join sales to customer and product attributes and compute revenue at the price paid.

    All columns of ``sales`` are preserved; names that collide with an attribute are prefixed.
    If the inputs are ``materialized``, and so cheap to rescan, use a join that shuffles fewer bytes.
    """
    attributes = {*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, "revenue"}
    column_renames = {
        name: f"sale_{name}" for name in sales.columns if name.lower() in attributes
    }
    facts = sales.withColumnsRenamed(column_renames)
    parents = {
        "customer_id": customers.select("customer_id", *CUSTOMER_ATTRIBUTES),
        "product_id": products.select("product_id", *PRODUCT_ATTRIBUTES),
    }
    if materialized:
        facts = lookup_packed(facts, parents)
    else:
        for join_key, parent_df in parents.items():
            facts = lookup(facts, parent_df, [join_key])
    return facts.withColumn("revenue", line_revenue())


def build_facts_from_delivery(
    delivery: Delivery, profile: CleaningProfile = STRICT
) -> DataFrame:
    """Build sales facts from raw rows. One join per parent table both validates and enriches."""
    parents = clean_parents(delivery, profile)
    sales = profile["sales"].candidates(delivery["sales"])
    return fact_sales(sales, parents["customers"], parents["products"])


def aggregate_sales(sales: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``revenue``, ``orders`` and ``order_revenue`` (sales with an order id) per group.

    Cleaned sales and facts have one row per order, so a distinct count is unnecessary.
    """
    revenue = line_revenue()
    return sales.groupBy(*group_by).agg(
        F.sum(revenue).alias("revenue"),
        count("order_id").alias("orders"),
        F.sum(when(col("order_id").isNotNull(), revenue)).alias("order_revenue"),
    )


def aggregate_sales_by_parent(
    sales: DataFrame, parents: DataFrame, join_key: str, *group_by: Column
) -> DataFrame:
    """Apply ``aggregate_sales`` per parent key and inner join the totals to ``parents``.

    Pre-aggregating collapses skewed keys, such as the walk-in customer or a best seller, to one
    row per group, and avoids a separate shuffle of sales for the join.
    """
    return aggregate_sales(sales, join_key, *group_by).join(parents, join_key)


def aggregate_delivery_by_parent(
    delivery: Delivery,
    parent: Contract,
    *group_by: Column,
    profile: CleaningProfile = STRICT,
) -> DataFrame:
    """Clean raw rows and apply ``aggregate_sales_by_parent``, for marts that only need totals."""
    parents = clean_parents(delivery, profile)
    sales = profile["sales"].candidates(delivery["sales"])
    for other_dataset in parents.keys() - {parent.dataset}:
        sales = with_match(
            sales, parents[other_dataset], [CONTRACTS[other_dataset].key]
        )
    return aggregate_sales_by_parent(
        sales, parents[parent.dataset], parent.key, *group_by
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Return revenue per order date, sorted by date. Null dates are excluded."""
    return revenue_by(facts, "order_date").orderBy("order_date")


def revenue_by_category(facts: DataFrame) -> DataFrame:
    """Return revenue per category, highest first. Null categories are excluded."""
    return revenue_by(facts, "category").orderBy(desc("revenue"), "category")


def revenue_by(facts: DataFrame, column: str) -> DataFrame:
    """Sum unrounded revenue per non-null value of ``column``, from facts or pre-aggregated totals."""
    non_null_df = facts.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(F.sum("revenue").alias("revenue"))


def strict_kpis(totals: DataFrame, rejected_rows: Column) -> DataFrame:
    """Return total revenue, total orders and the rejected row count across all datasets."""
    return _build_kpi_table(totals, rejected_rows=rejected_rows)


def basic_kpis(totals: DataFrame) -> DataFrame:
    """Return total revenue, total orders and the average value of sales with an order id."""
    average = mean_to_cents(col("order_revenue"), col("orders"))
    return _build_kpi_table(totals, average_order_value=average)


def summarize_gold(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the gold layer: dimension and fact row counts, plus all mart and KPI values."""

    def select_metrics(table: str, label: Column, value: Column) -> DataFrame:
        columns = label.cast("string").alias("label"), value.cast(MONEY_TYPE).alias(
            "value"
        )
        return gold[table].select(*columns)

    row_count_metric = (lit("rows"), count("*"))
    revenue = col("revenue")
    metric_specs = {
        "dim_customer": row_count_metric,
        "dim_product": row_count_metric,
        "fact_sales": row_count_metric,
        "daily_revenue": (col("order_date"), revenue),
        "revenue_by_category": (col("category"), revenue),
        "kpis": (col("metric"), col("value")),
    }
    tables = {
        table: select_metrics(table, label, value)
        for table, (label, value) in metric_specs.items()
    }
    return union_labelled(tables, "gold_table")


def _build_kpi_table(totals: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Build KPIs from ``aggregate_sales`` output at any grain.

    ``extra_metrics`` are evaluated against the grand totals.
    """
    measures = ("revenue", "orders", "order_revenue")
    grand_totals = totals.agg(*[sum_or_zero(name).alias(name) for name in measures])
    base_metrics = {
        "total_revenue": round_to_cents(col("revenue")),
        "total_orders": col("orders"),
    }
    metrics = {
        name: value.cast("decimal(32,2)")
        for name, value in (base_metrics | extra_metrics).items()
    }
    return grand_totals.withColumns(metrics).unpivot(
        [], list(metrics), "metric", "value"
    )
