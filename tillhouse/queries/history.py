"""SCD Type 2 history queries for customers and products."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.identity import cluster_customers_by_email
from tillhouse.contracts import LINE_NO
from tillhouse.operators import scd2
from tillhouse.plans import star
from tillhouse.plans.history import (
    get_latest_snapshot,
    merge_customers,
    rebuild_history,
)
from tillhouse.queries import DELIVERY_TIME
from tillhouse.queries.cleaning import basic_dim_customer, strict_silver_customers
from tillhouse.queries.workspace import store_table
from tillhouse.retail import (
    CUSTOMERS,
    SALES,
    STRICT,
    TRACKED_CUSTOMER_COLUMNS,
    TRACKED_PRODUCT_COLUMNS,
)
from tillhouse.sources.extracts import (
    read_delivery,
    read_extract,
    read_extract_or_empty,
)


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published customer history with typed values, timestamps and flags; empty if absent."""
    published = read_extract_or_empty(spark, data_dir, "prior_dim_customer")
    return scd2.read_dimension(published, CUSTOMERS)


def current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and state of each customer with a current version in the published history."""
    current = scd2.get_current_versions(dimension_load(spark, data_dir), CUSTOMERS.key)
    return current.select(CUSTOMERS.key, *star.CUSTOMER_ATTRIBUTES)


def scd2_initial_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DELIVERY_TIME,
) -> DataFrame:
    """Write the initial customer dimension with one open version per cleaned customer."""
    dimension = merge_customers(None, strict_silver_customers(spark, data_dir), at)
    return store_table("dim_customer", dimension, output)


def scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by classifying each customer as new, changed, unchanged or absent."""
    incoming = strict_silver_customers(spark, data_dir)
    history = dimension_load(spark, data_dir)
    return scd2.classify(history, incoming, CUSTOMERS.key, TRACKED_CUSTOMER_COLUMNS)


def scd2_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = DELIVERY_TIME,
) -> DataFrame:
    """Merge the cleaned incoming customers into the published history and write the result."""
    incoming = strict_silver_customers(spark, data_dir)
    dimension = merge_customers(dimension_load(spark, data_dir), incoming, at)
    return store_table("dim_customer", dimension.drop(LINE_NO), output)


def scd2_upgrade_legacy(
    spark: SparkSession, data_dir: str, at: datetime = DELIVERY_TIME
) -> DataFrame:
    """Migrate the basic job's unversioned customer dimension to SCD2 via the strict job's merge."""
    legacy_dimension = basic_dim_customer(spark, data_dir)
    return merge_customers(
        legacy_dimension, strict_silver_customers(spark, data_dir), at
    )


def scd2_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the history, adding the untracked ``loyalty_tier`` column."""
    snapshot_df, at = get_latest_snapshot(
        read_extract(spark, data_dir, "customer_snapshots")
    )
    history = dimension_load(spark, data_dir)
    incoming = STRICT["customers"].clean(snapshot_df)
    return merge_customers(
        history, incoming, at or DELIVERY_TIME, ["loyalty_tier"]
    ).drop(LINE_NO)


def scd2_history_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write the full customer history from the nightly snapshots."""
    snapshots = read_extract(spark, data_dir, "customer_snapshots")
    dimension = rebuild_history(
        snapshots, STRICT["customers"], TRACKED_CUSTOMER_COLUMNS
    )
    return store_table("dim_customer", dimension, output)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's category and list price history. Prices 4.5 and 4.50 compare equal."""
    snapshots = read_extract(spark, data_dir, "product_snapshots")
    return rebuild_history(snapshots, STRICT["products"], TRACKED_PRODUCT_COLUMNS)


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose published history is invalid, with counts by violation type."""
    return scd2.find_invalid_histories(dimension_load(spark, data_dir), CUSTOMERS.key)


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the published history so that versions are contiguous and the latest is current."""
    return scd2.repair_history(
        dimension_load(spark, data_dir), CUSTOMERS.key, TRACKED_CUSTOMER_COLUMNS
    )


def point_in_time_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strict fact with the customer's current state and state as of the order date."""
    delivery = read_delivery(spark, data_dir)
    versioned_facts = scd2.with_version_as_of(
        star.build_facts_from_delivery(delivery),
        dimension_load(spark, data_dir),
        CUSTOMERS.key,
        "order_date",
        [LINE_NO, "state"],
        asked=SALES.typed(delivery["sales"]),
    )
    return versioned_facts.select(
        "order_id",
        "order_date",
        "customer_id",
        "revenue",
        col("version")[LINE_NO].alias("version_line_no"),
        col("version.state").alias("state_then"),
        col("state").alias("state_now"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id to a cluster of ids linked by shared email addresses."""
    tables = ("raw_customers", "customer_snapshots", "prior_dim_customer")
    return cluster_customers_by_email(
        read_extract(spark, data_dir, name) for name in tables
    )
