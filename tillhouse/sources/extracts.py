"""Readers for Parquet extracts: deliveries, feeds and logs captured as tables.

Business values are raw strings, exactly as delivered. Each table is ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import empty_dataframe
from tillhouse.sources.filesystem import FileSystem

_CUSTOMER_SCHEMA = "customer_id string, customer_name string, email string, state string, signup_date string"
_PRODUCT_SCHEMA = (
    "product_id string, product_name string, category string, unit_price string"
)
_SALE_SCHEMA = (
    "order_id string, order_date string, customer_id string, product_id string, "
    "quantity string, unit_price string"
)

SCHEMAS = {
    # One nightly delivery of the three datasets, plus a second delivery of its sales.
    "raw_customers": f"line_no bigint, {_CUSTOMER_SCHEMA}",
    "raw_products": f"line_no bigint, {_PRODUCT_SCHEMA}",
    "raw_sales": f"line_no bigint, {_SALE_SCHEMA}",
    "raw_sales_faulty": f"line_no bigint, {_SALE_SCHEMA}, sales_channel string",
    # Full snapshots from subsequent nights; each snapshot_at corresponds to one source file.
    "customer_snapshots": (
        f"line_no bigint, snapshot_at timestamp, {_CUSTOMER_SCHEMA}, loyalty_tier string"
    ),
    "product_snapshots": f"line_no bigint, snapshot_at timestamp, {_PRODUCT_SCHEMA}",
    # Customer dimension history published by previous runs.
    "prior_dim_customer": (
        f"line_no bigint, {_CUSTOMER_SCHEMA}, "
        "effective_from string, effective_to string, is_current string"
    ),
    # The order system's CDC feed of inserts, updates and deletes.
    "order_changes": (
        f"change_id bigint, change_type string, changed_at timestamp, arrived_at timestamp, {_SALE_SCHEMA}"
    ),
    # Small files from individual stores, with one row each time a file was seen.
    "landing_files": (
        "file_id bigint, file_path string, dataset string, seen_at timestamp, file_text string"
    ),
    # Audit records from the stores' own runs, with details as a JSON string.
    "audit_records": (
        "batch_id string, job_name string, dataset string, stage string, status string, "
        "input_rows bigint, output_rows bigint, rejected_rows bigint, "
        "started_at timestamp, completed_at timestamp, details string"
    ),
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the extract ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_extract_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract, or return an empty DataFrame if it is missing, as on the first run."""
    if FileSystem(spark).exists(f"{folder}/{name}.parquet"):
        return read_extract(spark, folder, name)
    return empty_dataframe(spark, SCHEMAS[name])


def read_snapshots(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nightly customer and product snapshots, keyed by dataset name."""
    return {
        "customers": read_extract(spark, folder, "customer_snapshots"),
        "products": read_extract(spark, folder, "product_snapshots"),
    }


def read_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the nightly delivery's three raw datasets, keyed by dataset name."""
    datasets = ("customers", "products", "sales")
    return {
        dataset: read_extract(spark, folder, f"raw_{dataset}") for dataset in datasets
    }
