"""The orders table, maintained from the order system's change data capture (CDC) feed.

Events may arrive late or more than once. Each stored order therefore records its last change, and
deleted orders are kept as tombstones, so an older event can never overwrite a newer one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.dedup import keep_last
from tillhouse.retail import SALES, STRICT
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.sources.keyed_table import STORED, KeyedTable
from tillhouse.sources.table_store import TableStore, Transaction

DELETE = "D"

# Changes to an order are sequenced by these columns, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "last_change_id")

SALE_SCHEMA = (
    "order_id string, order_date date, customer_id string, product_id string, "
    "quantity decimal(18,4), unit_price decimal(18,4)"
)
CHANGE_SCHEMA = "changed_at timestamp, last_change_id bigint, is_deleted boolean"

_ORDERS = KeyedTable("orders", ("order_id",), f"{SALE_SCHEMA}, {CHANGE_SCHEMA}")
_QUARANTINE = KeyedTable("quarantine", ("change_id",), SCHEMAS["order_changes"])


def get_latest_changes(change_feed: DataFrame) -> DataFrame:
    """Return the latest change per order, with typed columns. Any non-delete change is an upsert."""
    changes = SALES.typed(change_feed.filter(~SALES.lacks_key())).select(
        *SALES.columns,
        "changed_at",
        col("change_id").alias("last_change_id"),
        col("change_type").eqNullSafe(DELETE).alias("is_deleted"),
    )
    return keep_last(changes, [SALES.key], struct(*CHANGE_ORDER))


def to_baseline_changes(sales: DataFrame) -> DataFrame:
    """Convert typed sales to ``get_latest_changes`` rows that any real change supersedes."""
    return sales.select(
        *SALES.columns,
        lit(None).cast("timestamp_ltz").alias("changed_at"),
        lit(None).cast("bigint").alias("last_change_id"),
        lit(False).alias("is_deleted"),
    )


class OrderStore:
    """Stores orders, and a quarantine of changes with no order ID, under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def load(self, raw_sales: DataFrame, label: str = "load") -> None:
        """Initialize from a full sales delivery, keeping each order's first row even if invalid."""
        orders = (
            STRICT["sales"].screening().winners(raw_sales.filter(~SALES.lacks_key()))
        )
        with self.store.transaction(label) as txn:
            _ORDERS.replace(txn, to_baseline_changes(orders))

    def merge(self, change_feed: DataFrame, label: str = "feed") -> None:
        """Apply a change feed atomically. Readers see the previous version until it commits."""
        with self.store.transaction(label) as txn:
            self.apply(txn, change_feed)

    def apply(self, txn: Transaction, change_feed: DataFrame) -> None:
        """Apply a change feed within a transaction, writing only the changed orders."""
        missing_key_changes = change_feed.filter(SALES.lacks_key()).dropDuplicates(
            ["change_id"]
        )
        with cached(get_latest_changes(change_feed)) as latest_changes:
            changed_orders = _ORDERS.newer_than_stored(
                txn, latest_changes, CHANGE_ORDER
            )
            run_concurrently(
                txn.spark,
                partial(_ORDERS.upsert, txn, changed_orders.drop(STORED)),
                partial(_QUARANTINE.upsert, txn, missing_key_changes),
            )

    def orders(self) -> DataFrame:
        """Return the non-deleted orders, each with the ID of its last change, if any."""
        active_orders = _ORDERS.read(self.store.current()).filter(~col("is_deleted"))
        return active_orders.select(*SALES.columns, "last_change_id")

    def quarantine(self) -> DataFrame:
        """Return the raw changes that have no order ID, deduplicated by change ID."""
        return _QUARANTINE.read(self.store.current())
