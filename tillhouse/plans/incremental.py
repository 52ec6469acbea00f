"""Incremental maintenance of the sales fact table and revenue mart.

When an order changes, its previous contribution is subtracted from the mart and its new one is
added. Amounts are exact decimals, so the result is identical to a full rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillhouse.functions.money import MONEY_TYPE, line_revenue, negate_amount
from tillhouse.operators.cleaning import DatasetCleaner
from tillhouse.operators.joins import lookup
from tillhouse.operators.validation import passes_value_rules
from tillhouse.plans.orders import (
    CHANGE_ORDER,
    CHANGE_SCHEMA,
    SALE_SCHEMA,
    get_latest_changes,
    to_baseline_changes,
)
from tillhouse.plans.silver import PARENT_DATASETS, Delivery, clean_parents
from tillhouse.plans.star import (
    CUSTOMER_ATTRIBUTES,
    FACT_COLUMNS,
    PRODUCT_ATTRIBUTES,
    fact_sales,
)
from tillhouse.retail import STRICT
from tillhouse.session import cached, for_each_table
from tillhouse.sources.keyed_table import STORED, KeyedTable
from tillhouse.sources.table_store import StoreSnapshot, TableStore, Transaction

FACT_SCHEMA = (
    f"{SALE_SCHEMA}, customer_name string, state string, product_name string, category string, "
    f"revenue {MONEY_TYPE}"
)


def build_facts_with_tombstones(
    sales: DataFrame, parents: Delivery, cleaner: DatasetCleaner
) -> DataFrame:
    """Convert typed sales to fact rows, marking invalid sales as tombstones with null ``revenue``.

    A sale that becomes invalid must still be written, or its previous version would stay current.
    """
    is_valid = passes_value_rules(cleaner.rules)
    for dataset, join_key, attributes in (
        ("customers", "customer_id", CUSTOMER_ATTRIBUTES),
        ("products", "product_id", PRODUCT_ATTRIBUTES),
    ):
        parent = parents[dataset].select(
            join_key, *attributes, lit(True).alias(f"_in_{dataset}")
        )
        sales = lookup(sales, parent, [join_key], "left")
        is_valid &= col(f"_in_{dataset}")
    facts = sales.withColumn("revenue", when(is_valid, line_revenue()))
    return facts.drop("_in_customers", "_in_products")


@dataclass(frozen=True)
class IncrementalRevenueMart:
    """A keyed ``facts`` table and a ``mart`` of order count and revenue grouped by the mart's keys.

    The ``order`` columns determine the latest version of a fact. Null revenue marks a tombstone,
    and facts with a null in any mart key are excluded from the mart.
    """

    facts: KeyedTable
    mart: KeyedTable
    order: tuple[str, ...]

    def start(self, txn: Transaction, initial_facts: DataFrame) -> None:
        """Write the initial facts and build the mart from them."""
        stored = self.facts.replace(txn, initial_facts)
        entries = stored.select(inline(array(self._entry(struct("*"), 1))))
        self.mart.replace(txn, self._summed(entries))

    def apply(self, txn: Transaction, updates: DataFrame) -> None:
        """Upsert facts that are new or newer than the stored version, and update affected mart rows."""
        with (
            cached(updates),
            cached(self.facts.newer_than_stored(txn, updates, self.order)) as changes,
        ):
            self.facts.upsert(txn, changes.drop(STORED))
            entries = array(self._entry(struct("*"), 1), self._entry(col(STORED), -1))
            deltas = self._summed(changes.select(inline(entries)))
            current_totals = self.mart.matching(txn, deltas)
            self.mart.upsert(txn, self._summed(deltas.unionByName(current_totals)))

    def read_facts(self, snapshot: StoreSnapshot) -> DataFrame:
        return self.facts.read(snapshot).filter(col("revenue").isNotNull())

    def read_mart(self, snapshot: StoreSnapshot) -> DataFrame:
        """Read the mart, excluding groups with no remaining orders."""
        return self.mart.read(snapshot).filter(col("orders") > 0)

    def _entry(self, fact: Column, sign: int) -> Column:
        revenue = fact["revenue"] if sign > 0 else negate_amount(fact["revenue"])
        group_cols = [fact[key].alias(key) for key in self.mart.keys]
        return struct(*group_cols, lit(sign).alias("orders"), revenue.alias("revenue"))

    def _summed(self, entries: DataFrame) -> DataFrame:
        return (
            entries.dropna()
            .groupBy(*self.mart.keys)
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        )


_REVENUE_MART = IncrementalRevenueMart(
    facts=KeyedTable("fact_sales", ("order_id",), f"{FACT_SCHEMA}, {CHANGE_SCHEMA}"),
    mart=KeyedTable(
        "revenue_by_date_and_category",
        ("order_date", "category"),
        f"order_date date, category string, orders bigint, revenue {MONEY_TYPE}",
    ),
    order=CHANGE_ORDER,
)


class IncrementalGold:
    """Strict facts and revenue by date and category, built once and updated from order changes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def build(self, delivery: Delivery, label: str = "build") -> None:
        """Write the cleaned parent tables, facts and mart from a full delivery."""
        with self.store.transaction(label) as txn:
            parents = for_each_table(clean_parents(delivery), txn.replace)
            sales = to_baseline_changes(
                STRICT["sales"].screening().candidates(delivery["sales"])
            )
            _REVENUE_MART.start(
                txn, fact_sales(sales, parents["customers"], parents["products"])
            )

    def refresh(self, change_feed: DataFrame, label: str = "feed") -> None:
        """Apply order changes in one commit. They can add, fix, invalidate, regroup or delete facts."""
        with self.store.transaction(label) as txn:
            self.apply(txn, change_feed)

    def apply(self, txn: Transaction, change_feed: DataFrame) -> None:
        """Apply order changes within a transaction."""
        parents = {name: txn.read(name) for name in PARENT_DATASETS}
        updates = build_facts_with_tombstones(
            get_latest_changes(change_feed), parents, STRICT["sales"]
        )
        revenue = when(~col("is_deleted"), col("revenue"))
        _REVENUE_MART.apply(txn, updates.withColumn("revenue", revenue))

    def facts(self) -> DataFrame:
        return _REVENUE_MART.read_facts(self.store.current()).select(*FACT_COLUMNS)

    def mart(self) -> DataFrame:
        return _REVENUE_MART.read_mart(self.store.current())
