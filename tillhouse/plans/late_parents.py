"""Late-arriving dimensions: find missing customers and products, and reprocess quarantined sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, lit, struct, when

from tillhouse.contracts import LINE_NO
from tillhouse.functions.instants import utc_date
from tillhouse.operators.cleaning import INVALID, REJECT_KIND
from tillhouse.operators.joins import union_labelled
from tillhouse.operators.validation import passes_value_rules
from tillhouse.plans.history import SNAPSHOT_AT, clean_snapshots
from tillhouse.plans.silver import PARENT_DATASETS, Delivery, clean_parents
from tillhouse.plans.star import FACT_COLUMNS, fact_sales
from tillhouse.retail import CONTRACTS, SALES, STRICT
from tillhouse.session import for_each_table
from tillhouse.sources.table_store import TableStore

PARENT_KEY = ("parent", "parent_key")


def find_missing_parents(delivery: Delivery) -> DataFrame:
    """Return the foreign keys that have no match in silver, with the number of affected sales.

    Only the first row of each order is considered. ``cause`` is ``rejected`` if the parent was
    delivered but failed validation, and ``absent`` if it was not delivered.
    """
    foreign_keys = [
        struct(lit(name).alias("parent"), col(CONTRACTS[name].key).alias("parent_key"))
        for name in PARENT_DATASETS
    ]
    referenced_keys = (
        STRICT["sales"]
        .winners(delivery["sales"])
        .select("order_date", inline(array(*foreign_keys)))
        .filter(col("parent_key").isNotNull())
        .groupBy(*PARENT_KEY)
        .agg(
            count("*").alias("sale_rows"), F.min("order_date").alias("first_order_date")
        )
    )

    def validate_parent(name: str) -> DataFrame:
        cleaner = STRICT[name]
        return cleaner.winners(delivery[name]).select(
            col(cleaner.contract.key).alias("parent_key"),
            passes_value_rules(cleaner.rules).alias("is_kept"),
        )

    delivered_keys = union_labelled(
        {name: validate_parent(name) for name in PARENT_DATASETS}, "parent"
    )
    cause = when(col("is_kept").isNull(), "absent").when(~col("is_kept"), "rejected")
    return (
        referenced_keys.join(delivered_keys, list(PARENT_KEY), "left")
        .select(*PARENT_KEY, cause.alias("cause"), "sale_rows", "first_order_date")
        .filter(col("cause").isNotNull())
    )


def with_first_arrival(
    missing_keys: DataFrame, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each key's first valid snapshot time, if any, to the output of ``find_missing_parents``.

    ``days_late`` is measured from the first order that references the key.
    """

    def get_valid_keys(name: str) -> DataFrame:
        valid_df = clean_snapshots(snapshots[name], STRICT[name])
        return valid_df.select(
            col(CONTRACTS[name].key).alias("parent_key"), SNAPSHOT_AT
        )

    first_arrivals = (
        union_labelled(
            {name: get_valid_keys(name) for name in PARENT_DATASETS}, "parent"
        )
        .groupBy(*PARENT_KEY)
        .agg(F.min(SNAPSHOT_AT).alias("first_valid_at"))
    )
    days_late = datediff(utc_date(col("first_valid_at")), "first_order_date")
    return missing_keys.join(first_arrivals, list(PARENT_KEY), "left").withColumn(
        "days_late", days_late
    )


class QuarantineRelease:
    """Tracks one run's released and still-quarantined sales in tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def hold(self, quarantined: DataFrame) -> None:
        """Store a run's quarantined sales, excluding any that have already been released."""
        with self.store.transaction("hold") as txn:
            released = txn.read_or_empty("released", f"{LINE_NO} bigint")
            txn.replace("held", quarantined.join(released, LINE_NO, "left_anti"))

    def reprocess(self, parents: Delivery) -> None:
        """Clean newly delivered customers and products, then release the sales that are now valid.

        Duplicates are never released. A sale is released and removed from quarantine in the same
        commit, so this is safe to rerun whenever more parent records arrive.
        """
        with self.store.transaction("release") as txn:
            cleaned_parents = for_each_table(clean_parents(parents), txn.replace)
            quarantined = txn.read("held")
            invalid = SALES.typed(quarantined.filter(col(REJECT_KIND) == INVALID))
            candidates = invalid.filter(passes_value_rules(STRICT["sales"].rules))
            facts = fact_sales(
                candidates, cleaned_parents["customers"], cleaned_parents["products"]
            )
            released = txn.append("released", facts.select(LINE_NO, *FACT_COLUMNS))
            txn.replace("held", quarantined.join(released, LINE_NO, "left_anti"))

    def released(self) -> DataFrame:
        """Return the released sales as facts, with parent attributes as of their release."""
        return self.store.current().read("released").select(*FACT_COLUMNS)

    def held(self) -> DataFrame:
        """Return the rows that remain in quarantine."""
        return self.store.current().read("held")
