"""The basic daily revenue mart over a stream of sales in which later lines correct earlier ones.

Streaming aggregations do not support retractions, so each order's latest line is stored and
corrections are applied as deltas that move revenue between dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.contracts import LINE_NO
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.plans.incremental import (
    IncrementalRevenueMart,
    build_facts_with_tombstones,
)
from tillhouse.plans.silver import Delivery
from tillhouse.retail import BASIC, SALES
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table_store import TableStore, Transaction
from tillhouse.streaming import sink

_LEDGER = IncrementalRevenueMart(
    facts=KeyedTable(
        "last_lines",
        (SALES.key,),
        f"order_id string, {LINE_NO} bigint, order_date date, revenue {MONEY_TYPE}",
    ),
    mart=KeyedTable(
        "daily_revenue",
        ("order_date",),
        f"order_date date, orders bigint, revenue {MONEY_TYPE}",
    ),
    order=(LINE_NO,),
)


class DailyRevenueStream:
    """Maintains the daily revenue mart under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def start(
        self, lines: DataFrame, parents: Delivery, interval: str | None = None
    ) -> StreamingQuery:
        """Stream raw lines into the mart, validated against the cleaned, static ``parents``."""
        cleaner = BASIC["sales"]

        def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
            facts = build_facts_with_tombstones(
                cleaner.winners(batch_df), parents, cleaner
            )
            _LEDGER.apply(
                transaction, facts.select(SALES.key, LINE_NO, "order_date", "revenue")
            )

        return sink.start(
            lines.select(LINE_NO, *SALES.columns), self.store, apply_batch, interval
        )

    def mart(self) -> DataFrame:
        """Return the fact row count and revenue per order date."""
        return _LEDGER.read_mart(self.store.current()).withColumnRenamed(
            "orders", "fact_rows"
        )
