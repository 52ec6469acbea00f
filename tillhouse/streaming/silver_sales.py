"""Silver and quarantine tables built from a stream of sales lines with strict validation.

There is no cutoff for late data. Each order's earliest line so far is stored, whether valid or not,
and is reclassified as a duplicate if an earlier line arrives out of order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.contracts import LINE_NO
from tillhouse.operators.cleaning import DELIVERED, DUPLICATE, REJECT_KIND
from tillhouse.operators.joins import union_all
from tillhouse.operators.validation import REJECT_REASONS
from tillhouse.plans.orders import SALE_SCHEMA
from tillhouse.plans.silver import Delivery
from tillhouse.retail import SALES, STRICT
from tillhouse.session import cached
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table_store import TableStore, Transaction
from tillhouse.streaming import sink

_CLEANER = STRICT["sales"].screening()
_RAW_COLUMNS_SCHEMA = ", ".join(f"{name} string" for name in SALES.columns)
_REJECT_COLUMNS_SCHEMA = f"{REJECT_REASONS} array<string>, {REJECT_KIND} string"
_FIRST_LINES_TABLE = KeyedTable(
    "first_lines",
    (SALES.key,),
    f"{LINE_NO} bigint, {SALE_SCHEMA}, {DELIVERED} struct<{_RAW_COLUMNS_SCHEMA}>, {_REJECT_COLUMNS_SCHEMA}",
)
_DUPLICATES_TABLE = KeyedTable(
    "duplicates",
    (LINE_NO,),
    f"{LINE_NO} bigint, {_RAW_COLUMNS_SCHEMA}, {_REJECT_COLUMNS_SCHEMA}",
)


class SilverSalesStream:
    """Maintains the silver sales and quarantine data under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def start(
        self, lines: DataFrame, parents: Delivery, interval: str | None = None
    ) -> StreamingQuery:
        """Clean a stream of raw lines, validating them against the cleaned, static ``parents``."""
        stream_df = lines.select(LINE_NO, *SALES.columns)
        return sink.start(
            stream_df, self.store, partial(_apply_batch, parents=parents), interval
        )

    def silver(self) -> DataFrame:
        """Return the valid, deduplicated sales with typed columns."""
        return _CLEANER.kept(_FIRST_LINES_TABLE.read(self.store.current()))

    def quarantine(self) -> DataFrame:
        """Return each rejected line once, with its raw values, reject kind and reasons."""
        snapshot = self.store.current()
        return _CLEANER.rejected(_FIRST_LINES_TABLE.read(snapshot)).unionByName(
            _DUPLICATES_TABLE.read(snapshot)
        )


def _apply_batch(tables: Transaction, lines: DataFrame, parents: Delivery) -> None:
    """Validate new lines, deduplicate them against each order's stored first line, and upsert."""
    matching_df = _CLEANER.as_delivered(
        _FIRST_LINES_TABLE.matching(tables, SALES.typed(lines))
    )
    stored_df = matching_df.select(*lines.columns)
    combined_df = union_all([lines.withColumn("_is_new", lit(True)), stored_df])
    classified_df = _CLEANER.classify(combined_df, parents, provisional=True)
    with cached(stored_df), cached(classified_df):
        is_duplicate = col(REJECT_KIND).eqNullSafe(DUPLICATE)
        new_first_lines = classified_df.filter(~is_duplicate & col("_is_new"))
        duplicates = _CLEANER.as_delivered(classified_df.filter(is_duplicate))
        _FIRST_LINES_TABLE.upsert(tables, new_first_lines.drop("_is_new"))
        _DUPLICATES_TABLE.upsert(tables, duplicates.drop("_is_new"))
