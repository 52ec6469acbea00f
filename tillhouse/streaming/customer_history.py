"""The SCD Type 2 customer dimension, built from a stream of nightly snapshots.

A snapshot must not be split across batches, but a batch may contain several. Only the versions that
a batch opens or closes are written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.contracts import LINE_NO, NULL_PRIMARY_KEY
from tillhouse.operators import scd2
from tillhouse.operators.joins import lookup, union_all, anti_join
from tillhouse.plans.history import SNAPSHOT_AT, validate_snapshots
from tillhouse.retail import CUSTOMERS, STRICT, TRACKED_CUSTOMER_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import SCHEMAS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table_store import TableStore, Transaction
from tillhouse.streaming import sink

OUT_OF_ORDER = "out_of_order"

_DIM_CUSTOMER_TABLE = KeyedTable(
    "dim_customer",
    (CUSTOMERS.key, scd2.EFFECTIVE_FROM),
    "customer_id string, customer_name string, email string, state string, signup_date date, "
    "effective_from timestamp, effective_to timestamp, is_current boolean",
)


class CustomerHistoryStream:
    """Maintains the customer dimension and its dead-letter table under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def start(
        self, snapshots: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of snapshot lines into the dimension."""
        return sink.start(snapshots, self.store, _apply_batch, interval)

    def dimension(self) -> DataFrame:
        return _DIM_CUSTOMER_TABLE.read(self.store.current())

    def dead_letters(self) -> DataFrame:
        """Return the lines of rejected snapshots, with their ``error``.

        A snapshot is rejected if any line has a null key or it arrives after a later one was merged.
        """
        schema = f"{SCHEMAS['customer_snapshots']}, error string"
        return self.store.current().read_or_empty("dead_letter", schema)


def _apply_batch(tables: Transaction, lines: DataFrame) -> None:
    rejected_snapshots = (
        _log_snapshots(tables, lines).filter(col("error").isNotNull()).drop("lines")
    )
    accepted_lines = anti_join(lines, rejected_snapshots, [SNAPSHOT_AT])
    run_concurrently(
        tables.spark,
        partial(
            _DIM_CUSTOMER_TABLE.upsert,
            tables,
            _compute_changed_versions(tables, accepted_lines),
        ),
        partial(
            tables.append,
            "dead_letter",
            lookup(lines, rejected_snapshots, [SNAPSHOT_AT]),
        ),
    )
    for table in ("snapshots", "dead_letter"):
        tables.compact(table, _DIM_CUSTOMER_TABLE.max_folders)


def _log_snapshots(tables: Transaction, lines: DataFrame) -> DataFrame:
    """Log and return the batch's snapshots, each with its rejection reason, if any."""
    snapshot_log = tables.read_or_empty(
        "snapshots", f"{SNAPSHOT_AT} timestamp, error string"
    )
    last_merged_at = (
        snapshot_log.filter(col("error").isNull()).agg(F.max(SNAPSHOT_AT)).scalar()
    )
    error = when(col("refused"), NULL_PRIMARY_KEY).when(
        col(SNAPSHOT_AT) <= last_merged_at, OUT_OF_ORDER
    )
    validation_df = validate_snapshots(lines, CUSTOMERS)
    return tables.append(
        "snapshots", validation_df.select(SNAPSHOT_AT, "lines", error.alias("error"))
    )


def _compute_changed_versions(tables: Transaction, lines: DataFrame) -> DataFrame:
    """Return new and newly closed versions, treating the current versions as snapshot rows."""
    raw_df = lines.select(LINE_NO, SNAPSHOT_AT, *CUSTOMERS.columns)
    cleaned_df = STRICT["customers"].clean(raw_df, within=[SNAPSHOT_AT]).drop(LINE_NO)
    current_df = (
        _DIM_CUSTOMER_TABLE.read(tables)
        .filter(scd2.IS_CURRENT)
        .select(*CUSTOMERS.columns, col(scd2.EFFECTIVE_FROM).alias(SNAPSHOT_AT))
    )
    versions = scd2.build_history(
        union_all([cleaned_df.withColumn("_is_new", lit(True)), current_df]),
        CUSTOMERS.key,
        TRACKED_CUSTOMER_COLUMNS,
        SNAPSHOT_AT,
    )
    return versions.filter(col("_is_new") | ~col(scd2.IS_CURRENT)).drop("_is_new")
