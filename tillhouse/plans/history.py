"""SCD Type 2 customer and product history, built from single deliveries or nightly snapshots.

In a snapshots table, rows with the same ``snapshot_at`` make up one full nightly extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, unix_micros

from tillhouse.contracts import LINE_NO, Contract
from tillhouse.functions.instants import from_micros, timestamp_literal
from tillhouse.operators import scd2
from tillhouse.operators.cleaning import DatasetCleaner
from tillhouse.operators.joins import anti_join
from tillhouse.retail import CUSTOMERS, TRACKED_CUSTOMER_COLUMNS

SNAPSHOT_AT = "snapshot_at"


def merge_customers(
    history: DataFrame | None,
    customers: DataFrame,
    as_of: datetime,
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge cleaned customers into the SCD2 customer dimension.

    Columns outside the contract are included only if they are listed in ``untracked_cols``.
    """
    incoming = customers.select(*CUSTOMERS.columns, *untracked_cols)
    return scd2.merge(history, incoming, CUSTOMERS.key, TRACKED_CUSTOMER_COLUMNS, as_of)


def get_latest_snapshot(snapshots: DataFrame) -> tuple[DataFrame, datetime | None]:
    """Return the latest snapshot and its timestamp, or an empty DataFrame and None if none exists."""
    micros = snapshots.agg(unix_micros(F.max(SNAPSHOT_AT))).first()[0]
    if micros is None:
        return snapshots.drop(SNAPSHOT_AT), None
    latest_at = from_micros(micros)
    return (
        snapshots.filter(col(SNAPSHOT_AT) == timestamp_literal(latest_at)).drop(
            SNAPSHOT_AT
        ),
        latest_at,
    )


def validate_snapshots(snapshots: DataFrame, contract: Contract) -> DataFrame:
    """Return each snapshot's row count (``lines``) and whether any key is missing (``refused``)."""
    return snapshots.groupBy(SNAPSHOT_AT).agg(
        count("*").alias("lines"), bool_or(contract.lacks_key()).alias("refused")
    )


def clean_snapshots(snapshots: DataFrame, cleaner: DatasetCleaner) -> DataFrame:
    """Drop snapshots that violate the contract and clean each remaining snapshot independently."""
    # Broadcast at most one row per snapshot to avoid shuffling all rows by snapshot timestamp.
    rejected = broadcast(
        validate_snapshots(snapshots, cleaner.contract).filter("refused")
    )
    return cleaner.clean(
        anti_join(snapshots, rejected, [SNAPSHOT_AT]), within=[SNAPSHOT_AT]
    )


def rebuild_history(
    snapshots: DataFrame, cleaner: DatasetCleaner, tracked_cols: Sequence[str]
) -> DataFrame:
    """Rebuild the SCD2 dimension as if the snapshots had been loaded in chronological order."""
    contract = cleaner.contract
    raw_df = snapshots.select(LINE_NO, SNAPSHOT_AT, *contract.columns)
    cleaned_df = clean_snapshots(raw_df, cleaner).drop(LINE_NO)
    return scd2.build_history(cleaned_df, contract.key, tracked_cols, SNAPSHOT_AT)
