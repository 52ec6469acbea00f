"""Streaming ingestion into tables that batch jobs also maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.incremental import IncrementalGold
from tillhouse.plans.landing_zone import LandingZone
from tillhouse.plans.orders import OrderStore
from tillhouse.streaming import sink


def ingest_files(
    files: DataFrame, zone: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Load or dead-letter each new store file exactly once. Invalid files do not fail the query."""
    return sink.start(files, zone.store, zone.load, interval)


def apply_order_changes(
    changes: DataFrame,
    target: OrderStore | IncrementalGold,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply the streaming change feed. Late and duplicate messages never overwrite newer state."""
    return sink.start(changes, target.store, target.apply, interval)
