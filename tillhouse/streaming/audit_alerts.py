"""Daily alerts over the stream of audit records.

Deduplication and daily aggregation use Spark's built-in stateful operators. Records can arrive days
late and must still be counted, so there is no watermark and state grows without bound. State should
be kept in RocksDB rather than on the heap, as the recommended session settings configure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics import audit
from tillhouse.retail import MAX_INVALID_PCT
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table_store import TableStore
from tillhouse.streaming import sink

_DAILY_HEALTH_TABLE = KeyedTable(
    "daily_health",
    ("job_name", "dataset", "alert_date"),
    "job_name string, dataset string, alert_date date, "
    "failed_records bigint, checked_rows bigint, invalid_rows bigint, "
    "over_limit boolean, is_alert boolean",
)


class AuditAlertStream:
    """Maintains daily health metrics and alerts for each store's datasets under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, max_invalid_pct: float = MAX_INVALID_PCT
    ) -> None:
        self.store = TableStore(spark, root)
        self._max_invalid_pct = max_invalid_pct

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream of audit records. Each batch re-evaluates the dates it affects."""
        health_df = audit.daily_health(audit.deduplicate_records(records))
        flagged_df = audit.flag_alerts(health_df, self._max_invalid_pct)
        return sink.start(flagged_df, self.store, _DAILY_HEALTH_TABLE.upsert, interval)

    def alerts(self) -> DataFrame:
        """Return active alerts. An alert clears if later records bring its day under the limit."""
        return (
            _DAILY_HEALTH_TABLE.read(self.store.current())
            .filter("is_alert")
            .drop("is_alert")
        )
