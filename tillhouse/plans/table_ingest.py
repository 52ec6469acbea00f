"""Ingest tabular datasets independently, with single-column or composite primary keys."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.contracts import NULL_PRIMARY_KEY, Contract
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.cleaning import DatasetCleaner
from tillhouse.operators.dedup import KEY_COUNT, Keep
from tillhouse.plans.bronze import with_lineage
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.run import PipelineRun, new_batch_id
from tillhouse.plans.silver import SilverLayer
from tillhouse.session import run_concurrently
from tillhouse.sources.audit_log import BRONZE, FAILED, SILVER, SUCCESS, AuditLog
from tillhouse.sources.formats import PARQUET


class TableIngest:
    """Loads datasets into silver, dead-lettering any that violate their contract."""

    def __init__(self, spark: SparkSession, paths: StoragePaths) -> None:
        self._spark = spark
        self._folders = paths
        self.silver = SilverLayer(spark, paths)
        self.audit_log = AuditLog(spark, paths.audit)

    def run(self, deliveries: Iterable[tuple[Contract, DataFrame]]) -> str:
        """Ingest the tables and return the run's batch id. Each needs a ``line_no`` column."""
        run = PipelineRun(
            "table_ingest", new_batch_id("tables"), datetime.now(UTC), self.audit_log
        )
        run_concurrently(
            self._spark,
            *[partial(self._ingest, run, *delivery) for delivery in deliveries],
        )
        return run.batch_id

    def outcomes(self, batch_id: str) -> DataFrame:
        """Return each dataset's status and row counts for a batch from the audit log."""
        records = self.audit_log.read().filter(col("batch_id") == batch_id)
        silver_audit = records.filter(col("stage") == SILVER).select(
            "dataset", "output_rows"
        )
        bronze_audit = records.filter(col("stage") == BRONZE).select(
            "dataset",
            "status",
            "input_rows",
            col("details.invalid_rows").alias("missing_key_rows"),
            "details.duplicate_rows",
        )
        return bronze_audit.join(silver_audit, "dataset", "left").fillna(
            {"output_rows": 0}
        )

    def _ingest(self, run: PipelineRun, contract: Contract, raw_df: DataFrame) -> None:
        audit = partial(
            run.audit, contract.dataset, BRONZE, started_at=datetime.now(UTC)
        )
        cleaner = DatasetCleaner(contract, Keep.FIRST, rules=())
        errors = contract.header_violations(raw_df.columns)
        counts = {"lines": raw_df.count()} if errors else _count_keys(cleaner, raw_df)
        row_count = counts.pop("lines")
        if errors or counts["invalid_rows"]:
            path = f"{self._folders.dead_letter}/{contract.dataset}/{run.batch_id}"
            PARQUET.writer(raw_df).save(path)
            errors = errors or [NULL_PRIMARY_KEY]
            audit(
                FAILED,
                rejected_rows=row_count,
                errors=errors,
                quarantine_path=path,
                **counts,
            )
            return
        path = f"{self._folders.bronze}/{contract.dataset}/{run.batch_id}"
        lineage_df = with_lineage(raw_df, run.batch_id, run.at)
        PARQUET.writer(lineage_df).save(path)
        audit(SUCCESS, output_rows=row_count, output_path=path, **counts)
        bronze_df = PARQUET.read(self._spark, [path], lineage_df.schema)
        self.silver.build_dataset(run, cleaner, bronze_df, parents={})


def _count_keys(cleaner: DatasetCleaner, raw_df: DataFrame) -> dict[str, int]:
    key_count = col(KEY_COUNT)
    counts = cleaner.counted_winners(raw_df).agg(
        sum_or_zero(key_count).alias("lines"),
        sum_or_zero(when(cleaner.contract.lacks_key(), key_count)).alias(
            "invalid_rows"
        ),
        sum_or_zero(key_count - 1).alias("duplicate_rows"),
    )
    return counts.first().asDict()
