"""Consolidate per-store sales files into chain-wide facts and revenue marts.

Each store's latest valid file is used. Order ids are only unique within a store, so orders use a
composite key of file path and order id to prevent collisions between stores.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, struct

from tillhouse.functions.instants import timestamp_literal
from tillhouse.operators.cleaning import DUPLICATE, INVALID, REJECT_KIND
from tillhouse.operators.joins import union_all
from tillhouse.plans import star
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.landing_zone import LandingZone
from tillhouse.plans.run import PipelineRun, new_batch_id
from tillhouse.plans.silver import Delivery, SilverLayer, SilverTable
from tillhouse.retail import SALES, STRICT
from tillhouse.session import for_each_table, run_concurrently
from tillhouse.sources.audit_log import SILVER, SUCCESS, AuditLog
from tillhouse.sources.scratch import materialize_all
from tillhouse.sources.table_store import TableStore

LINEAGE = ("file_path", "bronze_file_id", "record_no")

_CLEANER = replace(
    STRICT["sales"],
    contract=replace(
        SALES,
        keys=("file_path", SALES.key),
        readers={"file_path": lambda path: path, **SALES.readers},
    ),
)


class StoreSalesJob:
    """Loads store files through the landing zone and silver layer into three gold tables."""

    def __init__(self, spark: SparkSession, paths: StoragePaths) -> None:
        self.spark = spark
        self.zone = LandingZone(spark, paths.bronze)
        self.silver = SilverLayer(spark, paths)
        self.gold = TableStore(spark, paths.gold)
        self.audit_log = AuditLog(spark, paths.audit)

    def run(self, files: DataFrame, parents: Delivery) -> dict[str, DataFrame]:
        """Ingest the sales files in ``files`` and rebuild gold from each store's latest snapshot.

        ``parents`` holds the chain's cleaned customer and product tables.
        """
        run = PipelineRun(
            "store_sales", new_batch_id("stores"), datetime.now(UTC), self.audit_log
        )
        sales_files = files.filter(col("dataset") == SALES.dataset)
        parents, _ = run_concurrently(
            self.spark,
            partial(materialize_all, parents),
            partial(self.zone.ingest, sales_files, run.batch_id),
        )
        records = self.zone.latest_snapshots(SALES.dataset).withColumns(
            {
                "bronze_file_id": col("file_id"),
                "line_no": struct("file_id", "record_no"),
            }
        )
        raw_df = records.select("line_no", *LINEAGE, *SALES.columns)
        silver = self.silver.store(
            run, _CLEANER, _CLEANER.classify(raw_df, parents).drop("line_no")
        )
        self.audit_log.append(self._audit_per_store(run, silver))
        return self._publish(run, silver.rows, parents)

    def _audit_per_store(self, run: PipelineRun, silver: SilverTable) -> DataFrame:
        """Build one audit record per store, including stores whose file has no records."""
        stores = self.zone.latest_files(SALES.dataset).select("file_path")
        quarantined = silver.quarantine.select(*LINEAGE, REJECT_KIND)
        reject_kind = col(REJECT_KIND)
        details = struct(
            count_if(reject_kind == INVALID).alias("invalid_rows"),
            count_if(reject_kind == DUPLICATE).alias("duplicate_rows"),
        )
        counts = (
            union_all([stores, silver.rows.select(*LINEAGE), quarantined])
            .groupBy(col("file_path").alias("job_name"))
            .agg(
                count("record_no").alias("input_rows"),
                (count("record_no") - count(reject_kind)).alias("output_rows"),
                count(reject_kind).alias("rejected_rows"),
                details.alias("details"),
            )
        )
        return counts.withColumns(
            {
                # The audit log holds one record per batch, dataset and stage, so each store needs its own id.
                "batch_id": concat(lit(f"{run.batch_id}:"), "job_name"),
                "dataset": lit(SALES.dataset),
                "stage": lit(SILVER),
                "status": lit(SUCCESS),
                "started_at": timestamp_literal(run.at),
                "completed_at": timestamp_literal(datetime.now(UTC)),
            }
        )

    def _publish(
        self, run: PipelineRun, sales: DataFrame, parents: Delivery
    ) -> dict[str, DataFrame]:
        facts = star.fact_sales(sales, parents["customers"], parents["products"])
        with self.gold.transaction(run.batch_id) as txn:
            facts = txn.replace(
                "fact_sales", facts.select(*LINEAGE, *star.FACT_COLUMNS)
            )
            marts = {
                "daily_revenue": star.daily_revenue(facts),
                "revenue_by_category": star.revenue_by_category(facts),
            }
            return {"fact_sales": facts, **for_each_table(marts, txn.replace)}
