"""Output locations and job setup for queries that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.basic import BasicConfig, BasicJob
from tillhouse.plans.bronze import with_lineage
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.run import PipelineRun, new_batch_id
from tillhouse.plans.silver import Delivery
from tillhouse.plans.strict import StrictConfig, StrictJob
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table_store import TableStore


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "query")


def create_strict_job(spark: SparkSession, output: str | None) -> StrictJob:
    """Create a strict job with default settings and all layers under the output folder."""
    return StrictJob(
        spark, StrictConfig(StoragePaths.under(resolve_output_folder(spark, output)))
    )


def create_basic_job(spark: SparkSession, output: str | None) -> BasicJob:
    """Create a basic job with default settings and all layers under the output folder."""
    paths = StoragePaths.under(resolve_output_folder(spark, output))
    return BasicJob(spark, BasicConfig(paths, new_batch_id("basic")))


def as_bronze(delivery: Delivery, run: PipelineRun) -> dict[str, DataFrame]:
    """Add lineage columns to the extracted datasets as if ``run`` had ingested them."""
    return {
        name: with_lineage(raw_df, run.batch_id, run.at)
        for name, raw_df in delivery.items()
    }


def store_table(name: str, df: DataFrame, output: str | None) -> DataFrame:
    """Commit ``df`` as the next version of a table in the output folder, and return it."""
    store = TableStore(df.sparkSession, resolve_output_folder(df.sparkSession, output))
    with store.transaction(new_batch_id("query")) as transaction:
        return transaction.replace(name, df)
