"""Strict silver layer: cleaned and typed rows, quarantined rejects, and audited row counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.money import exceeds_percentage, percentage
from tillhouse.operators.cleaning import DUPLICATE, INVALID, REJECT_KIND, DatasetCleaner
from tillhouse.operators.joins import union_labelled
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.run import PipelineRun
from tillhouse.retail import STRICT, CleaningProfile
from tillhouse.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    for_each_table,
    empty_dataframe,
    with_settings,
)
from tillhouse.sources.audit_log import SILVER, SUCCESS
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import PARQUET, write_with_metrics

Delivery = Mapping[str, DataFrame]

PARENT_DATASETS = ("customers", "products")

_KEPT = "kept"

# One concurrent writer per reject kind avoids sorting each task's rows by the partition column.
_WRITE_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


class QualityGateError(RuntimeError):
    """Raised when a dataset's percentage of invalid rows exceeds the job's threshold."""


@dataclass(frozen=True)
class SilverTable:
    """The silver rows, quarantined rows and row counts that a run wrote for one dataset."""

    rows: DataFrame
    quarantine: DataFrame
    output_rows: int
    invalid_rows: int
    duplicate_rows: int

    @property
    def rejected_rows(self) -> int:
        return self.invalid_rows + self.duplicate_rows

    def exceeds(self, max_invalid_pct: float) -> bool:
        """Return whether invalid rows exceed this percentage of all input rows, duplicates included."""
        input_rows = self.output_rows + self.rejected_rows
        return 100 * self.invalid_rows > Fraction(str(max_invalid_pct)) * input_rows


def clean_parents(
    delivery: Delivery, profile: CleaningProfile = STRICT
) -> dict[str, DataFrame]:
    """Return the cleaned customers and products that sales are validated against."""
    return {name: profile[name].clean(delivery[name]) for name in PARENT_DATASETS}


def clean_delivery(
    delivery: Delivery, profile: CleaningProfile = STRICT
) -> dict[str, DataFrame]:
    """Clean all three datasets. Sales that reference a rejected parent are also rejected."""
    parents = clean_parents(delivery, profile)
    return {**parents, "sales": profile["sales"].clean(delivery["sales"], parents)}


def line_counts(delivery: Delivery, profile: CleaningProfile = STRICT) -> DataFrame:
    """Count the rows that cleaning would keep and reject per dataset, without writing anything."""
    parents = clean_parents(delivery, profile)
    counts = {
        name: profile[name].line_counts(df, parents) for name, df in delivery.items()
    }
    return union_labelled(counts, "dataset")


def reason_counts(delivery: Delivery, profile: CleaningProfile = STRICT) -> DataFrame:
    """Count the rows that cleaning would reject, by dataset and reason."""
    parents = clean_parents(delivery, profile)
    counts = {
        name: profile[name].reason_counts(df, parents) for name, df in delivery.items()
    }
    return union_labelled(counts, "dataset")


def compute_invalid_rates(counts: DataFrame, max_invalid_pct: float) -> DataFrame:
    """Compute each dataset's invalid rate and quality gate result from ``line_counts`` output.

    Duplicates do not count as invalid.
    """
    invalid_rows = col("invalid_rows")
    input_rows = col("input_rows")
    return counts.select(
        "dataset",
        input_rows,
        invalid_rows,
        percentage(invalid_rows, input_rows).alias("invalid_pct"),
        (~exceeds_percentage(invalid_rows, input_rows, max_invalid_pct)).alias(
            "passed"
        ),
    )


class SilverLayer:
    """Writes silver and quarantine output to separate directories for each run."""

    def __init__(self, spark: SparkSession, paths: StoragePaths) -> None:
        self._spark = spark
        self._folders = paths

    def build(self, run: PipelineRun, bronze: Delivery) -> dict[str, SilverTable]:
        """Clean, write and audit the datasets. Sales are validated against the stored parents."""
        silver = for_each_table(
            {name: bronze[name] for name in PARENT_DATASETS},
            lambda name, df: self.build_dataset(run, STRICT[name], df, {}),
        )
        parents = {name: table.rows for name, table in silver.items()}
        sales = self.build_dataset(
            run, STRICT["sales"].screening(), bronze["sales"], parents
        )
        return {**silver, "sales": sales}

    def quarantine(self, batch_id: str, dataset: str) -> DataFrame | None:
        """Return a dataset's rejected rows from an earlier run, or None if there were none."""
        path = self._quarantine_path(batch_id, dataset)
        return (
            self._spark.read.parquet(path)
            if FileSystem(self._spark).exists(path)
            else None
        )

    def build_dataset(
        self,
        run: PipelineRun,
        cleaner: DatasetCleaner,
        bronze_df: DataFrame,
        parents: Delivery,
    ) -> SilverTable:
        """Clean, write and audit one dataset."""
        started_at = datetime.now(UTC)
        dataset = cleaner.contract.dataset
        table = self.store(run, cleaner, cleaner.classify(bronze_df, parents))
        run.audit(
            dataset,
            SILVER,
            SUCCESS,
            started_at,
            output_rows=table.output_rows,
            rejected_rows=table.rejected_rows,
            invalid_rows=table.invalid_rows,
            duplicate_rows=table.duplicate_rows,
            output_path=self._path(run.batch_id, dataset),
            quality_validation="completed",
        )
        run.finished(f"silver/{dataset}")
        return table

    def store(
        self, run: PipelineRun, cleaner: DatasetCleaner, classified_df: DataFrame
    ) -> SilverTable:
        """Write classified rows once, partitioned by reject kind. Only rejected rows are rewritten."""
        spark = self._spark
        fs = FileSystem(self._spark)
        dataset = cleaner.contract.dataset
        path = self._path(run.batch_id, dataset)
        quarantine_path = self._quarantine_path(run.batch_id, dataset)
        valid_df = empty_dataframe(spark, cleaner.kept(classified_df).schema)
        rejected_df = empty_dataframe(spark, cleaner.rejected(classified_df).schema)

        reject_kind = col(REJECT_KIND)
        kinds = (_KEPT, INVALID, DUPLICATE)
        metric_exprs = {kind: count(when(reject_kind == kind, 1)) for kind in kinds}
        # Quarantine keeps the raw text, so typed values are not written for rejected rows.
        typed_cols = {
            name: when(reject_kind.isNull(), col(name))
            for name in cleaner.contract.columns
        }
        output_df = classified_df.withColumns(typed_cols)
        output_df = output_df.withColumn(REJECT_KIND, coalesce(reject_kind, lit(_KEPT)))
        output_df = with_settings(output_df, _WRITE_SETTINGS)
        with fs.temporary_folder(self._folders.silver, "_staged") as staging_dir:
            staging_path = f"{staging_dir}/lines"
            counts = write_with_metrics(
                output_df, staging_path, metric_exprs, partition_by=[REJECT_KIND]
            )
            if counts[_KEPT]:
                fs.move(f"{staging_path}/{REJECT_KIND}={_KEPT}", path)
            else:
                PARQUET.writer(valid_df).save(path)
            if counts[INVALID] or counts[DUPLICATE]:
                staged_rejects = cleaner.rejected(
                    PARQUET.read(spark, [staging_path], classified_df.schema)
                )
                PARQUET.writer(staged_rejects).partitionBy(REJECT_KIND).save(
                    quarantine_path
                )
                rejected_df = PARQUET.read(spark, [quarantine_path], rejected_df.schema)
        valid_df = PARQUET.read(spark, [path], valid_df.schema)
        return SilverTable(
            valid_df, rejected_df, counts[_KEPT], counts[INVALID], counts[DUPLICATE]
        )

    def _path(self, batch_id: str, dataset: str) -> str:
        return f"{self._folders.silver}/{dataset}/{batch_id}"

    def _quarantine_path(self, batch_id: str, dataset: str) -> str:
        return f"{self._folders.quarantine}/{dataset}/{batch_id}"
