"""Strict bronze layer: immutable snapshots of accepted deliveries, as raw text with lineage."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when
from pyspark.sql.types import StructType

from tillhouse.contracts import NULL_PRIMARY_KEY, Contract, ContractViolation
from tillhouse.functions.instants import timestamp_literal
from tillhouse.plans.folders import StoragePaths
from tillhouse.plans.run import PipelineRun
from tillhouse.sources.audit_log import BRONZE, FAILED, SKIPPED, SUCCESS
from tillhouse.sources.commits import CommitLog, CommitEntry
from tillhouse.sources.exports import CsvExport
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.formats import PARQUET, write_with_metrics

BATCH_ID = "_batch_id"
INGESTED_AT = "_ingested_at_utc"
SOURCE_FILE = "_source_file"


def with_lineage(df: DataFrame, batch_id: str, ingested_at: datetime) -> DataFrame:
    """Add the batch ID and ingestion timestamp columns."""
    return df.withColumns(
        {BATCH_ID: lit(batch_id), INGESTED_AT: timestamp_literal(ingested_at)}
    )


@dataclass(frozen=True)
class Snapshot:
    """A committed bronze snapshot. The latest one is its dataset's checkpoint."""

    dataset: str
    batch_id: str
    fingerprint: str
    path: str
    rows: int
    schema: dict[str, Any]

    @classmethod
    def from_entry(cls, entry: CommitEntry) -> Snapshot:
        return cls(**{f.name: entry[f.name] for f in fields(cls)})

    def read(self, spark: SparkSession) -> DataFrame:
        return PARQUET.read(spark, [self.path], StructType.fromJson(self.schema))


class DeliveryChangedError(RuntimeError):
    """Raised when a source file is overwritten during ingestion. The next run loads the new file."""


@dataclass(frozen=True)
class DeliveryInspection:
    """A delivery's validation state before commit. ``staged`` is its uncommitted snapshot."""

    contract: Contract
    started_at: datetime
    export: CsvExport
    checkpoint: CommitEntry | None
    errors: list[str] = field(default_factory=list)
    staged: Snapshot | None = None

    @property
    def dataset(self) -> str:
        return self.contract.dataset

    @property
    def is_unchanged(self) -> bool:
        return (
            bool(self.checkpoint)
            and self.checkpoint["fingerprint"] == self.export.fingerprint
        )


class BronzeLayer:
    """Validates deliveries against their contracts and ingests them, skipping unchanged content."""

    def __init__(self, spark: SparkSession, paths: StoragePaths) -> None:
        self._spark = spark
        self._folders = paths

    def examine(self, contract: Contract) -> DeliveryInspection:
        """Compare a delivery with its checkpoint and, if changed, validate its format and header."""
        started_at = datetime.now(UTC)
        export = CsvExport.open(self._spark, self._folders.delivery(contract.dataset))
        checkpoint = self._checkpoints(contract.dataset).latest()
        delivery = DeliveryInspection(contract, started_at, export, checkpoint)
        if delivery.is_unchanged:
            return delivery
        return replace(
            delivery, errors=export.defects or contract.header_violations(export.header)
        )

    def staging_folder(self) -> AbstractContextManager[str]:
        """Return a temporary directory for ``stage``. Data not yet ingested is deleted on exit."""
        return FileSystem(self._spark).temporary_folder(self._folders.bronze, "_staged")

    def stage(
        self, run: PipelineRun, delivery: DeliveryInspection, staging_dir: str
    ) -> DeliveryInspection:
        """Stage a changed delivery and check the rows actually written for null primary keys."""
        if delivery.is_unchanged or delivery.errors:
            return delivery
        contract = delivery.contract
        path = f"{staging_dir}/{delivery.dataset}"
        bronze_df = with_lineage(
            delivery.export.read(contract.columns), run.batch_id, run.at
        )
        metric_exprs = {
            "rows": count("*"),
            "keyless": count(when(contract.lacks_key(), 1)),
        }
        metrics = write_with_metrics(bronze_df, path, metric_exprs)
        _require_unchanged(delivery.export)
        if metrics["keyless"]:
            return replace(delivery, errors=[NULL_PRIMARY_KEY])
        snapshot = Snapshot(
            dataset=delivery.dataset,
            batch_id=run.batch_id,
            fingerprint=delivery.export.fingerprint,
            path=path,
            rows=metrics["rows"],
            schema=bronze_df.schema.jsonValue(),
        )
        return replace(delivery, staged=snapshot)

    def ingest(self, run: PipelineRun, delivery: DeliveryInspection) -> Snapshot:
        """Skip, reject or load a delivery, and return the new or reused snapshot.

        A rejected delivery is dead-lettered and raises ContractViolation. One that was overwritten
        after inspection raises DeliveryChangedError. The checkpoint is committed last, so if a run
        fails at any earlier point, the next run loads the delivery again.
        """
        if delivery.is_unchanged:
            snapshot = Snapshot.from_entry(delivery.checkpoint)
            return self._reuse(
                run, snapshot, delivery.started_at, "no_changes_detected"
            )
        if not delivery.errors and delivery.staged is None:
            with self.staging_folder() as staging_dir:
                return self.ingest(run, self.stage(run, delivery, staging_dir))
        if delivery.errors:
            _require_unchanged(delivery.export)
            self._dead_letter(run, delivery)
            raise ContractViolation(delivery.dataset, delivery.errors)

        snapshot = self._load(run, delivery)
        run.finished(f"bronze/{delivery.dataset}")
        self._checkpoints(delivery.dataset).append(
            asdict(snapshot), after=delivery.checkpoint
        )
        run.finished(f"checkpoint/{delivery.dataset}")
        return snapshot

    def reuse_from(self, run: PipelineRun, batch_id: str, dataset: str) -> Snapshot:
        """Return the snapshot that an earlier batch wrote or reused, for replay."""
        started_at = datetime.now(UTC)
        bronze_batch_id = run.audit_log.details_of(batch_id, dataset, BRONZE).get(
            "bronze_batch_id"
        )
        for entry in self._checkpoints(dataset).newest_first():
            if entry["batch_id"] == bronze_batch_id:
                return self._reuse(
                    run, Snapshot.from_entry(entry), started_at, "replay"
                )
        raise LookupError(
            f"batch {batch_id} has no committed bronze snapshot of {dataset}"
        )

    def latest(self, dataset: str) -> DataFrame:
        """Read a dataset's latest committed snapshot."""
        checkpoint = self._checkpoints(dataset).latest()
        if checkpoint is None:
            raise LookupError(f"no delivery of {dataset} has been ingested yet")
        return Snapshot.from_entry(checkpoint).read(self._spark)

    def _checkpoints(self, dataset: str) -> CommitLog:
        return CommitLog(self._spark, f"{self._folders.checkpoints}/{dataset}")

    def _reuse(
        self, run: PipelineRun, snapshot: Snapshot, started_at: datetime, reason: str
    ) -> Snapshot:
        if not FileSystem(self._spark).exists(snapshot.path):
            raise FileNotFoundError(
                f"the bronze snapshot {snapshot.path} is gone; "
                f"clear the checkpoints of {snapshot.dataset} to ingest it again"
            )
        run.audit(
            snapshot.dataset,
            BRONZE,
            SKIPPED,
            started_at,
            output_rows=snapshot.rows,
            reason=reason,
            reused_bronze_path=snapshot.path,
            bronze_batch_id=snapshot.batch_id,
        )
        return snapshot

    def _dead_letter(self, run: PipelineRun, delivery: DeliveryInspection) -> None:
        path = f"{self._folders.dead_letter}/{delivery.dataset}/{run.batch_id}"
        rejected_df = delivery.export.delivered_lines().withColumn(
            "errors", lit(delivery.errors)
        )
        PARQUET.writer(rejected_df).save(path)
        run.audit(
            delivery.dataset,
            BRONZE,
            FAILED,
            delivery.started_at,
            rejected_rows=delivery.export.records,
            errors=delivery.errors,
            quarantine_path=path,
        )

    def _load(self, run: PipelineRun, delivery: DeliveryInspection) -> Snapshot:
        path = f"{self._folders.bronze}/{delivery.dataset}/{run.batch_id}"
        FileSystem(self._spark).move(delivery.staged.path, path)
        snapshot = replace(delivery.staged, path=path)
        run.audit(
            delivery.dataset,
            BRONZE,
            SUCCESS,
            delivery.started_at,
            output_rows=snapshot.rows,
            source_path=delivery.export.path,
            output_path=path,
            bronze_batch_id=run.batch_id,
        )
        return snapshot


def _require_unchanged(export: CsvExport) -> None:
    if export.has_changed():
        raise DeliveryChangedError(f"{export.path} was overwritten during its ingest")
