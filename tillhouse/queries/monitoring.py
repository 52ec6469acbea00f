"""Monitoring queries over the audit log of the stores' pipeline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillhouse.analytics import audit
from tillhouse.queries.workspace import resolve_output_folder
from tillhouse.sources.audit_log import AuditLog
from tillhouse.sources.extracts import read_extract


def audit_jsonl_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the records to a JSON Lines audit log and read it back with ``details`` flattened."""
    log = AuditLog(spark, f"{resolve_output_folder(spark, output)}/audit")
    log.append(_load_audit_records(spark, data_dir))
    return (
        log.read()
        .select(
            "*",
            "details.invalid_rows",
            "details.duplicate_rows",
            "details.output_path",
            "details.reused_bronze_path",
            "details.quarantine_path",
            array_join("details.errors", ";").alias("errors"),
        )
        .drop("details")
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows processed, rows rejected and runtime by dataset and stage."""
    return audit.stage_metrics(_load_audit_records(spark, data_dir))


def stage_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a runtime histogram by dataset and stage, with cumulative buckets for monitoring systems."""
    return audit.compute_duration_histogram(_load_audit_records(spark, data_dir))


def stage_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's fixed overhead and runtime per million rows for capacity planning."""
    return audit.fit_runtime_model(_load_audit_records(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit records whose row counts don't reconcile within a stage or from bronze to silver."""
    return audit.find_count_violations(_load_audit_records(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run completed, failed a contract check or stopped before completion."""
    return audit.get_run_outcomes(_load_audit_records(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated contract failures into outages, with attempt counts and time to recovery."""
    return audit.failure_episodes(_load_audit_records(spark, data_dir))


def bronze_reuse_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the bronze data each skipped ingest reused to its source run, and flag stale reuse."""
    return audit.find_bronze_reuse(_load_audit_records(spark, data_dir))


def delivery_volume_drops(
    spark: SparkSession, data_dir: str, max_drop_pct: float = 20
) -> DataFrame:
    """Return loads much smaller than the previous one, which may indicate a truncated export."""
    return audit.detect_volume_drops(_load_audit_records(spark, data_dir), max_drop_pct)


def _load_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.deduplicate_records(read_extract(spark, data_dir, "audit_records"))
